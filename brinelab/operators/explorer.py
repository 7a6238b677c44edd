"""Sample filtering, pagination and lookup queries for an interactive explorer."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.functions.text import quoted
from brinelab.functions.times import timestamp_ntz_literal
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN, MEASUREMENTS
from brinelab.operators.joins import with_membership_flag, lookup_join
from brinelab.operators.ranking import with_row_number
from brinelab.operators.unified import STORED_MONTH, has_coordinates, with_thumbnails
from brinelab.operators.validation import first_samples

PAGE_SIZE = 50

# Pages that end within this many rows use a top-k query; later pages require numbering all matching rows.
_TOP_K_ROWS = 10_000

# Sampling ranks each stratum in 2^12 hash ranges to avoid sorting a large stratum in a single task.
_SAMPLING_RANGE_BITS = 12


@dataclass(frozen=True)
class SampleFilter:
    """Filter conditions combined with AND. Unset conditions match every row.

    Ranges are inclusive (min, max) tuples, and either bound may be None. Dates are interpreted as
    midnight at the start of the day. A null value fails any condition set on it.
    """

    species: Sequence[str] = ()
    depth: tuple[float | None, float | None] = (None, None)
    collected: tuple[date | None, date | None] = (None, None)
    latitude: tuple[float | None, float | None] = (None, None)
    longitude: tuple[float | None, float | None] = (None, None)
    search: str | None = None
    has_images: bool = False
    has_asv: bool = False
    has_coordinates: bool = False

    def condition(self) -> Column:
        """Build a single predicate from simple comparisons that Spark can push down to a Parquet scan."""
        predicates = [F.col("species").isin(list(self.species))] if self.species else []
        ranges = {
            "depth_m": self.depth,
            COLLECTION_TIME_COLUMN: [
                bound and timestamp_ntz_literal(bound) for bound in self.collected
            ],
            "latitude": self.latitude,
            "longitude": self.longitude,
        }
        for name, bounds in ranges.items():
            for compare, bound in zip((operator.ge, operator.le), bounds):
                if bound is not None:
                    predicates.append(compare(F.col(name), bound))
        if self.search:
            predicates.append(
                _matches_pattern("sample_id", self.search)
                | _matches_pattern("species", self.search)
            )
        if self.has_images:
            predicates.append(F.col("image_available"))
        if self.has_asv:
            predicates.append(F.col("has_asv"))
        if self.has_coordinates:
            predicates.append(has_coordinates())
        return reduce(operator.and_, predicates, F.lit(True))

    def apply(self, samples: DataFrame) -> DataFrame:
        """Return the matching rows, pruning partitions by date range if the table is partitioned by month."""
        for compare, bound in zip((operator.ge, operator.le), self.collected):
            if bound and STORED_MONTH in samples.columns:
                samples = samples.filter(
                    compare(F.col(STORED_MONTH).cast("string"), bound.isoformat()[:7])
                )
        return samples.filter(self.condition()).drop(STORED_MONTH)


def search(samples: DataFrame, pattern: str) -> DataFrame:
    """Return rows whose ID or species matches a case-insensitive regex, with flags showing which matched."""
    matches = {
        "id_matches": _matches_pattern("sample_id", pattern),
        "species_matches": _matches_pattern("species", pattern),
    }
    return samples.withColumns(matches).filter("id_matches OR species_matches")


def value_bounds() -> dict[str, Column]:
    """Return min/max aggregates for collection date, depth and coordinates, keyed by output column name."""
    has_location = has_coordinates()
    values = {
        "date": F.col(COLLECTION_TIME_COLUMN).cast("date"),
        "depth": F.col("depth_m"),
        "lat": F.when(has_location, F.col("latitude")),
        "lon": F.when(has_location, F.col("longitude")),
    }
    return {
        f"{prefix}_{suffix}": agg_func(value).alias(f"{prefix}_{suffix}")
        for prefix, value in values.items()
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }


def compute_facets(samples: DataFrame) -> DataFrame:
    """Return one row with the species options and range filter bounds; depths are truncated to whole metres."""
    bounds = value_bounds()
    per_species = samples.groupBy("species").agg(*bounds.values())
    overall = per_species.agg(
        F.sort_array(F.collect_list("species")).alias("species_options"),
        *[
            (F.min if name.endswith("min") else F.max)(name).alias(name)
            for name in bounds
        ],
    )
    return overall.selectExpr(
        "species_options",
        "depth_min - depth_min % 1 AS depth_min",
        "depth_max - depth_max % 1 AS depth_max",
        *[name for name in bounds if not name.startswith("depth")],
    )


def sort_order(
    samples: DataFrame, sort_by: Sequence[str], ascending: bool = True
) -> list[Column]:
    """Build a deterministic sort order: the given columns with nulls last, then source row positions."""
    direction = F.asc_nulls_last if ascending else F.desc_nulls_last
    position_cols = [
        name for name in ("row_no", "matrix_row_no") if name in samples.columns
    ]
    tie_breakers = [
        F.asc_nulls_last(quoted(name)) for name in position_cols or samples.columns
    ]
    return [*[direction(quoted(name)) for name in sort_by], *tie_breakers]


def compute_page_totals(
    samples: DataFrame, sample_filter: SampleFilter, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row with the matching row count, total row count and page count."""
    match_count = F.count_if(sample_filter.condition())
    page_count = F.ceil(match_count / page_size)
    return samples.agg(
        match_count.alias("matching_rows"),
        F.count("*").alias("total_rows"),
        page_count.alias("total_pages"),
    )


def page(
    samples: DataFrame,
    sample_filter: SampleFilter = SampleFilter(),
    sort_by: str = "sample_id",
    ascending: bool = True,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return one page of matching rows, each with its ``row_position`` and the pagination totals.

    Ties are broken by sample ID. ``columns`` defaults to all columns and need not include the sort column.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("Page number and page size start at 1")
    primary_sort, *tie_breakers = sort_order(samples, [sort_by], ascending)
    order = [primary_sort, F.asc_nulls_last("sample_id"), *tie_breakers]
    filtered = sample_filter.apply(samples)
    page_end = page_no * page_size
    if page_end <= _TOP_K_ROWS:
        # The window runs in a single task, but the limit bounds its input.
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = (
            filtered.orderBy(*order)
            .limit(page_end)
            .withColumn("row_position", position)
        )
    else:
        numbered = with_row_number(filtered, order, "row_position")
    totals = (
        compute_page_totals(samples, sample_filter, page_size)
        .select(F.struct("*"))
        .scalar()
    )
    return (
        numbered.filter(
            F.col("row_position").between(page_end - page_size + 1, page_end)
        )
        .withColumn("_totals", totals)
        .select("row_position", *map(quoted, columns or filtered.columns), "_totals.*")
    )


def with_page_index(
    samples: DataFrame,
    sort_by: Sequence[str],
    ascending: bool = True,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add ``row_position``, ``page_no`` and ``page_row`` so that any page can be selected with a filter."""
    numbered = with_row_number(
        samples, sort_order(samples, sort_by, ascending), "row_position"
    )
    return numbered.selectExpr(
        "*",
        f"(row_position - 1) DIV {page_size:d} + 1 AS page_no",
        f"int((row_position - 1) % {page_size:d} + 1) AS page_row",
    )


def find_sample(samples: DataFrame, sample_id: str) -> DataFrame:
    """Return the first row with exactly this sample ID, if any."""
    return (
        samples.filter(F.col("sample_id") == sample_id)
        .orderBy(*sort_order(samples, []))
        .limit(1)
    )


def build_sample_details(
    samples: DataFrame, matrix_rows: DataFrame, thumbnails: DataFrame
) -> DataFrame:
    """Return the first record for each sample ID, with a flag for ASV counts and the thumbnail path to display."""
    ids_with_counts = matrix_rows.select("sample_id").dropna().distinct()
    details = with_membership_flag(
        first_samples(samples), F.col("sample_id"), ids_with_counts, "has_asv"
    )
    display_path = F.when(F.col("image_available"), F.col("thumbnail_path")).alias(
        "display_path"
    )
    return with_thumbnails(details, thumbnails).select(
        "sample_id",
        COLLECTION_TIME_COLUMN,
        *MEASUREMENTS,
        "species",
        "row_no",
        "has_asv",
        "image_available",
        display_path,
    )


def unpivot_properties(samples: DataFrame) -> DataFrame:
    """Unpivot sample metadata into one row per property, with either a text or a numeric value."""
    entries = [
        f"'{name}', {name}, NULL"
        for name in ("sample_id", "species", "collection_date")
    ]
    entries += [f"'{name}', NULL, {name}" for name in MEASUREMENTS]
    return samples.selectExpr(
        "sample_id",
        f"stack({len(entries)}, {', '.join(entries)}) AS (property, text_value, number_value)",
    )


def stratified_sample(
    samples: DataFrame,
    stratum: str = "species",
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(row count / downsample_factor)`` rows per stratum, with inverse-probability weights.

    Selects the rows with the lowest hash of ``row_no``. Rows are first counted per hash range, so that
    only the ranges that contribute to the sample are ranked.
    """
    row_hash = F.xxhash64(F.lit(seed), "row_no")
    hashed = samples.withColumns(
        {
            "_ticket": row_hash,
            "_range": F.shiftright(row_hash, 64 - _SAMPLING_RANGE_BITS),
        }
    )
    stratum_window = Window.partitionBy(stratum)
    rows_before = F.sum("count").over(stratum_window.orderBy("_range")) - F.col("count")
    selected_ranges = (
        hashed.groupBy(stratum, "_range")
        .count()
        .withColumn("group_rows", F.sum("count").over(stratum_window))
        .withColumn("_quota", F.ceil(F.col("group_rows") / downsample_factor))
        .withColumn("_open_places", F.col("_quota") - rows_before)
        .filter("_open_places > 0")
        .drop("count")
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(stratum, "_range").orderBy("_ticket", "row_no")
    )
    return (
        lookup_join(hashed, selected_ranges, [stratum, "_range"], "inner")
        .withColumn("_place", rank_in_range)
        .filter("_place <= _open_places")
        .selectExpr(
            *map(quoted, samples.columns),
            "group_rows",
            "group_rows / _quota AS sample_weight",
        )
    )


def _matches_pattern(col_name: str, pattern: str) -> Column:
    return F.coalesce(F.col(col_name).rlike(f"(?iud){pattern}"), F.lit(False))
