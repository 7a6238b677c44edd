"""Distributions and summary statistics of sample tables."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from brinelab.functions.text import quoted
from brinelab.functions.times import epoch_seconds, month_label
from brinelab.operators.cleaning import COLLECTION_TIME_COLUMN
from brinelab.operators.joins import lookup_join
from brinelab.operators.quantiles import RankSearch, find_values_at_ranks
from brinelab.scratch import checkpoint

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_DESCRIBE_SCHEMA = pa.schema(
    {"column_name": pa.string(), "value_count": pa.int64()}
    | dict.fromkeys(
        ["mean_value", "std_value", "min_value", *_QUARTILES, "max_value"], pa.float64()
    )
)
_ROW_NUMBER_COLUMNS = ("row_no", "matrix_row_no")


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding row numbers."""
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in _ROW_NUMBER_COLUMNS]


def count_by_species(samples: DataFrame) -> DataFrame:
    """Count ``samples`` per non-null species, without normalising the names."""
    return (
        samples.filter("species IS NOT NULL")
        .groupBy("species")
        .agg(F.count("*").alias("samples"))
    )


def species_counts(samples: DataFrame) -> DataFrame:
    """Return each species' row count and its share of the rows with a non-null species."""
    counts = count_by_species(samples)
    return counts.withColumn(
        "sample_share", F.col("samples") / counts.agg(F.sum("samples")).scalar()
    )


def get_top_species(samples: DataFrame, limit: int) -> dict[str, int]:
    """Collect the row counts of the top ``limit`` species, ordered by descending count and then by name."""
    return dict(
        count_by_species(samples).orderBy(F.desc("samples"), "species").take(limit)
    )


def top_species(samples: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the top ``limit`` species by sample count, with shares relative to those species only."""
    sort_order = F.desc("samples"), F.asc("species")
    # The unpartitioned window runs in a single task, but over at most `limit` rows.
    window = Window.orderBy(*sort_order)
    top_total = F.sum("samples").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top_counts = count_by_species(samples).orderBy(*sort_order).limit(limit)
    return top_counts.select(
        F.row_number().over(window).alias("species_rank"),
        "*",
        (F.col("samples") / top_total).alias("pie_share"),
    )


def monthly_counts(samples: DataFrame) -> DataFrame:
    """Count rows per collection month. Months with no samples are omitted."""
    dated = samples.filter(F.isnotnull(COLLECTION_TIME_COLUMN))
    return dated.groupBy(
        month_label(COLLECTION_TIME_COLUMN).alias("collection_month")
    ).agg(F.count("*").alias("samples"))


def histograms(
    rows: DataFrame, columns: Sequence[str], bins: int, resolution: float = 0.0
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    ``metric`` holds the column name. A column whose range is at most ``resolution`` gets a single bin.
    """
    values = _unpivot_values(rows, columns).select(
        F.get(F.lit(list(columns)), "position").alias("metric"), "value"
    )
    span = F.max("value") - F.min("value")
    ranges = values.groupBy("metric").agg(
        F.min("value").alias("low"),
        span.alias("span"),
        F.when(span > resolution, bins).otherwise(1).alias("bins"),
    )
    bin_no = F.expr(
        "int(greatest(0, least(bins - 1, floor(try_divide(bins * (value - low), span)))) + 1)"
    )
    # Safe to broadcast: there is at most one range row per requested column.
    bin_counts = (
        lookup_join(values, F.broadcast(ranges), "metric")
        .groupBy("metric", bin_no.alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), "bins")))
    return lookup_join(all_bins, bin_counts, ["metric", "bin_no"]).selectExpr(
        "metric",
        "bin_no",
        "low + (bin_no - 1) * span / bins AS bin_start",
        "low + bin_no * span / bins AS bin_end",
        "coalesce(count, 0) AS samples",
    )


def describe(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact interpolated quartiles per column.

    Defaults to all numeric and timestamp columns. Timestamps are reported in epoch seconds, with a null standard
    deviation. Quartiles use a count-based rank search, which avoids both shuffling a column and holding it in a
    single task, as Spark's exact ``percentile`` does.
    """
    timestamp_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    columns = list(columns or numeric_columns(rows) + timestamp_cols)
    numeric_df = rows.withColumns(
        {name: epoch_seconds(F.col(quoted(name))) for name in timestamp_cols}
    )
    values = _unpivot_values(numeric_df, columns)
    agg_funcs = F.count, F.avg, F.stddev_samp, F.min, F.max
    summaries = {
        row[0]: row[1:]
        for row in values.groupBy("position")
        .agg(*[f("value") for f in agg_funcs])
        .collect()
    }
    searches = {
        RankSearch(position, round_func((count - 1) * quantile), min_value, max_value)
        for position, (count, _, _, min_value, max_value) in summaries.items()
        for quantile in _QUARTILES.values()
        for round_func in (math.floor, math.ceil)
    }
    values_by_rank = find_values_at_ranks(values, searches)

    column_stats = [{"column_name": name, "value_count": 0} for name in columns]
    for position, (count, mean, stddev, min_value, max_value) in summaries.items():
        column_stats[position].update(
            value_count=count, mean_value=mean, min_value=min_value, max_value=max_value
        )
        column_stats[position]["std_value"] = (
            None if columns[position] in timestamp_cols else stddev
        )
        for name, quantile in _QUARTILES.items():
            rank = (count - 1) * quantile
            lower = values_by_rank[position, math.floor(rank)]
            upper = values_by_rank[position, math.ceil(rank)]
            column_stats[position][name] = lower + (upper - lower) * (rank % 1)
    return rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(column_stats, _DESCRIBE_SCHEMA)
    )


def dashboard_cube(
    samples: DataFrame, diversity: DataFrame, band_metres: float = 100
) -> DataFrame:
    """Build a cube of sample counts, mean depth and mean diversity by species, month and depth band.

    ``rolled_up`` is the grouping ID bitmask (species = 4, month = 2, depth band = 1), which distinguishes
    rolled-up dimensions from null values.
    """
    facts = samples.select(
        "sample_id",
        "depth_m",
        "species",
        month_label(COLLECTION_TIME_COLUMN).alias("collection_month"),
        (F.col("depth_m") - F.col("depth_m") % band_metres).alias("depth_band"),
    )
    dimensions = ["species", "collection_month", "depth_band"]
    cube = lookup_join(
        facts, diversity.select("sample_id", "shannon_diversity"), "sample_id"
    ).cube(*dimensions)
    return cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("samples"),
        F.count_distinct("sample_id").alias("sample_ids"),
        F.avg("depth_m").alias("depth_mean"),
        F.avg("shannon_diversity").alias("shannon_mean"),
    ).select(
        "rolled_up", *dimensions, "samples", "sample_ids", "depth_mean", "shannon_mean"
    )


def _unpivot_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to non-null (``position``, ``value``) rows, checkpointing so all passes see the same data."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    arrays = checkpoint(rows.selectExpr(f"array({cast_exprs}) AS numbers"))
    return arrays.selectExpr("posexplode(numbers) AS (position, value)").dropna()
