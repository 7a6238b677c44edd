"""Operators for the wide count matrix: ``row_no``, ``sample_id`` and one string column per feature.

The first row may hold each feature's taxon instead of counts. These functions read that row
eagerly; the rest of the matrix is evaluated lazily.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from brinelab.functions.cells import (
    PLAIN_COUNT_PATTERN,
    as_count,
    as_count_array,
    as_string_array,
)
from brinelab.operators.projection import (
    with_columns_evaluated_once,
    with_columns_from_array,
)

# How to detect whether the first row holds taxon names: by cell content, by label, or not at all.
TaxonomyRow = Literal["auto", "label", "none"]

TAXONOMY_LABEL = "taxonomy"

_KEYS = ("row_no", "sample_id")


def feature_columns(matrix: DataFrame) -> list[str]:
    """Return the feature column names as they appear in the header."""
    return [name for name in matrix.columns if name not in _KEYS]


def contains_taxon_names(cells: Column) -> Column:
    """Check whether a row's feature cells look like taxa, meaning any is null or not a plain count."""
    return F.exists(
        cells, lambda cell: cell.isNull() | ~cell.rlike(PLAIN_COUNT_PATTERN)
    )


def drop_taxonomy_row(
    matrix: DataFrame, taxonomy_mode: TaxonomyRow = "auto"
) -> DataFrame:
    """Drop the taxonomy row, if any, leaving the remaining cells as strings."""
    return _drop_row(matrix, _find_taxonomy_row(matrix, taxonomy_mode))


def to_wide_counts(matrix: DataFrame, taxonomy_mode: TaxonomyRow = "auto") -> DataFrame:
    """Parse the feature cells of each data row as counts. Invalid values become 0; negative counts are kept."""
    features = feature_columns(matrix)
    return with_columns_from_array(
        drop_taxonomy_row(matrix, taxonomy_mode), features, as_count_array(features)
    )


def to_long_counts(matrix: DataFrame, taxonomy_mode: TaxonomyRow = "auto") -> DataFrame:
    """Unpivot the data rows to one row per positive count ``n``, with the feature's ``taxon`` if available."""
    features = feature_columns(matrix)
    taxonomy_row = _find_taxonomy_row(matrix, taxonomy_mode)
    counts = unpivot_positive_counts(_drop_row(matrix, taxonomy_row), _KEYS, features)
    taxon = _element_at_position(taxonomy_row.taxa if taxonomy_row else [])
    return counts.select("row_no", "asv_id", "sample_id", "n", taxon.alias("taxon"))


def unpivot_positive_counts(
    wide_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the positive counts of a wide table (e.g. the unified one) to keys, ``position``, ``n``, ``asv_id``."""
    cells = wide_df.select(
        *keys, F.posexplode(as_string_array(features)).alias("position", "cell")
    ).filter("cell != '0'")
    counts = (
        with_columns_evaluated_once(cells, {"n": as_count("cell")})
        .filter("n > 0")
        .drop("cell")
    )
    return counts.withColumn("asv_id", _element_at_position(features))


def _find_taxonomy_row(matrix: DataFrame, taxonomy_mode: TaxonomyRow) -> Row | None:
    """Return the taxonomy row, including ``row_no`` and ``taxa``, or None if there is none."""
    predicates = {
        "auto": contains_taxon_names(F.col("taxa")),
        "label": F.col("sample_id") == TAXONOMY_LABEL,
        "none": F.lit(False),
    }
    # Finding the minimum row_no scans only one column; fetching the row is then a pushed-down point lookup.
    first_row = (
        matrix.filter(F.col("row_no") == matrix.agg(F.min("row_no")).first()[0])
        .select(*_KEYS, as_string_array(feature_columns(matrix)).alias("taxa"))
        .withColumn("is_taxonomy", predicates[taxonomy_mode])
        .first()
    )
    return first_row if first_row and first_row.is_taxonomy else None


def _drop_row(matrix: DataFrame, row: Row | None) -> DataFrame:
    return matrix.filter(F.col("row_no") != row.row_no) if row else matrix


def _element_at_position(values: Sequence[str | None]) -> Column:
    return F.get(F.lit(list(values)).cast("array<string>"), "position")
