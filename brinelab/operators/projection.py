"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references it. A single-row
    generator prevents that, while filters on other columns are still pushed down to the scan.
    """
    aliases = {name: f"_once_{name}" for name in columns}
    generated = df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*aliases.values())
    )
    return generated.withColumns(
        {name: F.expr(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def with_columns_from_array(
    df: DataFrame, names: Sequence[str], values: Column
) -> DataFrame:
    """Set the named columns to the elements of an array, in order."""
    elements = {name: F.expr(f"_values[{index}]") for index, name in enumerate(names)}
    return df.withColumn("_values", values).withColumns(elements).drop("_values")
