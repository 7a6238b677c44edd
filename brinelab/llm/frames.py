"""Shared operator utilities for preserving input columns and processing rows in Python."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into the ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unpack_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace any fields with the same name."""
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_columns
    )


def make_document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each document in a batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*[value.as_py() for value in row]) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)


@contextmanager
def setting(spark: SparkSession, key: str, value: int | bool) -> Iterator[None]:
    """Override a Spark config for jobs run inside the block. Use only for settings that do not affect results."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def flag_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each group. Rows must be sorted by the keys."""
    is_group_start = np.ones(len(keys[0]), bool)
    is_group_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_group_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Align sorted batches to group boundaries, so many small groups can be processed at once without being split."""
    remainder = None
    for batch in filter(len, batches):
        table = (
            pa.table(batch)
            if remainder is None
            else pa.concat_tables([remainder, pa.table(batch)]).combine_chunks()
        )
        last_group_start = np.flatnonzero(
            flag_group_starts(*[table[key].to_numpy() for key in keys])
        )[-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        remainder = table.slice(last_group_start)
    if remainder is not None:
        yield remainder
