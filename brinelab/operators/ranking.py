"""Ranking and cumulative aggregations that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelab.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from brinelab.scratch import checkpoint

SortOrder = Sequence[Column | str]

# There is one offset per partition and group. Above this limit, the groups are small and a regular join is used.
_MAX_BROADCAST_OFFSETS = 100_000


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, groups: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, groups, order_by, 1, "_rank").drop("_rank")


def deduplicate_wide_table(
    df: DataFrame, groups: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first row of each group in a wide table, avoiding a shuffle of unique keys where possible.

    The input is scanned multiple times, so it should be materialised. Duplicates are detected by hashing the
    group key; a collision only sends a few extra rows through the sort.
    """
    key_hash = F.xxhash64(*groups)
    duplicate_hashes = checkpoint(
        df.groupBy(key_hash.alias("_group"))
        .count()
        .filter("count > 1")
        .select("_group")
    )
    num_duplicate_hashes = duplicate_hashes.count()
    if num_duplicate_hashes > BROADCAST_ROWS:
        return first_per_group(df, groups, order_by)
    if not num_duplicate_hashes:
        return df
    unique_rows, duplicate_rows = [
        df.join(F.broadcast(duplicate_hashes), key_hash == F.col("_group"), how)
        for how in ("anti", "semi")
    ]
    return unique_rows.unionByName(first_per_group(duplicate_rows, groups, order_by))


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based row number per group, or globally if ``groups`` is empty. ``order_by`` must have no ties."""
    partitioned = _range_partition_and_sort(df, [*groups, *order_by])
    partition_stats = partitioned.groupBy("_slice", *groups).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = _sum_preceding("_rows", groups, "_slice") - F.col("_first") + 1
    offsets = partition_stats.select("_slice", *groups, offset.alias("_shift"))
    return (
        lookup_join(
            partitioned,
            broadcast_if_small(offsets, _MAX_BROADCAST_OFFSETS),
            ["_slice", *groups],
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def assign_compact_ids(
    df: DataFrame, key: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Assign unique, nearly contiguous zero-based IDs to distinct keys without a global sort.

    Keys are hashed into buckets whose IDs are interleaved: an ID modulo ``num_buckets`` is its key's bucket.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(num_buckets))
    return df.withColumn(
        output_col,
        (F.row_number().over(Window.partitionBy(bucket).orderBy(key)) - 1) * num_buckets
        + bucket,
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    groups: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group. ``order_by`` must have no ties."""
    partitioned = _range_partition_and_sort(df, [*groups, *order_by])
    totals = partitioned.groupBy("_slice", *groups).agg(
        F.sum(value_col).alias("_total")
    )
    offsets = totals.select(
        "_slice", *groups, _sum_preceding("_total", groups, "_slice").alias("_shift")
    )
    local_sums = partitioned.withColumn(
        output_col, _sum_preceding(value_col, ["_slice", *groups], "_serial")
    )
    return (
        lookup_join(
            local_sums,
            broadcast_if_small(offsets, _MAX_BROADCAST_OFFSETS),
            ["_slice", *groups],
        )
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_running_min(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the running minimum of ``value_col``, including the current row. ``order_by`` must have no ties."""
    partitioned = _range_partition_and_sort(df, order_by)
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_mins = partitioned.groupBy("_slice").agg(
        F.min(F.min(value_col)).over(preceding_window).alias("_carried")
    )
    running_min = F.least(
        "_carried",
        F.min(value_col).over(Window.partitionBy("_slice").orderBy("_serial")),
    )
    result = lookup_join(
        partitioned, broadcast_if_small(preceding_mins), "_slice"
    ).withColumn(output_col, running_min)
    return result.drop("_slice", "_serial", "_carried")


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into balanced range partitions, so that only per-partition totals are accumulated sequentially.

    Spark resamples the range boundaries on each execution; the checkpoint ensures both consumers see the same ones.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )


def _sum_preceding(value_col: str, groups: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))
