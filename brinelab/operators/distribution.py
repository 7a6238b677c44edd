"""Repartitioning helpers for inputs too small to split, and for files or groups too large for one task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelab.operators.joins import broadcast_if_small, lookup_join

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage that is compute-heavy relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to get one split per core. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def explode_and_repartition(
    files: DataFrame, array_col: str, block_size: int = 256
) -> DataFrame:
    """Explode each file's array into one row per ``element``, with a 1-based ``element_no``.

    Arrays are repartitioned in blocks so that a large file is processed by multiple tasks. The result
    stays partitioned by ``file_name`` and ``block_no``.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(array_col), F.lit(1)), F.lit(block_size)
    )
    blocks = F.transform(starts, lambda start: F.slice(array_col, start, block_size))
    return (
        files.select("*", F.posexplode(blocks).alias("block_no", "_block"))
        .drop(array_col)
        .repartition("file_name", "block_no")
        .select("*", F.posexplode("_block").alias("_offset", "element"))
        .withColumn(
            "element_no",
            F.col("block_no").cast("bigint") * block_size + F.col("_offset") + 1,
        )
        .drop("_block", "_offset")
    )


def split_into_blocks(df: DataFrame, group_col: str, block_size: int) -> DataFrame:
    """Hash-partition each group of distinct rows into blocks of about ``block_size`` rows.

    Returns the group key, its number of ``blocks``, the ``block_no`` and its ``members``: an array of structs
    of the other columns, the first of which must be unique within a group. Reads ``df`` twice.
    """
    member_cols = [name for name in df.columns if name != group_col]
    block_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        lookup_join(df, block_counts, group_col, "inner")
        .groupBy(
            group_col,
            "blocks",
            F.pmod(F.xxhash64(member_cols[0]), "blocks").alias("block_no"),
        )
        .agg(F.collect_list(F.struct(*member_cols)).alias("members"))
    )


def build_comparison_tiles(df: DataFrame, group_col: str, block_size: int) -> DataFrame:
    """Split each group's pairwise comparisons into tiles of bounded size, distributed across all tasks.

    A tile holds the member arrays ``left`` and ``right``; each pair of group members occurs in exactly one
    tile. In a ``diagonal`` tile both arrays are the same block. A group that fits in one tile is shuffled
    only once. Reads ``df`` several times.
    """
    large_groups = broadcast_if_small(
        df.groupBy(group_col)
        .count()
        .filter(F.col("count") > block_size)
        .select(group_col)
    )
    single_tiles = (
        lookup_join(df, large_groups, group_col, "left_anti")
        .repartition(group_col)
        .groupBy(group_col)
        .agg(F.collect_list(F.struct(*df.drop(group_col).columns)).alias("left"))
        .filter(F.size("left") > 1)
        .withColumns({"right": F.col("left"), "diagonal": F.lit(True)})
    )
    if large_groups.isEmpty():
        return single_tiles
    blocks = split_into_blocks(
        lookup_join(df, large_groups, group_col, "left_semi"), group_col, block_size
    )
    right_block_no = F.explode(F.sequence("block_no", F.col("blocks") - 1))
    left = blocks.select(
        group_col,
        "block_no",
        F.col("members").alias("left"),
        right_block_no.alias("partner"),
    )
    right = blocks.select(
        group_col, F.col("block_no").alias("partner"), F.col("members").alias("right")
    )
    return (
        left.join(right.hint("merge"), [group_col, "partner"])
        .repartition(task_count(df.sparkSession), group_col, "block_no", "partner")
        .select(
            group_col,
            "left",
            "right",
            (F.col("block_no") == F.col("partner")).alias("diagonal"),
        )
        .unionByName(single_tiles)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of the input files from query plan statistics, without running a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
