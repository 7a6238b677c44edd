"""Exported count matrices. Each is a ``run=<name>`` directory whose ``part-*`` files hold its lines in name order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinelab.operators.joins import broadcast_if_small, lookup_join

# Header lines can be long, so broadcast them only when there are few matrices.
_MAX_BROADCAST_HEADERS = 1000


def folder_name(column: str) -> Column:
    """Return the run name if it is a portable directory name, otherwise its SHA-1 hash prefixed with ``~``."""
    return F.when(F.col(column).rlike(r"^[\w.-]{1,200}\z"), F.col(column)).otherwise(
        F.concat(F.lit("~"), F.sha1(column))
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` partitioned by ``run``, with one file per run in each input partition.

    Every partition must be sorted by ``run`` and line, and a run's lines must also be ordered across partitions.
    """
    lines.select("run", "line_text").write.partitionBy("run").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_lines`, numbering the lines from per-split counts to avoid shuffling them."""
    split_keys = ["run", "file_name", "file_block_start"]
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.regexp_extract("_metadata.file_path", "/run=([^/]*)/[^/]*$", 1).alias("run"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    split_stats = lines.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(
        Window.partitionBy("run").orderBy(*split_keys[1:])
    ) - F.col("last")
    split_offsets = broadcast_if_small(
        split_stats.select(*split_keys, offset.alias("shift"))
    )
    return lookup_join(lines, split_offsets, split_keys).selectExpr(
        "run", "serial + shift AS line_no", "line_text"
    )


def with_headers(files: DataFrame, root: str) -> DataFrame:
    """Prepend a matrix's header and taxonomy row to every part file after the first, so each loads independently.

    ``files`` has ``file_text`` and a ``file_name`` relative to ``root``. Files outside run directories are unchanged.
    """
    file_path = F.concat(F.lit(f"{root}/"), "file_name")
    files = files.withColumn(
        "_run", F.regexp_extract(file_path, r"^(.*/run=[^/]*)/part-[^/]*$", 1)
    )
    file_head = F.struct(
        "file_name", F.substring_index("file_text", "\n", 2).alias("header")
    )
    runs = (
        files.filter("_run != ''")
        .groupBy("_run")
        .agg(F.min(file_head).alias("_first"), F.count("*").alias("parts"))
    )
    multipart_runs = broadcast_if_small(
        runs.filter("parts > 1").drop("parts"), _MAX_BROADCAST_HEADERS
    )
    header = F.when(
        F.col("file_name") > F.col("_first.file_name"), F.col("_first.header")
    )
    result = lookup_join(files, multipart_runs, "_run").withColumn(
        "file_text", F.concat_ws("\n", header, "file_text")
    )
    return result.drop("_run", "_first")
