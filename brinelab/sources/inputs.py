"""Read job inputs from Parquet tables or raw source files.

A path is treated as a table if its name ends in ``.parquet``, or if it is a folder containing such files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brinelab.functions import csv_text
from brinelab.functions.text import base_name
from brinelab.operators.cleaning import normalise_header
from brinelab.sources import filesystem, run_folders
from brinelab.sources.records import CSV_QUOTING
from brinelab.sources.tables import SCHEMAS

_CORRUPT_RECORD_COLUMN = "_odd_record"


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    _require_path(spark, path)
    return spark.read.parquet(path)


def open_samples(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a sample table, or CSV files with a common header as string columns. Add ``row_no`` if missing.

    A record with more fields than the header fails the job rather than losing data. Spark cannot split
    multiline CSV files, so pass ``multiline=False`` for a single large file with no embedded line breaks.
    """
    df = (
        open_table(spark, path)
        if _is_table(spark, path)
        else _read_sample_csv(spark, path, multiline)
    )
    return _numbered(df)


def open_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide count matrix, with ``row_no``, from a table, a TSV file of any size or an exported run's folder."""
    if _is_table(spark, path):
        return _numbered(open_table(spark, path))
    first_part, *remaining_parts = filesystem.glob_paths(spark, f"{path}/part-*") or [
        path
    ]
    header_row = spark.read.text(first_part).filter("value != ''").first()
    header = header_row.value.split("\t") if header_row else []
    # An extra column captures the first field beyond the header's width.
    schema = _string_schema([*header, _CORRUPT_RECORD_COLUMN])
    options = {"sep": "\t", "quote": "", "maxColumns": 2 * len(header) + 1000}
    df = spark.read.options(**options).csv(first_part, schema, header=True)
    if remaining_parts:
        df = df.union(spark.read.options(**options).csv(remaining_parts, schema))
    return _numbered(
        df.filter(_raise_if_too_long(F.isnotnull(_CORRUPT_RECORD_COLUMN), df[0])).drop(
            _CORRUPT_RECORD_COLUMN
        )
    )


def open_binary_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> DataFrame:
    """Read a table of binary files, or load a folder as (``file_name``, ``modified_at``, ``file_bytes``).

    Spark skips empty files and names that start with a dot or an underscore.
    """
    if _is_table(spark, path):
        return open_table(spark, path)
    return _list_files(spark, path, recursive).selectExpr(
        "file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        "content AS file_bytes",
    )


def open_grid_files(
    spark: SparkSession, path: str, part_bytes: int = 64 * 2**20
) -> DataFrame:
    """Read a table or folder of NetCDF files. Files over ``part_bytes`` yield a ``file_uri`` and a ``parts`` count.

    Multiple tasks then read ranges of each large file, through PyArrow's file systems rather than Hadoop's.
    """
    if _is_table(spark, path):
        return open_table(spark, path)
    files = _list_files(spark, path, recursive=False)
    small_files = files.filter(F.col("length") <= part_bytes).selectExpr(
        "file_name", "content AS file_bytes"
    )
    uri = F.regexp_replace("_metadata.file_path", "^s3a:", "s3:")
    num_parts = F.ceil(F.col("length") / part_bytes)
    large_files = files.filter(F.col("length") > part_bytes).select(
        "file_name", uri.alias("file_uri"), num_parts.alias("parts")
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def open_images(spark: SparkSession, path: str) -> DataFrame:
    """Read images from a table or a flat folder. Return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["image_files"])
    return open_binary_files(spark, path)


def open_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of text files, or all UTF-8 files under a folder as (``file_name``, ``delivered_at``, ``file_text``)."""
    if _is_table(spark, path):
        return open_table(spark, path)
    return open_binary_files(spark, path, recursive=True).selectExpr(
        "file_name",
        "modified_at AS delivered_at",
        "make_valid_utf8(string(file_bytes)) AS file_text",
    )


def open_matrix_files(spark: SparkSession, path: str) -> DataFrame:
    """Read count matrix files like ``open_text_files``, also handling runs exported as multiple part files."""
    files = open_text_files(spark, path)
    return (
        files
        if _is_table(spark, path)
        else run_folders.with_headers(files, filesystem.absolute(spark, path))
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")


def _is_table(spark: SparkSession, path: str) -> bool:
    _require_path(spark, path)
    return path.rstrip("/").endswith(".parquet") or filesystem.glob_exists(
        spark, f"{path}/*.parquet"
    )


def _list_files(spark: SparkSession, path: str, recursive: bool) -> DataFrame:
    """Load a folder or single file with the ``binaryFile`` source, adding a ``file_name`` relative to the folder."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=recursive)
    relative_path = F.substr("path", F.lit(len(filesystem.absolute(spark, path)) + 2))
    file_name = F.coalesce(F.nullif(relative_path, F.lit("")), base_name("path"))
    return files.withColumn("file_name", file_name)


def _string_schema(column_names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _numbered(df: DataFrame) -> DataFrame:
    return (
        df
        if "row_no" in df.columns
        else df.selectExpr("monotonically_increasing_id() + 1 AS row_no", "*")
    )


def _raise_if_too_long(has_extra_fields: Column, first_field: Column) -> Column:
    message = F.concat_ws(
        ": ", F.lit("A record has more cells than the header"), first_field
    )
    return F.when(has_extra_fields, F.raise_error(message)).otherwise(True)


def _read_sample_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    options = {**CSV_QUOTING, "multiLine": multiline, "columnPruning": False}
    header = [
        field or "" for field in spark.read.options(**options).csv(path).first() or ()
    ]
    column_names = normalise_header(header)
    # Spark can validate every file's header only if the raw names form a valid schema (unique and non-empty).
    is_valid_header = len({field.lower() for field in header} - {""}) == len(header)
    schema = _string_schema(
        [*(header if is_valid_header else column_names), _CORRUPT_RECORD_COLUMN]
    )
    df = spark.read.options(**options).csv(
        path,
        schema,
        header=True,
        enforceSchema=not is_valid_header,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    df = df.toDF(*column_names, _CORRUPT_RECORD_COLUMN)
    has_extra_fields = csv_text.has_more_cells_than(
        F.col(_CORRUPT_RECORD_COLUMN), F.lit(len(header))
    )
    return df.filter(_raise_if_too_long(has_extra_fields, df[0])).drop(
        _CORRUPT_RECORD_COLUMN
    )
