"""Parquet, CSV, JSON and catalog sinks whose output round-trips losslessly."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brinelab.sources import filesystem

_ISO_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Escape quotes only by doubling them; by default Spark also treats backslashes and NUL as special characters.
CSV_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# An explicit line separator stops the reader from normalising line breaks inside fields.
_CSV_OPTIONS = {
    **CSV_QUOTING,
    **_ISO_TIMESTAMP_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of UTF-8 CSV files with headers, preserving whitespace and writing nulls as empty fields."""
    writer = rows.write.mode(mode).options(**_CSV_OPTIONS)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv`. Without a schema, every column is a string."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, schema=schema, multiLine=True)


def write_json(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of JSON Lines files with ISO 8601 timestamps and explicit nulls."""
    rows.write.mode(mode).options(**_ISO_TIMESTAMP_OPTIONS).json(
        path, ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_json`."""
    return spark.read.options(**_ISO_TIMESTAMP_OPTIONS).json(
        path, schema=schema, mode="FAILFAST"
    )


def read_json_with_field_counts(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read like :func:`read_json`, adding ``json_fields``: the number of fields present in each object."""
    parsed = spark.read.text(path).select(
        F.from_json(
            "value", schema, {**_ISO_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
        ).alias("record"),
        F.size(F.json_object_keys("value")).alias("json_fields"),
    )
    return parsed.select("record.*", "json_fields")


def read_json_object(spark: SparkSession, path: str) -> DataFrame:
    """Read a file containing one JSON object as one row per entry, with its ``key`` and unparsed JSON ``value``.

    The file is not splittable, so a single task parses it and the entries are then repartitioned by key.
    """
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(F.explode(entries))
        .repartition("key")
    )


def write_report(spark: SparkSession, path: str, report: Mapping[str, object]) -> None:
    """Write a small set of metrics to a single JSON file."""
    filesystem.write_text(spark, path, json.dumps(report, indent=2) + "\n")


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a saved report as a single-row DataFrame."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def publish_table(rows: DataFrame, name: str, path: str) -> None:
    """Create or replace the catalog table ``name``, stored as Parquet at ``path``."""
    location = filesystem.absolute(rows.sparkSession, path)
    rows.write.saveAsTable(name, format="parquet", mode="overwrite", path=location)
