"""Validate and parse sample CSV files (``file_name``, ``delivered_at``, ``file_text``) using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelab.functions import csv_text
from brinelab.functions.text import trimmed
from brinelab.operators.cleaning import REQUIRED_COLUMNS, clean_samples
from brinelab.operators.distribution import explode_and_repartition
from brinelab.operators.projection import with_columns_evaluated_once
from brinelab.operators.validation import validate


def check(files: DataFrame) -> DataFrame:
    """Return each file's status: ``empty``, ``malformed``, ``missing_column``, or ``ok`` with its record count."""
    return _with_file_status(files).selectExpr(
        "file_name",
        "status",
        "IF(status = 'missing_column', first_absent, NULL) AS missing_column",
        "IF(status = 'ok', bigint(size(records) - 1), NULL) AS records",
    )


def parse_sample_records(files: DataFrame) -> DataFrame:
    """Parse, clean and validate the records of all files with status ``ok``, numbered per file in ``record_no``."""
    valid_files = (
        _with_file_status(files)
        .filter("status = 'ok'")
        .selectExpr(
            "file_name",
            "delivered_at",
            "positions",
            "slice(records, 2, size(records)) AS body",
        )
    )
    records = with_columns_evaluated_once(
        explode_and_repartition(valid_files, "body"),
        {"cells": csv_text.cells("element")},
    )
    values = F.transform(
        "positions", lambda position: csv_text.unquote_cell(F.get("cells", position))
    )
    raw_samples = with_columns_evaluated_once(records, {"values": values}).selectExpr(
        "file_name",
        "element_no AS record_no",
        *[f"values[{index}] AS {name}" for index, name in enumerate(REQUIRED_COLUMNS)],
        "delivered_at",
    )
    return validate(
        clean_samples(raw_samples, verbatim=["file_name"]), flag_duplicates=False
    )


def _with_file_status(files: DataFrame) -> DataFrame:
    """Add each file's ``records``, the ``positions`` of the required columns, and its ``status``."""
    files = with_columns_evaluated_once(
        files, {"records": csv_text.records("file_text")}
    )
    header = F.transform(
        csv_text.cells(F.get("records", 0)),
        lambda cell: trimmed(csv_text.unquote_cell(cell)),
    )
    files = with_columns_evaluated_once(files, {"header": header})
    required_cols = F.lit(list(REQUIRED_COLUMNS))
    files = with_columns_evaluated_once(
        files, {"positions": F.transform(required_cols, _find_header_index)}
    )

    has_extra_cells = F.exists(
        "records", lambda record: csv_text.has_more_cells_than(record, F.size("header"))
    )
    first_missing_col = F.get(
        F.filter(required_cols, lambda _, index: F.get("positions", index).isNull()), 0
    )
    status = (
        F.when(F.isnull("header"), "empty")
        .when(
            csv_text.has_unclosed_quote(F.try_element_at("records", F.lit(-1)))
            | has_extra_cells,
            "malformed",
        )
        .when(first_missing_col.isNotNull(), "missing_column")
        .otherwise("ok")
    )
    return with_columns_evaluated_once(
        files, {"status": status, "first_absent": first_missing_col}
    )


def _find_header_index(name: Column) -> Column:
    """Return the header index of the first exact match for ``name``, else the last case-insensitive match, else null."""
    exact_matches = F.transform(
        "header", lambda cell, index: F.when(cell == name, index)
    )
    case_insensitive_matches = F.transform(
        "header", lambda cell, index: F.when(F.lower(cell) == name, index)
    )
    return F.coalesce(F.array_min(exact_matches), F.array_max(case_insensitive_matches))
