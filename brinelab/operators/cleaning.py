"""Clean the sample register's raw string columns and cast them to their types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelab.functions.cells import as_number, as_time, unless_missing
from brinelab.functions.text import quoted
from brinelab.operators.projection import with_columns_evaluated_once

# The columns that every sample sheet must have.
REQUIRED_COLUMNS = (
    "sample_id",
    "collection_date",
    "latitude",
    "longitude",
    "depth_m",
    "species",
    "image_ref",
    "asv_table_ref",
)
MEASUREMENTS = ("latitude", "longitude", "depth_m")
COLLECTION_TIME_COLUMN = "collection_date_parsed"

# Types of the metadata columns, which become strings after a CSV round trip.
_STORED_TYPES = {
    "row_no": "bigint",
    "matrix_row_no": "bigint",
    "received_at": "timestamp_ntz",
    "image_available": "boolean",
    "has_asv": "boolean",
}


class MissingColumn(ValueError):
    """Raised when an input is missing a required column."""


def normalise_header(header: Sequence[str]) -> list[str]:
    """Trim column names and normalise required columns to their canonical case.

    Each required column resolves to the first exact match, or else the last case-insensitive match.
    Spark column names are case-insensitive, so other empty or duplicate names get their position appended.
    """
    names = [name.strip() for name in header]
    resolved_names = {}
    for required in REQUIRED_COLUMNS:
        match_positions = [
            position for position, name in enumerate(names) if name.lower() == required
        ]
        if match_positions:
            resolved_names[
                names.index(required) if required in names else match_positions[-1]
            ] = required
    used_names = {"", *resolved_names.values()}
    for position, name in enumerate(names):
        if position not in resolved_names:
            while name.lower() in used_names:
                name = f"{name}_{position + 1}"
            used_names.add(name.lower())
            resolved_names[position] = name
    return [resolved_names[position] for position in range(len(names))]


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise :class:`MissingColumn` for the first missing required column."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required if name not in existing_cols]
    if missing_cols:
        raise MissingColumn(f"The input has no column {missing_cols[0]!r}")


def clean_samples(raw_df: DataFrame, verbatim: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value markers with null, cast measurements, and add the parsed timestamp after the raw date.

    Extra columns pass through; those in ``verbatim`` also skip marker replacement. Range checks are left
    to validation. Rows are processed independently, so streaming DataFrames are supported.
    """
    raw_df = raw_df.toDF(*normalise_header(raw_df.columns)).drop(COLLECTION_TIME_COLUMN)
    require_columns(raw_df, REQUIRED_COLUMNS)
    string_cols = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and name not in verbatim
    ]
    typed_df = with_columns_evaluated_once(
        raw_df.withColumns({name: unless_missing(name) for name in string_cols}),
        {
            COLLECTION_TIME_COLUMN: as_time("collection_date"),
            **{name: as_number(name) for name in MEASUREMENTS},
        },
    )
    column_order = raw_df.columns
    column_order.insert(
        column_order.index("collection_date") + 1, COLLECTION_TIME_COLUMN
    )
    return typed_df.selectExpr(*map(quoted, column_order))


def restore_types(stored_df: DataFrame) -> DataFrame:
    """Cast a stored sample table's known columns back from strings, leaving already typed columns unchanged."""
    dtypes = dict(stored_df.dtypes)
    string_cols = {name for name, dtype in dtypes.items() if dtype == "string"}
    conversions = {
        name: as_number(name)
        for name in (*MEASUREMENTS, "env_temperature")
        if name in string_cols
    }
    conversions |= {
        name: F.col(name).try_cast(dtype)
        for name, dtype in _STORED_TYPES.items()
        if name in string_cols
    }
    if (
        "collection_date" in dtypes
        and dtypes.get(COLLECTION_TIME_COLUMN) != "timestamp_ntz"
    ):
        conversions[COLLECTION_TIME_COLUMN] = as_time("collection_date")
    if "invalid_reasons" in string_cols:
        conversions["invalid_reasons"] = F.coalesce("invalid_reasons", F.lit(""))
    return stored_df.withColumns(conversions)
