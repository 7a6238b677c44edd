"""Strict parsers for manually entered text cells.

Spark's built-in casts are too lenient (``5f`` as a number, ``2023`` as a date), so each parser first validates
the cell against a regex. The parsers take a column name and are written as SQL strings, which keeps plans over
hundreds of columns fast to build.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from brinelab.functions.text import WHITE_SPACE, quoted

# Strings treated as null: the markers used in field sheets, followed by common spreadsheet variants.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "NULL",
    "-999",
    "-9999",
    "n/a",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_YEAR_1678_TO_2261 = (
    r"(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
)
_DATE = rf"{_YEAR_1678_TO_2261}(?:-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE_AFTER_TIME = r"(?<=:[0-9]{2})(?:Z|[+-][0-9]{2}:[0-9]{2})"

# Count format written by sequencers: digits only, with at most one decimal point.
PLAIN_COUNT_PATTERN = rf"^{_DECIMAL}\z"


def unless_missing(name: str) -> Column:
    """Return the cell value, or null if it exactly matches a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"IF({quoted(name)} IN ({markers}), NULL, {quoted(name)})")


def as_number(name: str) -> Column:
    """Parse the cell as a finite decimal number with optional sign and exponent; null if invalid."""
    cell_sql = _string_sql(name)
    is_plain_decimal = rf"{cell_sql} RLIKE r'^-?[0-9]{{1,18}}+\.?+[0-9]{{0,18}}+\z'"
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return F.expr(
        f"IF({is_plain_decimal}, double({cell_sql}), nanvl({_parse_number_sql(cell_sql)} % double('Infinity'), NULL))"
    )


def as_count(name: str) -> Column:
    """Parse the cell as a count, truncating toward zero; 0 if it is not numeric or overflows 64 bits."""
    return F.expr(_parse_count_sql(_string_sql(name)))


def as_count_array(names: Sequence[str]) -> Column:
    """Parse columns into an array of counts. One expression per column would exceed the JVM's code size limit."""
    return F.expr(
        f"transform({_string_array_sql(names)}, cell -> {_parse_count_sql('cell')})"
    )


def as_string_array(names: Sequence[str]) -> Column:
    """Combine columns into an array of strings."""
    return F.expr(_string_array_sql(names))


def as_time(name: str) -> Column:
    """Parse the cell as a ``TIMESTAMP_NTZ``; null if invalid.

    Accepts ``yyyy-MM-dd`` and ``yyyy/MM/dd`` with an optional ``HH:mm:ss``. A zone offset after the time is
    ignored, because samples are recorded in the ship's local time.
    """
    pattern = _full_match_literal(f"({_DATE}(?:{_TIME})?)(?:{_ZONE_AFTER_TIME})?")
    return F.expr(
        f"try_cast(replace(regexp_extract({_string_sql(name)}, {pattern}, 1), '/', '-') AS TIMESTAMP_NTZ)"
    )


def _string_sql(name: str) -> str:
    return f"string({quoted(name)})"


def _string_array_sql(names: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(_string_sql, names))}) AS ARRAY<STRING>)"


def _full_match_literal(pattern: str) -> str:
    """Build a SQL regex literal that matches the entire cell, ignoring surrounding whitespace."""
    return rf"r'^{WHITE_SPACE}*+{pattern}{WHITE_SPACE}*+\z'"


def _parse_number_sql(cell_sql: str) -> str:
    """Build SQL that parses a cell as a double. The result may be infinite."""
    stripped_sql = f"regexp_replace({cell_sql}, r'{WHITE_SPACE}', '')"
    return f"IF({cell_sql} RLIKE {_full_match_literal(f'[+-]?{_DECIMAL}(?:{_EXPONENT})?')}, double({stripped_sql}), NULL)"


def _parse_count_sql(cell_sql: str) -> str:
    # If the value starts and ends with a digit, Spark's cast is strict and several times faster than a regex.
    digit_at_both_ends = " AND ".join(
        f"contains('0123456789', substr({cell_sql}, {pos}, 1))" for pos in (1, -1)
    )
    integer_part_sql = rf"""CASE
        WHEN {cell_sql} = '' THEN '0'
        WHEN {digit_at_both_ends} AND NOT contains({cell_sql}, '.') THEN {cell_sql}
        WHEN {cell_sql} RLIKE {_full_match_literal(f"[+-]?{_DECIMAL}")} THEN regexp_replace({cell_sql}, r'{WHITE_SPACE}|\.[0-9]*', '')
    END"""
    scientific_sql = f"IF({cell_sql} RLIKE '[eE]', {_parse_number_sql(cell_sql)}, NULL)"
    return f"coalesce(try_cast({integer_part_sql} AS BIGINT), try_cast({scientific_sql} AS BIGINT), 0)"
