"""Column expressions for parsing CSV text when each file has its own header.

Spark's CSV reader applies one schema to all files and cannot report which file is malformed. The patterns
use possessive quantifiers throughout, so they run in linear time on cells of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from brinelab.functions.text import count_occurrences

_BYTE_ORDER_MARK = r"^\x{FEFF}"
_IN_QUOTES = r'(?:[^"]++|"")*+'
_OUTSIDE_QUOTES = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_IN_QUOTES}"|(?!")){_OUTSIDE_QUOTES}'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_RECORD_END = r"\r?\n|\z"


def records(text: Column | str) -> Column:
    """Split CSV text into records, skipping the BOM and empty lines. An unclosed quote consumes the remaining text."""
    body = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(
        body, F.lit(rf"(?!{_RECORD_END})(?:{_RECORD}(?={_RECORD_END})|(?s:.+))"), 0
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record has a quoted cell with no closing quote."""
    return ~record.rlike(rf"^{_RECORD}\z")


def cells(record: Column | str) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)


def has_more_cells_than(record: Column, limit: Column) -> Column:
    """Check whether a record has more than ``limit`` cells. Counting commas first avoids parsing most records."""
    return (count_occurrences(record, ",") >= limit) & (F.size(cells(record)) > limit)


def unquote_cell(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    pattern = rf'(?s)^"({_IN_QUOTES})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
