"""String expressions for names and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; source headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"^{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def normalise_name(name: Column | str) -> Column:
    """Trim and lowercase a scientific name for comparison."""
    return F.lower(trimmed(name))


def count_occurrences(text: Column, separator: str) -> Column:
    """Count the occurrences of a single-byte separator in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator)))


def base_name(path: Column | str) -> Column:
    """Return the text after the last forward slash, or the whole path if there is none."""
    return F.substring_index(path, "/", -1)
