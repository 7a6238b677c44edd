"""Date and time expressions for ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_label(name: str) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return F.substring(F.col(name).cast("date").cast("string"), 1, 7)


def month_number(name: str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(name) * 12 + F.month(name)


def period_start(name: str, period: str) -> Column:
    """Truncate to the first day of the ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(F.col(name).cast("date"), period)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, including the fractional part."""
    return (
        (timestamp - timestamp_ntz_literal(date(1970, 1, 1)))
        .cast("decimal(18, 6)")
        .cast("double")
    )
