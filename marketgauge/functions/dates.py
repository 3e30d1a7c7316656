"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: str, end: str) -> Column:
    """Return the calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return F.datediff(F.col(end).cast("date"), F.col(start).cast("date")).cast("bigint")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    seconds = (F.col(end) - F.col(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600
