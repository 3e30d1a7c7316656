"""Conversions from raw values to the core layer's types.

Results are independent of the session time zone and of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A precision of 28 lets Spark add and sum these amounts without reducing the scale of 9.
DECIMAL_TYPE = "decimal(28,9)"

# Matches exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a calendar year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def try_parse_timestamp(column: str) -> Column:
    """Parse a string as ``timestamp_ntz``; return null for an unexpected format or invalid date."""
    text = F.col(column)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def exact_number(column: str) -> Column:
    """Cast a number to ``DECIMAL_TYPE`` with rounding; overflow fails the job."""
    return _cast_or_fail(column, DECIMAL_TYPE)


def zip_number(column: str) -> Column:
    """Cast a zip prefix to an integer to normalize leading zeros; invalid values fail the job."""
    return _cast_or_fail(column, "bigint")


def _cast_or_fail(column: str, data_type: str) -> Column:
    value = F.col(column)
    message = F.concat(
        F.lit(f"{column} cannot be read as {data_type}: "), value.cast("string")
    )
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), F.raise_error(message))
    )
