"""Business definitions and aggregates shared by the scores and reports."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BAD_REVIEW_SCORE = 2
COMPARISON_DECIMALS = 9


def is_late(delay_col: str = "delivery_delay_days") -> Column:
    """Return whether an order arrived after the promised date; false if the delay is null."""
    return F.coalesce(F.col(delay_col) > 0, F.lit(False))


def is_bad_review(score_col: str = "review_score") -> Column:
    """Return whether a review gave two stars or fewer; false if the score is null."""
    return F.coalesce(F.col(score_col) <= MAX_BAD_REVIEW_SCORE, F.lit(False))


def freight_per_km(freight_col: str = "freight_value") -> Column:
    """Divide freight by ``distance_km``; return null if the distance is null or 0."""
    return F.try_divide(F.col(freight_col).cast("double"), F.col("distance_km"))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles; return null if the denominator is 0."""
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def denoised(value: Column | str) -> Column:
    """Round off floating-point error so summation order cannot affect ties or threshold checks."""
    return F.round(value, COMPARISON_DECIMALS)


def round_score(value: Column | str) -> Column:
    """Round a score half-up to two decimals for display."""
    return F.round(denoised(value), 2)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of all rows that meet a condition."""
    return F.avg(F.when(condition, 1.0).otherwise(0.0))


def weighted_mean(value: Column, weight_col: str) -> Column:
    """Return an aggregate for the frequency-weighted mean of the non-null values."""
    return F.try_divide(
        F.sum(value.cast("double") * F.col(weight_col)),
        F.sum(F.when(value.isNotNull(), F.col(weight_col))),
    )


def weighted_stddev(offset: Column, weight_col: str) -> Column:
    """Return an aggregate for the frequency-weighted sample standard deviation.

    ``offset`` is a value's deviation from its group's median. Squaring uncentered values would
    cause catastrophic cancellation when the spread is small relative to their magnitude.
    """
    offset = offset.cast("double")
    count = F.sum(F.when(offset.isNotNull(), F.col(weight_col)))
    variance = (
        weighted_mean(offset * offset, weight_col)
        - weighted_mean(offset, weight_col) ** 2
    )
    return F.sqrt(F.try_divide(variance * count, count - 1))
