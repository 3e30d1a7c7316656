"""Tests for column expressions against known expected values."""

import math
import statistics
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from marketgauge.functions.conversions import (
    exact_number,
    try_parse_timestamp,
    zip_number,
)
from marketgauge.functions.dates import days_between, hours_between
from marketgauge.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    point_from_prefix,
)
from marketgauge.functions.measures import (
    is_bad_review,
    is_late,
    safe_divide,
    fraction_where,
    round_score,
    weighted_mean,
    weighted_stddev,
)
from marketgauge.functions.scorecard import Dimension, Metric
from marketgauge.plans.scorecards import CUSTOMER_CARD, PRODUCT_CARD, SELLER_CARD
from tests.marketplace import INVALID_TIMESTAMPS


@pytest.fixture
def apply(frame):
    """Return a function that evaluates an expression on the given values of column ``x``."""

    def evaluate(expression, data_type, values):
        df = frame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_timestamp_parsing_ignores_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    dst_gap_timestamp = "2022-03-13 02:30:00"
    actual = apply(
        try_parse_timestamp("x"), "string", [dst_gap_timestamp, "2024-02-29 23:59:59"]
    )
    assert actual == [datetime(2022, 3, 13, 2, 30), datetime(2024, 2, 29, 23, 59, 59)]


def test_invalid_timestamps_parse_to_null(apply):
    assert set(
        apply(try_parse_timestamp("x"), "string", [*INVALID_TIMESTAMPS, None])
    ) == {None}


def test_exact_number_rounds_half_away_from_zero_to_nine_decimals(apply):
    actual = apply(exact_number("x"), "double", [19.9, 1.5e-9, -1.5e-9, 0.0, None])
    assert actual == [Decimal("19.9"), Decimal("2e-9"), Decimal("-2e-9"), 0, None]


def test_zip_number_ignores_leading_zeros_and_surrounding_whitespace(apply):
    actual = apply(zip_number("x"), "string", ["01037", "1037", " 1037\t", None])
    assert actual == [1037, 1037, 1037, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("conversion", "data_type", "value"),
    [
        (zip_number, "string", "x1"),
        (zip_number, "string", "10.5"),
        (zip_number, "string", ""),
        (exact_number, "double", 1e19),
    ],
)
def test_invalid_cast_raises_in_any_ansi_mode(
    apply, configure, ansi, conversion, data_type, value
):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="x cannot be read as"):
        apply(conversion("x"), data_type, [value])


def test_days_are_calendar_days_and_hours_are_fractional(frame):
    intervals = [
        (datetime(2022, 1, 2, 23, 45), datetime(2022, 1, 3, 0, 15)),
        (None, datetime.min),
    ]
    df = frame(intervals, "start timestamp_ntz, end timestamp_ntz")
    actual = df.select(
        days_between("start", "end"), hours_between("start", "end")
    ).collect()
    assert actual == [(1, 0.5), (None, None)]


@pytest.mark.parametrize(
    ("ends", "expected"),
    [
        ((0.0, 0.0, 0.0, 1.0), pytest.approx(111.195101)),
        ((0.0, 179.5, 0.0, -179.5), pytest.approx(111.195101)),
        ((-23.5, -46.6, 23.5, 133.4), pytest.approx(math.pi * EARTH_RADIUS_KM)),
        ((-23.5, -46.6, -23.5, -46.6), 0.0),
        ((None, 0.0, 0.0, 1.0), None),
    ],
)
def test_great_circle_distance_is_symmetric(frame, ends, expected):
    df = frame([ends], "a_lat double, a_lng double, b_lat double, b_lng double")
    a = point_from_prefix("a_")
    b = point_from_prefix("b_")
    a_to_b, b_to_a = df.select(great_circle_km(a, b), great_circle_km(b, a)).first()
    assert a_to_b == b_to_a == expected


def test_null_delay_is_not_late_and_null_review_is_not_bad(apply):
    assert apply(fraction_where(is_late("x")), "bigint", [1, None, -1, 0]) == [0.25]
    assert apply(fraction_where(is_bad_review("x")), "bigint", [2, None, 3, 0]) == [0.5]


def test_safe_divide_returns_null_for_zero_denominator(apply):
    assert apply(safe_divide("x", "x"), "bigint", [3, 0, None]) == [1.0, None, None]


def test_round_score_tolerates_floating_point_error(apply):
    assert apply(round_score("x"), "double", [12.344999999999, 12.3449]) == [
        12.35,
        12.34,
    ]


def test_weighted_aggregates_match_unweighted_on_expanded_rows(frame):
    df = frame([(-2.0, 3), (0.0, 2), (7.5, 1), (None, 9)], "x double, n bigint")
    expanded = [-2.0] * 3 + [0.0] * 2 + [7.5]
    actual = df.agg(
        weighted_mean(F.col("x"), "n"), weighted_stddev(F.col("x"), "n")
    ).first()
    assert actual == pytest.approx(
        (statistics.mean(expanded), statistics.stdev(expanded))
    )


@pytest.mark.parametrize(
    ("card", "tiers"),
    [
        (
            SELLER_CARD,
            {80: "TOP SELLER", 79.9: "OK / WATCH", 40: "OK / WATCH", 39.9: "RISKY"},
        ),
        (
            PRODUCT_CARD,
            {80: "HERO", 79.996: "STRONG", 60: "STRONG", 40: "NICHE", 0: "RISKY"},
        ),
        (
            CUSTOMER_CARD,
            {80 - 1e-12: "VIP", 79.99: "Loyal", 40: "Active", 39: "At Risk"},
        ),
    ],
)
def test_tier_lower_bound_is_inclusive(apply, card, tiers):
    assert apply(card.tier(F.col("x")), "double", tiers) == list(tiers.values())


@pytest.mark.parametrize("weights", [(0.5, 0.3, 0.3), (1.2, -0.1, -0.1), (0.5, 0.5)])
def test_scorecard_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        CUSTOMER_CARD.tuned(weights)


def test_scorecard_rejects_invalid_points_tiers_and_thresholds():
    with pytest.raises(ValueError, match="sum to 100"):
        Dimension("speed", 1, [Metric("days", "pr_days", 60)])
    with pytest.raises(ValueError, match="must fall"):
        CUSTOMER_CARD.tuned(tiers=[("low", 0), ("high", 50)])
    with pytest.raises(ValueError, match="at least 1"):
        SELLER_CARD.tuned(min_evidence=0)
