"""Test that every estimate is within its documented error bound of the exact result."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest

from marketgauge.estimates import quantiles, reach
from tests.comparison import select


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def group_non_null_values(pairs):
    """Return the sorted non-null values for each key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key] += [] if value is None else [value]
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_quantile(estimate, sorted_values, probability, rank_error):
    def get_quantile(fraction):
        return sorted_values[math.ceil(fraction * len(sorted_values)) - 1]

    if sorted_values:
        assert (
            get_quantile(probability - rank_error)
            <= estimate
            <= get_quantile(probability + rank_error)
        )
    else:
        assert estimate is None


def test_market_medians(spark, source):
    prices = group_non_null_values(
        select(source, "SELECT product_id, price FROM core_order_items")
    )
    actual = quantiles.market_median_price_approx(spark, source).collect()
    assert len(actual) == len(prices)
    for product, units, median in actual:
        assert units == len(prices[product])
        assert median in (prices[product] or [None])
        assert_near_quantile(median, prices[product], 0.5, 0.001)


def test_price_positions(spark, source):
    prices = group_non_null_values(
        select(source, "SELECT product_id, price FROM sales_mart")
    )
    actual = quantiles.product_price_position_approx(spark, source).collect()
    medians = group_non_null_values(
        (row.category_en, row.median_price) for row in actual
    ) | {None: []}
    assert len(actual) == len(prices)
    for product, category, median, category_median, position in actual:
        assert_near_quantile(median, prices[product], 0.5, 0.002)
        assert_near_quantile(category_median, medians[category], 0.5, 0.002)
        comparable = median is not None and category_median
        assert position == (
            pytest.approx(float(median / category_median)) if comparable else None
        )


def test_freight_quantiles(spark, source):
    rates_sql = """
        SELECT category_en, freight_value::DOUBLE / distance_km AS rate
        FROM sales_with_distance WHERE distance_km > 0 AND rate IS NOT NULL"""
    rates = group_non_null_values(
        (key, round(rate, 8)) for key, rate in select(source, rates_sql)
    )
    actual = quantiles.freight_per_km_quantiles_approx(spark, source).collect()
    assert len(actual) == len(rates)
    for category, count, *estimates in actual:
        assert count == len(rates[category])
        assert estimates == sorted(estimates)
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(
                round(estimate, 8), rates[category], probability, 0.001
            )


def test_customer_scores(spark, source):
    expected = sorted(select(source, "SELECT * FROM customer_scores"))
    actual = sorted(quantiles.customer_scores_approx(spark, source).collect())
    for approx_row, exact_row in zip(actual, expected, strict=True):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4:8] == pytest.approx(exact_row[4:8], abs=1 / 3)
        assert all(0 <= score <= 100 for score in approx_row[4:7])
    monetary_scores = {
        (row.monetary, row.monetary_score) for row in actual if row.monetary is not None
    }
    for (lower_spend, lower_score), (higher_spend, higher_score) in pairwise(
        sorted(monetary_scores)
    ):
        assert lower_spend < higher_spend and lower_score <= higher_score


def test_category_reach(spark, source):
    sales_sql = """
        SELECT category_en, date_trunc('month', purchase_date)::DATE, customer_id
        FROM sales_mart"""
    buyers = group_non_null_values(
        (row[:2], row[2]) for row in select(source, sales_sql)
    )
    actual = reach.category_reach_approx(spark, source).orderBy("month_start").collect()
    cumulative_buyers = defaultdict(set)
    assert len(actual) == len(buyers)
    for category, month, units, customers, customers_to_date in actual:
        cumulative_buyers[category].update(buyers[category, month])
        assert units == len(buyers[category, month])
        assert customers == pytest.approx(len(set(buyers[category, month])), rel=0.03)
        assert customers_to_date == pytest.approx(
            len(cumulative_buyers[category]), rel=0.03
        )
