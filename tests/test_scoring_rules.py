"""Tests for error-prone scoring rules, using small tables with hand-computed results."""

from decimal import Decimal

import pytest

from marketgauge.plans import customers, marts, products, sellers, views
from marketgauge.plans.scorecards import CUSTOMER_CARD, PRODUCT_CARD, SELLER_CARD
from tests.comparison import assert_rows
from tests.marketplace import item, order, review, write_tables

ONE_DEGREE_KM = 111.195101177


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Ann orders a lamp twice and Bo once. One seller is near Ann, the other has no geolocation."""
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        raw_orders=[
            order("first", "ann", day=0, delay=2),
            order("second", "ann", day=10, delay=None),
            order("third", "bo", day=30, delay=-4),
            order("empty", "bo again", day=20),
        ],
        raw_order_items=[
            item("first", 1, "lamp", "near", price=10.0),
            item("first", 2, "lamp", "near", price=20.0),
            item("second", 1, "lamp", "lost", price=30.0),
            item("third", 1, "lamp", "near", price=40.0, freight=ONE_DEGREE_KM),
            item("third", 2, "oddment", "lost", price=5.0),
            item("unknown", 1, "oddment", "near", price=5.0),
            item("unknown", 2, "oddment", "stray", price=5.0),
        ],
        raw_reviews=[review("first", 1), review("third", 4), review("unknown", 5)],
        raw_payments=[("first", 1, "voucher", 1, 12.0), ("first", 2, "card", 3, 20.0)],
        raw_products=[
            ("lamp", "luz", 1.0, 2.0, 3.0, 4.0),
            ("oddment", None, 1.0, None, 1.0, 1.0),
        ],
        raw_category_names=[("luz", "lighting")],
        raw_customers=[
            ("ann", "Ann", "01", None, None),
            ("bo", "Bo", "2", None, None),
            ("bo again", "Bo", None, None, None),
        ],
        raw_sellers=[("near", "1", None, None), ("lost", None, None, None)],
        raw_geolocation=[
            ("1", 1.0, 0.0, None, None),
            ("001", -1.0, None, None, None),
            ("2", 0.0, 1.0, None, None),
            (None, 9.0, 9.0, None, None),
        ],
    )


def test_keeps_latest_review_even_with_null_score(spark, tmp_path):
    reviews = [
        review("later is null", 5, "2022-01-01 00:00:00"),
        review("later is null", None, "2022-01-02 00:00:00"),
        review("unreadable is earliest", 1, "n/a", review_id="z"),
        review("unreadable is earliest", 2),
        review("greater id", 5, review_id="a"),
        review("greater id", 3, review_id="b"),
        review("greater score", None),
        review("greater score", 0),
    ]
    latest_df = views.reviews_latest(spark, write_tables(tmp_path, raw_reviews=reviews))
    assert dict(latest_df.collect()) == {
        "later is null": None,
        "unreadable is earliest": 2,
        "greater id": 3,
        "greater score": 0,
    }


def test_payment_types_are_distinct_and_in_byte_order(spark, tmp_path):
    payments = [
        ("o", n, method, n, 0.1)
        for n, method in enumerate(["b", "é", "a", "b", None, "B"])
    ]
    source = write_tables(
        tmp_path, raw_payments=[*payments, ("bare", 1, None, None, None)]
    )
    expected = [("o", Decimal("0.6"), "B,a,b,é", 5), ("bare", None, None, None)]
    assert_rows(views.payments_by_order(spark, source), expected)
    assert_rows(spark.table("v_payments_by_order"), expected)


def test_payment_join_does_not_fan_out_and_null_zip_has_no_distance(spark, shop):
    sales_df = marts.sales_with_distance(spark, shop)
    assert_rows(
        sales_df.select(
            "order_id", "seller_id", "category_en", "payment_total", "distance_km"
        ),
        [
            ("first", "near", "lighting", Decimal(32), 0.0),
            ("first", "near", "lighting", Decimal(32), 0.0),
            ("second", "lost", "lighting", None, None),
            ("third", "near", "lighting", None, ONE_DEGREE_KM),
            ("third", "lost", None, None, None),
        ],
    )


def test_reliability_counts_known_orders_and_quality_counts_all_units(spark, shop):
    ranks_df = sellers.seller_metric_ranks(
        spark, shop, card=SELLER_CARD.tuned(min_evidence=1)
    )
    metrics = {row.seller_id: row.asDict() for row in ranks_df.collect()}
    expected = {
        "orders_served": 2,
        "late_rate": 0.5,
        "avg_delay_days": -1,
        "seller_overall_review": 2.5,
        "units_sold": 4,
        "prod_avg_review": (1 + 1 + 4 + 5) / 4,
        "bad_review_rate": 0.5,
        "avg_price_index": (70 / 3 / 20 + 1) / 2,
        "shipments": 3,
        "avg_freight_per_km": 1,
        "ship_avg_review": 2,
    }
    assert set(metrics) == {"near", "lost"}
    assert {name: metrics["near"][name] for name in expected} == pytest.approx(expected)


def test_seller_without_distance_scores_70_for_shipping(spark, shop):
    scores_df = sellers.seller_scores(
        spark, shop, card=SELLER_CARD.tuned(min_evidence=2)
    )
    result_df = scores_df.select("seller_id", "shipments", "shipping_fairness_score")
    assert_rows(result_df, [("lost", None, 70.0), ("near", 3, 30.0)])


def test_product_without_category_gets_best_price_position(spark, shop):
    result_df = products.product_scores(
        spark, shop, card=PRODUCT_CARD.tuned(min_evidence=1)
    ).select(
        "product_id",
        "repeat_customer_rate",
        "median_price",
        "avg_vol_cm3",
        "price_position_score",
    )
    expected = [
        ("lamp", 1.5, Decimal(20), 24.0, 0.0),
        ("oddment", 0.0, Decimal(5), None, 100.0),
    ]
    assert_rows(result_df, expected)


def test_recency_is_relative_to_latest_order_and_null_spend_ranks_lowest(spark, shop):
    scores_df = customers.customer_scores(
        spark, shop, card=CUSTOMER_CARD.tuned([0, 0, 1])
    )
    assert_rows(
        scores_df.select(
            "customer_id", "recency_days", "monetary", "customer_value_score"
        ),
        [
            ("ann", 20, Decimal(60), 100.0),
            ("bo", 0, Decimal(45), 50.0),
            ("bo again", 10, None, 0.0),
        ],
    )


def test_person_scores_aggregate_records_by_customer_unique_id(spark, shop):
    scores_df = customers.customer_scores_by_person(spark, shop)
    counts_df = scores_df.select(
        "customer_unique_id", "customer_records", "freq_orders"
    )
    assert_rows(counts_df, [("Ann", 1, 2), ("Bo", 2, 2)])
