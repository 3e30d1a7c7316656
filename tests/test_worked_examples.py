"""Tests for reports, using small datasets with hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from marketgauge.jobs import JOBS
from marketgauge.plans.scorecards import PRODUCT_CARD, SELLER_CARD
from tests.comparison import assert_rows
from tests.marketplace import START, item, order, review, write_tables

ANY_SELLER = SELLER_CARD.tuned(min_evidence=1)
ANY_PRODUCT = PRODUCT_CARD.tuned(min_evidence=1)
Q1 = date(2022, 1, 1)
Q2 = date(2022, 4, 1)
Q4 = date(2022, 10, 1)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a job on sales, each a mapping of raw table names to rows."""

    def run_job(name, *sales, **options):
        tables = {}
        for sale in sales:
            for table, rows in sale.items():
                tables.setdefault(table, []).extend(rows)
        return JOBS[name](
            spark, write_tables(tmp_path_factory.mktemp("raw"), **tables), **options
        )

    return run_job


def make_sale(
    order_id, day=0, delay=0, review_score=None, customer="c", units=1, **item_kwargs
):
    return {
        "raw_orders": [order(order_id, customer, day, delay)],
        "raw_order_items": [
            item(order_id, unit, **item_kwargs) for unit in range(units)
        ],
        "raw_reviews": [] if review_score is None else [review(order_id, review_score)],
    }


def make_customers(**records):
    return {
        "raw_customers": [
            (key, person, None, None, None) for key, person in records.items()
        ]
    }


# Given two sellers with equal prices and no geolocation, the on-time, better-reviewed one scores
# 35 + 30 + 20 + 0.15 * 70 = 95.5 and the other 20 + 0.15 * 70 = 30.5. A seller with no peers has
# rank 0 on every metric: 0.35 * 60 + 0.30 * 60 + 20 + 0.15 * 70 = 69.5.
def make_good_and_bad_sales(day, good_id="a", bad_id="b"):
    return [
        make_sale(f"{good_id}{day}", day, -1, 5, seller=good_id, product=good_id),
        make_sale(f"{bad_id}{day}", day, 3, 1, seller=bad_id, product=bad_id),
    ]


def test_seller_tier_history(run):
    sales = (
        *make_good_and_bad_sales(0),
        *make_good_and_bad_sales(100, "b", "a"),
        make_sale("alone", 300, seller="a"),
    )
    expected = [
        (Q1, "a", 1, 95.5, "TOP SELLER", None),
        (Q1, "b", 1, 30.5, "RISKY", None),
        (Q2, "a", 1, 30.5, "RISKY", "TOP SELLER"),
        (Q2, "b", 1, 95.5, "TOP SELLER", "RISKY"),
        (Q4, "a", 1, 69.5, "OK / WATCH", None),
    ]
    assert_rows(
        run("seller_tier_history", *sales, quarters=1, card=ANY_SELLER), expected
    )


def test_product_tier_history(run):
    # Equal sales, prices and freight give both 0 + 20 + 10 points; the better gets 35 + 20 more.
    result_df = run(
        "product_tier_history",
        *make_good_and_bad_sales(0),
        make_sale("o", 100, units=0),
        card=ANY_PRODUCT,
    )
    expected = [
        (Q1, "a", 1, 85.0, "HERO", None),
        (Q1, "b", 1, 30.0, "RISKY", None),
        (Q2, "a", 1, 85.0, "HERO", "HERO"),
        (Q2, "b", 1, 30.0, "RISKY", "RISKY"),
    ]
    assert_rows(result_df, expected)


def test_seller_score_backtest(run):
    holdout_sales = [
        make_sale("x", 1, 2, 2, seller="a"),
        make_sale("y", 180, None, seller="a", units=3),
        make_sale("z", 90, 0, 4, seller="new"),
    ]
    expected = [("TOP SELLER", 1, 2, 0.5, 0.5, 2.0), ("UNSCORED", 1, 1, 0.0, 0.0, 4.0)]
    assert_rows(
        run(
            "seller_score_backtest",
            *make_good_and_bad_sales(0),
            *holdout_sales,
            card=ANY_SELLER,
        ),
        expected,
    )


def test_score_gaps(run):
    expected_sellers = [
        ("a", 95.5, "TOP SELLER", None, "ship_avg_review", None, 0.15 * 30),
        ("b", 30.5, "RISKY", 9.5, "late_rate", 1.0, 0.35 * 60),
    ]
    assert_rows(
        run("seller_score_gaps", *make_good_and_bad_sales(0), card=ANY_SELLER),
        expected_sellers,
    )
    expected_products = [
        ("a", 85.0, "HERO", None, "units_sold", 1.0, 15.0),
        ("b", 30.0, "RISKY", 10.0, "bad_review_rate", 1.0, 0.35 * 60),
    ]
    assert_rows(
        run("product_score_gaps", *make_good_and_bad_sales(0), card=ANY_PRODUCT),
        expected_products,
    )


def test_customer_segment_migration(run):
    # Previous scores: "fading" 70, "back" 0. Current: "fading" 30, "back" 20 + 30 + 15, "new" 40.
    sales = [
        make_sale("1", 0, customer="back", price=10),
        make_sale("2", 10, customer="fading", price=50),
        make_sale("3", 99, customer="back", price=10),
        make_sale("4", 100, customer="new", price=None),
    ]
    expected = [
        ("Loyal", "At Risk", 1, 1.0, Decimal(50)),
        ("At Risk", "Loyal", 1, 1.0, Decimal(20)),
        ("New", "Active", 1, 1.0, None),
    ]
    assert_rows(run("customer_segment_migration", *sales), expected)


def test_at_risk_high_spenders(run):
    # Older orders have higher spend: monetary ranks are 1, 0.8, 0.6, ... and scores 30, 32, 34.
    sales = [
        make_sale(f"o{day}", day, day or None, customer=f"c{day}", price=100 - day)
        for day in range(6)
    ]
    expected = [
        ("c0", 5, Decimal(100), 30.0, "o0", None, None, False),
        ("c1", 4, Decimal(99), 32.0, "o1", 1, None, True),
    ]
    assert_rows(run("at_risk_high_spenders", *sales), expected)


def test_seller_rolling_rates(run):
    sales = [make_sale("1", 0, 2, 1, units=4), make_sale("2", 29, None)]
    sales += [make_sale("3", 30, 0, 2), make_sale("4", 30.5, 1)]
    expected = [
        ("s", date(2022, 1, 1), 1, 1, 1.0, 1.0),
        ("s", date(2022, 1, 30), 1, 2, 0.5, 0.5),
        ("s", date(2022, 1, 31), 2, 3, 1 / 3, 1 / 3),
    ]
    assert_rows(run("seller_rolling_rates", *sales), expected)


def test_seller_handover_delays(run):
    # Every order is handed over to the carrier on 3 January at 00:00.
    sales = [
        make_sale("just in time", delay=1, deadline="2022-01-03 00:00:00"),
        make_sale("missed", delay=2, deadline="2022-01-02 22:30:00"),
        make_sale("caught up", delay=0, deadline="2022-01-09 00:00:00"),
        {"raw_order_items": [item("caught up", 2, deadline="2022-01-02 19:30:00")]},
        make_sale("no deadline", delay=5),
    ]
    assert_rows(run("seller_handover_delays", *sales), [("s", 3, 2, 1, 1, 3.0)])


def test_review_driver_correlations(run):
    # Deviations from the mean: -2, -1, 3 and 1, 1, -2 (values); -1, 0, 1 and 0.5, 0.5, -1 (ranks).
    sales = (
        make_sale("1", 0, 0, 4),
        make_sale("2", 0, 1, 4),
        make_sale("3", 0, 5, 1),
        make_sale("unreviewed", 0, 9),
    )
    expected = [
        ("delay", 3, -9 / (14 * 6) ** 0.5, -1.5 / (2 * 1.5) ** 0.5),
        ("distance", 0, None, None),
        ("freight", 3, None, None),
    ]
    assert_rows(run("review_driver_correlations", *sales), expected)


def test_payment_reconciliation(run):
    amounts = {
        "a cent more": 11.01,
        "over": 11.02,
        "under": None,
        "nothing bought": 5.0,
    }
    payments = {
        "raw_payments": [(key, 1, None, None, value) for key, value in amounts.items()]
    }
    sales = (make_sale(key) for key in ("a cent more", "over", "under", "unpaid"))
    expected = [
        ("over", Decimal(11), Decimal("11.02"), Decimal("0.02"), "overpaid"),
        ("under", Decimal(11), Decimal(0), Decimal(-11), "underpaid"),
        ("nothing bought", None, Decimal(5), None, "no_items"),
        ("unpaid", Decimal(11), None, None, "no_payment"),
    ]
    assert_rows(run("payment_reconciliation", payments, *sales), expected)


def test_cohort_retention(run):
    customer_by_day = {0: "a1", 5: "a1", 30: "b", 59: "a2", 60: "unknown"}
    sales = (
        make_sale(str(day), day, customer=customer)
        for day, customer in customer_by_day.items()
    )
    expected = [(Q1, 0, 2, 2, 1.0, Decimal(30)), (Q1, 2, 1, 2, 0.5, Decimal(10))]
    assert_rows(
        run("cohort_retention", make_customers(a1="a", a2="a", b="b"), *sales), expected
    )


def test_repurchase_curves(run):
    purchases = [
        ("a", 0),
        ("a", 0.5),
        ("a", 2),
        ("b", 7),
        ("c", 0),
        ("c", 10),
        ("d", 0),
    ]
    sales = [
        make_sale(f"{customer}{day}", day, customer=customer)
        for customer, day in purchases
    ]
    sales += make_sale("e", 4, 3, 1, customer="e"), make_customers(
        **{customer: customer for customer in "abcde"}
    )
    expected = [
        (False, None, 2, 4, 1, 1 - 3 / 4),
        (False, None, 3, 3, 0, 1 - 3 / 4),
        (False, None, 10, 2, 1, 1 - 3 / 4 * 1 / 2),
        (True, True, 6, 1, 0, 0.0),
    ]
    assert_rows(run("repurchase_curves", *sales), expected)


def test_seller_rate_intervals(run):
    # At z = 2, the upper bound of the Wilson interval for 0 of 12 is 4 / (12 + 4).
    sales = [sale for day in range(12) for sale in make_good_and_bad_sales(day)]
    result_df = run("seller_rate_intervals", *sales, confidence=0.9544997361036416)
    expected = [
        ("a", "late", 12, 0.0, 0.0, 0.25, 0.5, "better"),
        ("b", "late", 12, 1.0, 0.75, 1.0, 0.5, "worse"),
    ]
    assert_rows(result_df.filter("trouble = 'late'"), expected)


def test_category_scorecard(run):
    # "a" beats "b" on every metric except freight, where they tie; "rare" has too few units to score.
    sales = [
        make_sale("1", 0, -1, 5, product="a", price=10, units=29),
        make_sale("2", 0, 3, 1, product="b", price=30, units=20),
        make_sale("3", product="rare", price=20),
        {
            "raw_products": [
                (key, "toys", None, None, None, None) for key in ("a", "b", "rare")
            ]
        },
    ]
    expected = (
        "toys",
        3,
        50,
        2,
        (100 + 10) / 2,
        1,
        0.4,
        Decimal(20),
        Decimal(10),
        Decimal(30),
    )
    assert_rows(run("category_scorecard", *sales), [expected])


def test_delivery_promises(run):
    # Promised lead time is 10 days; actuals are 7, 10, 12 and 19. The last two are negative or null.
    sales = (make_sale(str(delay), delay=delay) for delay in (-3, 0, 2, 9, -11, None))
    assert_rows(
        run("delivery_promises", *sales, on_time=0.75), [(None, None, 4, 10.0, 0.5, 12)]
    )


def test_price_outliers(run):
    units_by_price = {0.5: 1, 0.51: 1, 10: 5, 199: 1, 1000: 2}
    sales = (
        make_sale(str(price), price=price, units=count)
        for price, count in units_by_price.items()
    )
    expected = [
        ("p", "s", Decimal("0.5"), 1, Decimal(10), 0.05, -9.5),
        ("p", "s", Decimal(1000), 2, Decimal(10), 100.0, 1980.0),
    ]
    assert_rows(run("price_outliers", *sales), expected)


def test_seller_order_backlog(run):
    # 1 January 2022 is a Saturday. The first order is due on the 11th and arrives on the 23rd.
    sales = (
        make_sale("slow", 0, 12, units=2),
        make_sale("next", 15, 0),
        make_sale("closed", 22, None),
    )
    expected = [
        ("s", date(2022, 1, 2), 1, 0, 1, 0, 0, 1),
        ("s", date(2022, 1, 16), 2, 1, 1, 0, 1, 15),
        ("s", date(2022, 1, 23), 1, 1, 0, 0, 0, 7),
    ]
    assert_rows(run("seller_order_backlog", *sales), expected)


def test_seller_record_at_purchase(run):
    scores_by_time = {
        "2022-01-15 00:00:00": 1,
        "2022-01-20 00:00:00": 4,
        "2022-01-20 09:00:00": 5,
    }
    reviews = {
        "raw_reviews": [
            review("0", score, time) for time, score in scores_by_time.items()
        ]
    }
    sales = [
        make_sale("0", 0, 2),
        *(make_sale(str(day), day, None) for day in (14, 15, 20)),
    ]
    metrics_by_day = {
        0: (0, 0, 0, 0, 0, None),
        14: (1, 1, 1, 0, 0, None),
        15: (2, 1, 1, 1, 1, 1.0),
        20: (3, 1, 1, 1, 0, 5.0),
    }
    expected = [
        ("s", str(day), START + timedelta(day), *metrics)
        for day, metrics in metrics_by_day.items()
    ]
    assert_rows(run("seller_record_at_purchase", reviews, *sales), expected)


def test_seller_complaint_terms(run):
    comments = {
        "1": "Late, late box",
        "2": "LATE box dented",
        "3": "box",
        "4": "42",
        "unsold": "late",
    }
    reviews = [review(key, 1, comment=text) for key, text in comments.items()]
    sales = (
        make_sale("1"),
        make_sale("2", units=2),
        make_sale("3", seller="other"),
        make_sale("4"),
    )
    expected = [
        ("s", 1, "late", 2, 2, 2 * 0.4054651081081644),
        ("s", 2, "box", 2, 3, 0.0),
    ]
    assert_rows(
        run("seller_complaint_terms", {"raw_reviews": reviews}, *sales), expected
    )


def test_score_input_drift(run):
    sales = (
        make_sale(str(day), day, price=price)
        for day, price in {0: 1, 1: 2, 70: 2, 71: 3}.items()
    )
    expected = [
        (date(2022, 3, 1), "price", 2, 2, 2.0, 1.0, 0.5),
        (date(2022, 3, 1), "delivery_delay_days", 2, 2, 0.0, 0.0, 0.0),
    ]
    assert_rows(run("score_input_drift", *sales), expected)
