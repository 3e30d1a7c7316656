"""Tests for writing the score tables that the tier change report reads."""

from marketgauge.plans import parcels
from marketgauge.plans.core import Core
from marketgauge.plans.score_tables import SCORE_TABLES
from marketgauge.reports.refresh_changes import store_ratings
from marketgauge.sources.tables import output_table
from tests.marketplace import item, order, write_tables

SALES = dict(
    raw_orders=[order(str(i)) for i in range(20)],
    raw_order_items=[item(str(i)) for i in range(20)],
)


def test_store_ratings_joins_items_to_orders_once(spark, tmp_path, monkeypatch):
    calls, order_facts = [], parcels.order_facts
    monkeypatch.setattr(
        parcels, "order_facts", lambda *args: calls.append(1) or order_facts(*args)
    )
    store_ratings(
        spark, Core(spark, write_tables(tmp_path / "raw", **SALES)), str(tmp_path)
    )
    assert len(calls) == 1
    rows = [
        output_table(spark, str(tmp_path), name).read().first() for name in SCORE_TABLES
    ]
    assert (rows[0].seller_id, rows[1].product_id, rows[2].customer_id) == (
        "s",
        "p",
        "c",
    )


def test_duplicate_customer_record_does_not_double_count_spend(spark, tmp_path):
    customers = [("c", "u", "1", None, None)] * 2
    source = write_tables(tmp_path / "raw", **SALES, raw_customers=customers)
    store_ratings(spark, Core(spark, source), str(tmp_path))
    assert (
        output_table(spark, str(tmp_path), "customer_scores").read().first().monetary
        == 200
    )
