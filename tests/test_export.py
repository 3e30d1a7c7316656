"""Test which tables the score export scans and that reusing order lines preserves the scores."""

import re

import pytest

from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING
from marketgauge.plans.core import Core
from marketgauge.plans.customers import measure_customers
from marketgauge.plans.refresh import export_score_tables
from marketgauge.plans.score_tables import SCORE_TABLES, prepare_shared_order_lines
from marketgauge.plans.sellers import measure_sellers
from marketgauge.sources.tables import output_table
from tests.comparison import assert_rows
from tests.marketplace import item, order, review, write_tables

BASE_TABLES = dict(
    raw_orders=[
        order("a"),
        order("b", "d", delay=3),
        order("anonymous", None),
        order("empty"),
    ],
    raw_order_items=[
        *[item("a")] * 3,
        item("a", 2, "q", price=None),
        item("b", seller="t", price=30.0),
        item("anonymous", product=None, seller=None),
        item("unknown", price=30.0),
        item(None, seller="t", price=30.0),
    ],
    raw_reviews=[review("a", 1), review("a", 1), review("unknown", 5), review(None, 3)],
    raw_customers=[("c", "u", "1", None, None), ("d", "v", "1", None, None)],
    raw_sellers=[("s", "2", None, None), ("t", None, None, None)],
    raw_geolocation=[("1", 0.0, 0.0, None, None), ("2", 0.0, 1.0, None, None)],
)
# Synthetic rows with deliberate data quality issues.
DATA_QUALITY_CASES = {
    "none": {},
    "repeated order": dict(raw_orders=[order("b", "c")]),
    "repeated customer": dict(raw_customers=[("d", "v", "2", None, None)]),
    "repeated seller": dict(raw_sellers=[("t", "2", None, None)]),
    "order without id": dict(raw_orders=[order(None)]),
    "order without time": dict(raw_orders=[("unknown", "c", "created", *[None] * 5)]),
}


def test_order_items_are_joined_once_for_all_three_exports(
    spark, tiny_dir, tmp_path, plans_run
):
    export_score_tables(spark, tiny_dir, str(tmp_path))
    scanned_tables = re.findall(
        r"FileScan.*raw_(order_items|reviews|customers)\.parquet", plans_run()
    )
    assert sorted(scanned_tables) == [
        "customers",
        "order_items",
        "order_items",
        "reviews",
    ]


def test_exports_stored_scores_without_source_tables(spark, frame, tmp_path):
    for name, (scorecard, _, _) in SCORE_TABLES.items():
        schema = f"{scorecard.key_column} string, {scorecard.score_column} double, {scorecard.tier_column} string"
        output_table(spark, str(tmp_path), name).replace(
            frame([("x", 1.5, "low")], schema)
        )
    exported_df = export_score_tables(spark, str(tmp_path), str(tmp_path))
    assert_rows(exported_df, [(name, "x", 1.5, "low", None) for name in SCORE_TABLES])


@pytest.mark.parametrize("flaw", DATA_QUALITY_CASES)
def test_order_lines_are_shared_only_when_metrics_are_unaffected(
    spark, configure, tmp_path, flaw
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if flaw == "order without id":
        # Null IDs match only in the skew joins used for hot order keys.
        configure({MIN_HOT_ROWS_SETTING: "2"})
    tables = {
        name: rows + DATA_QUALITY_CASES[flaw].get(name, [])
        for name, rows in BASE_TABLES.items()
    }
    source_dir = write_tables(tmp_path, **tables)
    shared_inputs = prepare_shared_order_lines(Core(spark, source_dir))
    metric_functions = {
        "seller_scores": measure_sellers,
        "customer_scores": measure_customers,
    }
    for name, compute_metrics in metric_functions.items():
        assert (shared_inputs[name].sold_lines is not None) == (flaw == "none")
        assert_rows(
            compute_metrics(shared_inputs[name]),
            compute_metrics(Core(spark, source_dir)).collect(),
        )
