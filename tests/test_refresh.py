"""Tests for full and incremental refreshes: stored output, failure recovery and idempotency."""

import csv
import json
from pathlib import Path

import pytest

from marketgauge import plain_sql
from marketgauge.incremental.orders import core_orders_upsert
from marketgauge.incremental.sales_months import sales_mart_month_refresh
from marketgauge.plans import refresh
from marketgauge.plans.catalog import publish_catalog
from marketgauge.plans.catalog_views import VIEW_NAMES
from marketgauge.plans.core import CORE_TABLES, Core, core_orders, core_sellers
from marketgauge.plans.scorecards import SELLER_CARD
from marketgauge.quality.validation import validate_raw_keys, validate_raw_tables
from marketgauge.reports.distributions import tier_distribution
from marketgauge.reports.refresh_changes import tier_changes
from marketgauge.sources.folders import Folder
from marketgauge.sources.tables import output_table
from tests.comparison import assert_matches_sql, assert_rows, select
from tests.marketplace import item, order, review, write_tables


def stop(*_):
    raise InterruptedError


def test_interrupted_refresh_resumes_and_registers_all_datasets(
    spark, odd_dir, tmp_path
):
    output = str(tmp_path / "output")
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path / 'database'}'")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        failing_table = refresh.SCORE_TABLES["product_scores"]._replace(compute=stop)
        patch.setitem(refresh.SCORE_TABLES, "product_scores", failing_table)
        refresh.full_refresh(spark, odd_dir, output, run_id="monday", database="shop")
    assert not spark.catalog.tableExists("shop.seller_scores")

    totals_df = refresh.full_refresh(
        spark, odd_dir, output, run_id="monday", database="shop"
    )
    assert_matches_sql(totals_df, odd_dir, plain_sql.load_statement("refresh_totals"))
    for name in [*CORE_TABLES, *refresh.VIEWS, *refresh.SCORE_TABLES]:
        assert len(list(output_table(spark, output, name).versions())) == (
            name not in VIEW_NAMES
        )
        catalog_df = spark.newSession().table(f"shop.{VIEW_NAMES.get(name, name)}")
        assert_matches_sql(catalog_df, odd_dir, plain_sql.load_statement(name))

    card = SELLER_CARD.tuned(tiers=[("ANY", 0)])
    refresh.full_refresh(spark, odd_dir, output, run_id="monday", seller_card=card)
    assert_rows(
        spark.table("shop.seller_scores").select("seller_tier").distinct(), [("ANY",)]
    )


def test_reload_updates_views_and_only_rescore_updates_scores(spark, tmp_path):
    initial_dir = write_tables(
        tmp_path / "first", raw_orders=[order("a")], raw_order_items=[item("a")]
    )
    items = [item("a"), item("b"), item("b", 2)]
    updated_dir = write_tables(
        tmp_path / "later", raw_orders=[order("b", "d")], raw_order_items=items
    )

    def publish_and_count(source, step):
        totals_df = publish_catalog(spark, source, database="published", step=step)
        counts = dict(totals_df.select("dataset_name", "row_count").collect())
        return [
            counts[name]
            for name in ("core_orders", "sales_with_distance", "customer_scores")
        ]

    assert publish_and_count(initial_dir, "publish") == [1, 1, 1]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_marker", stop)
        publish_and_count(updated_dir, "reload")
    assert spark.newSession().table("published.v_sales").count() == 1
    assert publish_and_count(updated_dir, "reload") == [2, 3, 1]
    assert publish_and_count("nowhere", "rescore") == [2, 3, 2]


def test_reports_use_tuned_scores_from_bucketed_refresh(spark, odd_dir, tmp_path):
    output = str(tmp_path / "it's bucketed")
    card = SELLER_CARD.tuned(tiers=[("ANY", 0)])
    totals_df = refresh.full_refresh(
        spark, odd_dir, output, buckets=3, seller_card=card
    )
    assert_matches_sql(totals_df, odd_dir, plain_sql.load_statement("refresh_totals"))
    sales_df = spark.table("v_sales_with_distance")
    assert_matches_sql(
        sales_df, odd_dir, plain_sql.load_statement("sales_with_distance")
    )

    tiers_df = tier_distribution(spark, output).filter("score_table = 'seller_scores'")
    assert_rows(tiers_df.select("tier", "share"), [("ANY", 1.0)])

    core_orders_upsert(
        spark, write_tables(tmp_path / "export", raw_orders=[order("new")]), output
    )
    assert_rows(
        Core(spark, output).orders, [*select(odd_dir, "FROM core_orders"), order("new")]
    )


def test_tier_changes_compare_latest_two_versions(spark, frame, tmp_path):
    def write_scores(*rows):
        for name, (card, _, _) in refresh.SCORE_TABLES.items():
            scores_df = frame(rows, "id string, score double, tier string")
            renamed_df = scores_df.toDF(
                card.key_column, card.score_column, card.tier_column
            )
            output_table(spark, str(tmp_path), name).replace(renamed_df)

    write_scores(("steady", 10.0, "LOW"))
    with pytest.raises(FileNotFoundError):
        tier_changes(spark, str(tmp_path))
    write_scores(
        ("steady", 90.0, "HIGH"), ("fallen", 85.0, "HIGH"), ("gone", 5.0, "LOW")
    )
    write_scores(("steady", 95.0, "HIGH"), ("fallen", 15.0, "LOW"), ("new", 5.0, "LOW"))
    changes = [
        ("fallen", 85.0, "HIGH", 15.0, "LOW"),
        ("gone", 5.0, "LOW", None, "UNSCORED"),
        ("new", None, "UNSCORED", 5.0, "LOW"),
    ]
    expected = [(name, *change) for name in refresh.SCORE_TABLES for change in changes]
    assert_rows(tier_changes(spark, str(tmp_path)), expected)


def test_cast_failure_preserves_existing_table_and_skips_downstream_stages(
    spark, tmp_path
):
    output = str(tmp_path / "output")
    valid_dir = write_tables(tmp_path / "good", raw_sellers=[("s", "7", None, None)])
    invalid_dir = write_tables(tmp_path / "bad", raw_sellers=[("s", "x1", None, None)])
    core_sellers(spark, valid_dir, output)
    with pytest.raises(Exception, match="cannot be read as bigint: x1"):
        refresh.full_refresh(spark, invalid_dir, output)
    assert_rows(Core(spark, output).sellers, [("s", 7, None, None)])
    assert not any(Path(output, name).exists() for name in refresh.SCORE_TABLES)


def test_export_is_idempotent_sorted_by_score_and_survives_interruption(
    spark, odd_dir, empty_dir, tmp_path
):
    def interrupt_between_renames(folder, name, new_name, rename=Folder.rename):
        return stop() if name.endswith("incoming") else rename(folder, name, new_name)

    for _ in range(2):
        refresh.export_score_tables(spark, odd_dir, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", interrupt_between_renames)
        refresh.export_score_tables(spark, empty_dir, str(tmp_path))

    for name, table in refresh.SCORE_TABLES.items():
        export_dir = tmp_path / "csv" / name
        rows = [
            row
            for file in sorted(export_dir.rglob("*.csv"))
            for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
        ]
        expected = select(odd_dir, f"SELECT * FROM {name}")
        scores = [float(row[table.card.score_column]) for row in rows]
        assert (len(rows), len(rows[0])) == (len(expected), len(expected[0]))
        assert scores == sorted(scores, reverse=True)


def test_orders_upsert_inserts_updates_and_is_idempotent(spark, tmp_path):
    output = str(tmp_path / "output")
    existing = [
        order("absent"),
        order("waiting", delay=None),
        order("arrived", delay=None),
    ]
    incoming = [order("waiting", delay=None), order("arrived"), order("new")]
    core_orders(spark, write_tables(tmp_path / "earlier", raw_orders=existing), output)
    source = write_tables(tmp_path / "export", raw_orders=incoming)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_marker", stop)
        core_orders_upsert(spark, source, output)
    assert_rows(Core(spark, output).orders, existing)

    first_run, second_run = (
        {
            row.order_id: row.action
            for row in core_orders_upsert(spark, source, output).collect()
        }
        for _ in range(2)
    )
    assert first_run == {
        "absent": "same",
        "waiting": "same",
        "arrived": "update",
        "new": "insert",
    }
    assert second_run == dict.fromkeys(first_run, "same")
    assert_rows(Core(spark, output).orders, [order("absent"), *incoming])


def test_sales_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    output = tmp_path / "output"
    orders = [order(f"month {n + 1}", day=31 * n) for n in range(4)]
    items = [item(row[0]) for row in orders] * 2
    initial_dir = write_tables(
        tmp_path / "earlier", raw_orders=orders[:3], raw_order_items=items
    )
    updated_dir = write_tables(
        tmp_path / "now",
        raw_orders=orders[1:],
        raw_order_items=items,
        raw_reviews=[review("month 3", 4)],
    )

    def run_refresh(source):
        months_df = sales_mart_month_refresh(spark, source, str(output))
        return months_df.select("purchase_month", "units", "review_sum", "rewritten")

    assert_rows(
        run_refresh(initial_dir), [(month, 2, None, True) for month in (1, 2, 3)]
    )
    unchanged_files = set(output.rglob("purchase_month=2/*"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_marker", stop)
        run_refresh(updated_dir)
    assert_rows(
        run_refresh(updated_dir),
        [(2, 2, None, False), (3, 2, 8, True), (4, 2, None, True)],
    )
    assert_rows(
        run_refresh(updated_dir),
        [(2, 2, None, False), (3, 2, 8, False), (4, 2, None, False)],
    )
    assert set(output.rglob("purchase_month=2/*")) == unchanged_files


def test_validation_quarantines_invalid_rows(spark, tmp_path):
    source = write_tables(
        tmp_path / "raw",
        raw_sellers=[("good", "007", None, None), ("bad", "x1", None, None)],
        raw_payments=[("o", 1, None, None, None)] * 3,
    )
    counts_df = validate_raw_tables(spark, source, str(tmp_path)).filter(
        "failed_rows > 0"
    )
    expected = [
        ("seller_bad_zip", 2, 1),
        ("payment_repeated", 3, 2),
        ("payment_no_order", 3, 3),
    ]
    assert_rows(counts_df, expected)
    failed_df = output_table(spark, str(tmp_path), "failed_rows").read()
    (seller,) = failed_df.filter("check_name = 'seller_bad_zip'").collect()
    assert json.loads(seller.row) == {
        "seller_id": "bad",
        "seller_zip_code_prefix": "x1",
    }


def test_validation_counts_null_and_duplicate_keys(spark, tmp_path):
    source = write_tables(
        tmp_path,
        raw_order_items=[item("o"), item("o"), item("o", 2, seller=None)],
        raw_category_names=[("luz", "light"), ("luz", "lighting"), (None, "other")],
    )
    result_df = validate_raw_keys(spark, source).filter("checked_rows > 0")
    assert_rows(
        result_df, [("raw_order_items", 3, 1, 0), ("raw_category_names", 3, 1, 1)]
    )
