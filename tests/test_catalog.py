"""Test shuffles and row correctness when reading, merging and scoring published tables."""

import re

import pytest
from pyspark.sql import functions as F

from marketgauge.functions.ids import pack_ids, unpack_ids
from marketgauge.incremental.orders import _filter_changed_days, merge_orders
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING
from marketgauge.operators.key_filter import KeyFilter
from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING
from marketgauge.plans.catalog import (
    ORDER_DETAIL_TABLES,
    CatalogPublisher,
    compute_published_totals,
)
from marketgauge.plans.catalog_views import create_views
from marketgauge.plans.core import CORE_TABLES, Core
from marketgauge.plans.marts import sales_with_distance
from marketgauge.plans.parcels import materialize_order_lines
from marketgauge.sources.compression import CODEC_SETTING
from marketgauge.sources.scratch import stage
from marketgauge.sources.tables import output_table
from tests.comparison import assert_rows
from tests.marketplace import item, order, review, write_tables


def test_views_avoid_detail_shuffles_and_handle_duplicate_and_hot_keys(
    spark, configure, capsys, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts = dict(
        raw_orders=[order("a"), order("0b")],
        raw_order_items=[item("a"), item("0b")] * 3,
    )
    dimensions = dict(
        raw_products=[("p", "luz", 1.0, 1.0, 1.0, 1.0)],
        raw_customers=[("c", "u", "1", None, None)],
        raw_sellers=[("s", "2", None, None)],
        raw_geolocation=[("1", 0.0, 0.0, None, None), ("2", 0.0, 1.0, None, None)],
    )
    details = dict(
        raw_payments=[("a", 1, "card", 1, 9.0)], raw_reviews=[review("a", 4)]
    )
    unique_keys_dir = write_tables(tmp_path / "once", **facts, **details, **dimensions)
    duplicate_keys_dir = write_tables(
        tmp_path / "twice", **facts, **{k: rows * 2 for k, rows in dimensions.items()}
    )
    publisher = CatalogPublisher(spark, "lean", str(tmp_path / "lean"))

    def assert_sales_view_matches(source_dir):
        expected = sales_with_distance(spark, source_dir).collect()
        assert_rows(spark.newSession().table("lean.v_sales_with_distance"), expected)

    def get_shuffle_keys(view):
        spark.table(f"lean.{view}").groupBy().count().explain()
        return re.findall(
            r"Exchange hashpartitioning\((\w+_id)#", capsys.readouterr().out
        )

    publisher.publish(Core(spark, unique_keys_dir))
    assert_sales_view_matches(unique_keys_dir)
    assert (
        get_shuffle_keys("v_reviews_latest")
        == get_shuffle_keys("v_payments_by_order")
        == []
    )
    assert get_shuffle_keys("v_sales_with_distance")[0] == "order_id"

    publisher.reload(Core(spark, duplicate_keys_dir))
    assert_sales_view_matches(duplicate_keys_dir)
    assert spark.sql("SHOW TABLES IN lean LIKE 'core_order_items_*'").count() == 1

    configure({MIN_HOT_ROWS_SETTING: "2"})
    publisher.reload(Core(spark, unique_keys_dir))
    assert not Core(spark, publisher.folder).is_bucketed
    assert_sales_view_matches(unique_keys_dir)


def test_load_scans_detail_tables_once_before_writing(spark, plans_run, tmp_path):
    source_dir = write_tables(
        tmp_path / "raw",
        raw_orders=[order("a")],
        raw_order_items=[item("a"), item("a"), item(None)],
        raw_reviews=[review(None, None)],
    )
    publisher = CatalogPublisher(spark, "loaded", str(tmp_path / "loaded"))
    publisher.reload(Core(spark, source_dir))
    scanned_tables = re.findall(
        r"FileScan.*raw_(order_items|payments|reviews)\.parquet", plans_run()
    )
    assert sorted(scanned_tables) == sorted(["order_items", "payments", "reviews"] * 2)
    assert [spark.table(f"loaded.{name}").count() for name in ORDER_DETAIL_TABLES] == [
        3,
        0,
        1,
    ]
    versions = [
        output_table(spark, publisher.folder, name).latest()
        for name in ORDER_DETAIL_TABLES
    ]
    assert [version.buckets > 0 for version in versions] == [True, False, True]


def test_sales_view_totals_share_one_order_items_scan(
    spark, configure, capsys, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [item("a"), item("b"), item("b"), item(None)]
    initial_core, updated_core = (
        Core(
            spark,
            write_tables(
                tmp_path / name, raw_orders=[order(name)], raw_order_items=items
            ),
        )
        for name in "ab"
    )
    publisher = CatalogPublisher(spark, "totals", str(tmp_path / "totals"))
    publisher.publish(initial_core)
    publisher.reload(updated_core)
    totals_df = compute_published_totals(spark, "totals")
    counts = {name: row_count for name, row_count, _ in totals_df.collect()}
    assert counts["sales_mart"] == counts["sales_with_distance"] == 3
    totals_df.explain()
    final_plan = capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]
    assert (
        len(re.findall(r"FileScan.*core_order_items_files_\w+\[order_id", final_plan))
        == 1
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_catalog_reflects_merge_with_null_and_duplicate_ids(spark, tmp_path, copies):
    tables = dict(
        raw_order_items=[
            item("a"),
            item("b", product=None, seller=None),
            item("c"),
            item(None),
        ],
        raw_sellers=[("s", "2", None, None)] * copies + [(None, "2", None, None)] * 2,
    )
    existing = [order("a", delay=None), order("c"), order("c"), order(None)]
    incoming = [order("a"), order("b", day=1), order("b", day=2), order(None, day=3)]
    initial_core = Core(
        spark, write_tables(tmp_path / "earlier", raw_orders=existing, **tables)
    )
    updated_core = Core(spark, write_tables(tmp_path / "later", raw_orders=incoming))
    database = f"merged_{copies}"
    output_dir = str(tmp_path / "merged")
    CatalogPublisher(spark, database, output_dir)._load(initial_core, CORE_TABLES)
    create_views(spark, database)
    merge_orders(updated_core.orders, output_dir)

    catalog_df = spark.table(f"{database}.core_orders")
    orders_df = Core(spark, output_dir).orders
    assert catalog_df.dtypes == orders_df.dtypes
    assert_rows(catalog_df, orders_df.collect())
    assert_rows(
        catalog_df.select("order_id"), [("a",), ("b",), ("c",), ("c",), (None,)]
    )
    sales_df = spark.table(f"{database}.v_sales_with_distance").select(
        "order_id", "seller_id"
    )
    assert_rows(sales_df, [("a", "s"), ("c", "s"), ("c", "s")] * copies + [("b", None)])


@pytest.mark.parametrize("broadcast_rows", ["0", "10"])
def test_order_lines_support_order_counts_without_order_id(
    spark, configure, tmp_path, broadcast_rows
):
    configure({MAX_BROADCAST_ROWS_SETTING: broadcast_rows})
    items = [
        item("a"),
        item("a", 2, price=5.0),
        item("a", 3, "q"),
        item("a", 4, "r"),
        item("b"),
    ]
    source_dir = write_tables(
        tmp_path,
        raw_orders=[order("a"), order("b")],
        raw_order_items=[*items, item("b", 2, seller="t")],
        raw_sellers=[("s", "2", None, None)],
    )
    lines_df = materialize_order_lines(Core(spark, source_dir))
    assert "order_id" not in lines_df.columns
    assert_rows(
        lines_df.agg(F.count_if("opens_parcel"), F.count_if("opens_purchase")), [(3, 4)]
    )


def test_merge_compares_only_changed_days(spark, tmp_path):
    existing = [
        order("kept"),
        order("moved", day=1),
        order("arrived", day=3, delay=None),
    ]
    incoming = [order("kept"), order("moved", day=2), order("arrived", day=3)]
    merge_inputs = [
        Core(spark, write_tables(tmp_path / name, raw_orders=orders)).orders
        for name, orders in (("stored", existing), ("export", incoming))
    ]
    for df in _filter_changed_days(*merge_inputs):
        assert_rows(df.select("order_id"), [("moved",), ("arrived",)])


def test_packed_ids_are_compact_unique_and_round_trip(frame):
    # Synthetic test IDs.
    ids = [
        "0f" * 16,
        "0F" * 16,
        "",
        "0",
        "00",
        "000",
        "a",
        "61",
        "ha",
        "ab\n",
        "ab",
        "não",
        None,
    ]
    packed_df = pack_ids(
        frame([(text, text) for text in ids], "order_id string, text string")
    )
    packed_by_id = {
        text: packed_id and bytes(packed_id) for packed_id, text in packed_df.collect()
    }
    assert (
        len(set(packed_by_id.values())) == len(ids) and len(packed_by_id[ids[0]]) == 17
    )
    assert all(
        unpacked_id == text for unpacked_id, text in unpack_ids(packed_df).collect()
    )


@pytest.mark.parametrize(("words", "most_candidates"), [("1", 4000), ("1000", 500)])
def test_key_filter_drops_exactly_its_keys_at_any_size(
    frame, configure, words, most_candidates
):
    configure({MAX_BROADCAST_ROWS_SETTING: words})
    keys = [(str(i),) for i in range(1999)] + [(None,)]
    df = frame(keys * 2, "key string")
    key_filter = KeyFilter(frame([*keys[:200], (None,)], "key string"))
    assert_rows(key_filter.drop_from(df), keys[200:] * 2)
    assert 400 <= key_filter.candidates(df).count() <= most_candidates


def test_staged_ids_use_zstd_unless_session_sets_codec(spark):
    session = spark.newSession()
    df = session.range(1).toDF("order_id")
    session.conf.unset(CODEC_SETTING)
    assert stage(df, "ids").inputFiles()[0].endswith(".zstd.parquet")
    session.conf.set(CODEC_SETTING, "snappy")
    assert stage(df, "ids").inputFiles()[0].endswith(".snappy.parquet")
