"""Tests for point-in-time seller metrics: shuffle behavior and edge cases."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketgauge.operators.running_counts import compute_exclusive_prefix_sums
from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING
from marketgauge.reports.seller_records import seller_record_at_purchase
from tests.comparison import assert_rows
from tests.marketplace import START, item, order, review, write_tables


def test_deltas_are_shuffled_once_and_never_joined(
    spark, configure, tiny_dir, plans_run
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    seller_record_at_purchase(spark, tiny_dir).collect()
    plans = plans_run()
    assert plans.count("Exchange hashpartitioning(seller_id") == 1
    assert "coalesce(seller_id" not in plans and "Broadcast" not in plans


@pytest.mark.parametrize("min_hot_rows", ["1000", "3"])
def test_handles_nulls_duplicates_and_ties_at_any_skew(
    spark, configure, tmp_path, min_hot_rows
):
    configure({MIN_HOT_ROWS_SETTING: min_hot_rows})
    # Synthetic rows that are deliberately malformed.
    undated_order = (
        "timeless",
        "c",
        "delivered",
        None,
        None,
        None,
        START + timedelta(1),
        None,
    )
    orders = [
        order("a", delay=2),
        order("tied", delay=None),
        undated_order,
        order(None),
    ]
    orders += [order("twice", day=20, delay=None)] * 2 + [order("last", day=40)]
    items = [
        item(key)
        for key in ("a", "a", "tied", "timeless", "twice", "last", "lost", None)
    ]
    reviews = [
        review("a", 5, "2021-12-01 00:00:00"),
        review("a", 4, "2021-12-02 00:00:00"),
        review("a", 5, "2022-01-15 00:00:00", None),
        *[review("a", 1, "2022-01-15 00:00:00")] * 2,
        review("a", None, "2022-01-21 00:00:00"),
        review("a", 5, None),
        review("twice", 4, "2022-01-02 00:00:00"),
        review(None, 1),
    ]
    source = write_tables(
        tmp_path,
        raw_orders=orders,
        raw_order_items=[*items, item("a", seller=None), item("last", seller=None)],
        raw_reviews=reviews,
    )
    expected = [
        ("s", "timeless", *[None] * 7),
        ("s", "a", START, 0, 0, 0, 0, 0, None),
        ("s", "tied", START, 0, 0, 0, 0, 0, None),
        *[("s", "twice", START + timedelta(20), 2, 2, 1, 1, 1, 1.0)] * 2,
        ("s", "last", START + timedelta(40), 4, 2, 1, 2, 0, 4.0),
        (None, "a", START, 0, 0, 0, 0, 0, None),
        (None, "last", START + timedelta(40), 1, 1, 1, 0, 0, None),
    ]
    assert_rows(seller_record_at_purchase(spark, source), expected)


@pytest.mark.parametrize("split", ["true", "false", "key <=> 'a'"])
def test_prefix_sums_exclude_ties_regardless_of_group_splitting(frame, split):
    rows = [(key, n // 3, n) for key in ("a", "b", None) for n in range(20)]
    df = frame(rows, "key string, place long, amount long")
    bucketed_df = df.withColumn("cell", F.floor(F.col("place") / 2))
    expected = [(key, position, sum(range(3 * position))) for key, position, _ in rows]
    assert_rows(
        compute_exclusive_prefix_sums(
            bucketed_df, ["key"], "place", ["amount"], F.expr(split)
        ),
        expected,
    )
