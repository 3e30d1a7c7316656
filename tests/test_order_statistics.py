"""Tests for distributed ranks, medians and top-N lists against reference implementations."""

import random
import statistics
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketgauge.operators.medians import with_lower_median
from marketgauge.operators.ranking import (
    mid_rank,
    neutral_percent_rank,
    percent_rank,
    with_ranks,
)
from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING, detect_hot_groups
from marketgauge.operators.top_lists import select_top_unowned_items, with_positions
from tests.comparison import assert_rows

GROUPS = st.sampled_from(["a", "b", None])
VALUES = st.one_of(
    st.none(),
    st.sampled_from([0.0, -0.0, 1.0, 1.0000001, 1.0000002]),
    st.floats(allow_nan=False, allow_infinity=False),
)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


@few_examples
@given(
    rows=st.lists(
        st.tuples(GROUPS, VALUES, st.integers(-2, 2)), min_size=30, max_size=80
    )
)
@example(rows=[("a", None, 0)])
def test_percent_rank_matches_window_function(frame, rows):
    df = frame(
        [(n, *row) for n, row in enumerate(rows)],
        "id int, g string, x double, y bigint",
    )
    ranks = (
        F.percent_rank().over(Window.partitionBy("g").orderBy(name)) for name in "xy"
    )
    result_df = with_ranks(
        df, {"x_rank": F.col("x"), "y_rank": F.col("y")}, percent_rank(), ["g"]
    )
    assert_rows(result_df, df.select("*", *ranks).collect())


def test_rank_methods_handle_nulls_and_ties(frame):
    df = frame([(None, 1), (1, 2), (2, 1), (3, 2)], "x int, n int")
    rank_exprs = F.struct(percent_rank(), neutral_percent_rank(), mid_rank())
    result_df = with_ranks(df, {"rank": F.col("x")}, rank_exprs, weight="n").select(
        "x", "rank.*"
    )
    expected = [
        (None, 0.0, 0.5, 1.0),
        (1, 0.2, 0.0, 2.5),
        (2, 0.6, 0.5, 4.0),
        (3, 0.8, 0.75, 5.5),
    ]
    assert_rows(result_df, expected)


def test_ranking_distinguishes_decimals_beyond_double_precision(frame):
    low = Decimal("123456789012.000000001")
    high = Decimal("123456789012.000000002")
    df = frame([(high, 7), (low, 7)], "money decimal(38,9), n bigint")
    result_df = with_ranks(df, {"a": F.col("money"), "b": F.col("n")}, percent_rank())
    assert_rows(result_df, [(low, 7, 0.0, 0.0), (high, 7, 1.0, 0.0)])


@few_examples
@given(
    rows=st.lists(
        st.tuples(GROUPS, VALUES, st.integers(1, 4)), min_size=30, max_size=80
    )
)
@example(
    rows=[("a", None, 2), (None, None, 1), *(("b", float(n), 1) for n in (1, 2, 3, 4))]
)
def test_medians_are_exact_with_and_without_hot_keys(frame, rows):
    def compute_median(group):
        values = [
            x for g, x, n in rows if g == group and x is not None for _ in range(n)
        ]
        return statistics.median_low(values) if values else None

    df = frame(rows, "g string, x double, n bigint")
    for is_hot in (None, F.isnull("g"), F.lit(True)):
        result_df = with_lower_median(df, ["g"], "x", "median", hot=is_hot, weight="n")
        assert_rows(result_df, [(*row, compute_median(row[0])) for row in rows])


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skew_detection_flags_only_oversized_groups(spark, configure, hot_key):
    key = F.when(F.col("id") < 1000, F.lit(hot_key)).otherwise(
        (F.col("id") % 40).cast("string")
    )
    df = spark.range(3000).select(key.alias("key"))
    assert detect_hot_groups(df, "key") is None

    configure({MIN_HOT_ROWS_SETTING: "10"})
    is_hot = detect_hot_groups(df, "key")
    assert df.filter(is_hot).distinct().collect() == [(hot_key,)]
    assert detect_hot_groups(df.filter(~is_hot), "key") is None


def test_top_unowned_items_match_brute_force(frame, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    items = [f"{prefix}{n}" for prefix in ("", "a", "ab", "é") for n in range(12)]
    entries = [(rng.choice(["x", "y", None]), item, rng.randrange(4)) for item in items]
    owned = [
        (owner, item)
        for owner in range(11)
        for item in items
        if rng.random() < owner / 10
    ]
    requests = [
        (owner, group) for owner in range(11) for group in ("x", None, "missing")
    ]

    expected = []
    for owner, group in requests:
        ordered = sorted(
            (-score, item) for name, item, score in entries if name == group
        )
        unowned = [item for _, item in ordered if (owner, item) not in owned]
        expected += [
            (owner, group, rank, item) for rank, item in enumerate(unowned[:3], 1)
        ]

    entries_df = frame(entries, "shelf string, item string, score int")
    result_df = select_top_unowned_items(
        frame(requests, "owner int, shelf string"),
        with_positions(entries_df, ["shelf"], [F.desc("score"), "item"]),
        frame(owned, "owner int, item string"),
        ["shelf"],
        3,
    )
    assert_rows(result_df.select("owner", "shelf", "place", "item"), expected)
