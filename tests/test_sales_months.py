"""Tests for shuffle behavior when rebuilding selected months of the sales mart."""

import re

from marketgauge.incremental.sales_months import build_sales_for_months
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING
from marketgauge.plans.core import Core
from tests.comparison import assert_rows
from tests.marketplace import item, order, review, write_tables


def test_month_exceeding_broadcast_limit_is_filtered_before_shuffle(
    spark, configure, capsys, tmp_path
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_ROWS_SETTING: "1"}
    )
    order_ids = [str(day) for day in range(90)]
    source = write_tables(
        tmp_path,
        raw_orders=[order(day, day=int(day)) for day in order_ids],
        raw_order_items=[item(day) for day in order_ids],
        raw_reviews=[review(day, 4) for day in order_ids],
    )
    january_df = build_sales_for_months(Core(spark, source), [(2022, 1)])
    january_df.explain()
    semi_joins = re.findall(r"(\w+Join) .*LeftSemi", capsys.readouterr().out)
    assert set(semi_joins) == {"BroadcastHashJoin"}
    assert_rows(
        january_df.select("order_id", "review_score"),
        [(day, 4) for day in order_ids[:31]],
    )
