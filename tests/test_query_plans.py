"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.incremental.sales_months import build_sales_for_months
from marketgauge.jobs import JOBS
from marketgauge.operators.joins import MAX_BROADCAST_ROWS_SETTING, join_lookup
from marketgauge.operators.ranking import percent_rank, with_ranks
from marketgauge.operators.skew import MIN_HOT_ROWS_SETTING
from marketgauge.operators.top_lists import top_per_group
from marketgauge.plans.core import Core, build_core_layer
from marketgauge.plans.marts import build_sales
from marketgauge.plans.parcels import parcels
from marketgauge.plans.score_tables import SCORE_TABLES
from marketgauge.sources.growing_tables import KeyedTable

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNTRUNCATED_PATH_SETTINGS = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_job(spark, tiny_dir, plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame that a job writes, collects or returns."""
    captured, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "write", property(lambda df: captured.append(df) or write(df))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: captured.append(df) or collect(df)
    )

    def capture_plans(job_name: str) -> list[str]:
        result_df = JOBS[job_name](spark, tiny_dir)
        return [
            plan_of(df).split("== Initial Plan ==")[-1] for df in [*captured, result_df]
        ]

    return capture_plans


@pytest.mark.parametrize("name", SCORE_TABLES)
def test_scoring_avoids_single_partitions_cross_joins_and_python_udfs(
    plans_of_job, name
):
    # Only the max purchase timestamp uses a single partition, reading one row per input partition.
    plans = "".join(
        plan for plan in plans_of_job(name) if "max(order_purchase_ts" not in plan
    )
    assert "Window" in plans
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|payment", plans)


@pytest.mark.parametrize(
    ("name", "scans"),
    [("seller_scores", 3), ("product_scores", 2), ("full_refresh", 4)],
)
def test_order_items_scan_count_is_minimal(plans_of_job, configure, name, scans):
    configure(UNTRUNCATED_PATH_SETTINGS)
    assert (
        len(re.findall("FileScan.*_order_items", "".join(plans_of_job(name)))) == scans
    )


@pytest.mark.parametrize(("many_valued", "shuffles"), [(0, 0), (1, 1), (3, 1)])
def test_ranking_shuffles_at_most_once_and_never_on_low_cardinality_column(
    spark, configure, plan_of, many_valued, shuffles
):
    configure(NO_BROADCAST | {MAX_BROADCAST_ROWS_SETTING: "10"})
    values = {"few": F.col("id") % 3} | {
        f"many_{n}": F.col("id") + n for n in range(many_valued)
    }
    ranked_df = with_ranks(spark.range(101), values, percent_rank())
    keys = re.findall(
        r"hashpartitioning\((?:coalesce\()?(_value_\d|_row)", plan_of(ranked_df)
    )
    assert len(set(keys)) == shuffles and "_value_0" not in keys
    assert all(row[2:] == (row.id / 100,) * many_valued for row in ranked_df.collect())


def test_read_after_upsert_does_not_shuffle_base_table(
    spark, configure, tmp_path, plan_of
):
    configure(NO_BROADCAST)
    df = spark.range(100).withColumn("value", F.lit(1))
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    table.replace(df)
    table.upsert(df.limit(2))
    plan_above_scan = plan_of(table.read()).split("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_month_filter_is_pushed_down_to_orders_scan(
    spark, configure, tiny_dir, plan_of
):
    configure(UNTRUNCATED_PATH_SETTINGS)
    plan = plan_of(build_sales_for_months(Core(spark, tiny_dir), [(2022, 12)]))
    scans = re.findall("FileScan.*raw_orders.*", plan)
    assert scans
    assert all(
        "LessThan(order_purchase_timestamp,2023-01-01T00:00)" in scan for scan in scans
    )


def test_build_sales_prunes_unused_tables_and_columns(spark, tiny_dir, plan_of):
    plan = plan_of(build_sales(Core(spark, tiny_dir), "product_id", "price"))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:string",
        "order_id:string,product_id:string,price:double",
    ]


def test_parcels_shuffle_each_table_once(spark, configure, odd_dir, plan_of):
    configure(NO_BROADCAST)
    plan = plan_of(parcels(Core(spark, odd_dir), "seller_id", "units", "review_score"))
    assert plan.count("Exchange") == plan.count("FileScan") == 3


def test_bucketed_tables_join_without_shuffle(
    spark, configure, odd_dir, tmp_path, plan_of
):
    configure(NO_BROADCAST)
    build_core_layer(spark, odd_dir, str(tmp_path), buckets=4)
    core = Core(spark, str(tmp_path))
    assert "Exchange" not in plan_of(
        parcels(core, "seller_id", "units", "review_score")
    )
    assert "Exchange" not in plan_of(
        build_sales(core, "price", "payment_total", "review_score")
    )

    configure({MIN_HOT_ROWS_SETTING: "50"})
    with pytest.raises(ValueError, match="run without buckets"):
        build_core_layer(spark, odd_dir, str(tmp_path), buckets=4)


def test_skewed_order_is_partially_aggregated_before_shuffle(
    spark, configure, odd_dir, plan_of
):
    configure(NO_BROADCAST | {MIN_HOT_ROWS_SETTING: "50"})
    plan = plan_of(parcels(Core(spark, odd_dir), "seller_id", "units"))
    assert re.search(
        r"Exchange hashpartitioning\(order_id#\d+, seller_id.*\n.*partial_count", plan
    )


def test_aqe_skew_join_applies_to_lookup_adjacent_to_aggregate(
    spark, configure, plan_of
):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key")
    result_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    plan = plan_of(top_per_group(df, ["group"], ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
