"""Seller monitoring reports: early warning indicators and tier backtesting."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.dates import hours_between
from marketgauge.functions.measures import (
    denoised,
    is_bad_review,
    is_late,
    safe_divide,
    fraction_where,
)
from marketgauge.functions.scorecard import Scorecard
from marketgauge.operators.joins import join_lookup
from marketgauge.plans.core import Core
from marketgauge.plans.parcels import parcels
from marketgauge.plans.scorecards import SELLER_CARD, UNSCORED
from marketgauge.plans.sellers import score_sellers_by_period, build_seller_orders
from marketgauge.plans.views import get_as_of_date
from marketgauge.sources.scratch import stage

ROLLING_DAYS = 30


def seller_score_backtest(
    spark: SparkSession,
    source_dir: str,
    *,
    test_days: int = 180,
    card: Scorecard = SELLER_CARD
) -> DataFrame:
    """Tier sellers with the last ``test_days`` held out, then evaluate each tier on the holdout."""
    core = Core(spark, source_dir)
    cutoff = get_as_of_date(core.orders, test_days)
    in_scoring_period = F.col("purchase_date") <= cutoff
    tiers = score_sellers_by_period(
        core, F.when(in_scoring_period, F.array(cutoff)), card
    )
    holdout_orders = build_seller_orders(core).filter(~in_scoring_period)
    return (
        join_lookup(
            holdout_orders, tiers.select("seller_id", "seller_tier"), "seller_id"
        )
        .fillna(UNSCORED, "seller_tier")
        .groupBy("seller_tier")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count("*").alias("later_orders"),
            fraction_where(is_late()).alias("late_rate"),
            fraction_where(is_bad_review()).alias("bad_review_rate"),
            F.avg("review_score").alias("avg_review"),
        )
    )


def seller_rolling_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each seller's rolling 30-day late and bad-review rates for every day with orders.

    The window runs over daily aggregates, so even the largest seller has at most one row per day.
    """
    daily_totals = (
        build_seller_orders(Core(spark, source_dir))
        .groupBy("seller_id", "purchase_date")
        .agg(
            F.count("*").alias("orders_day"),
            F.count_if(is_late()).alias("late"),
            F.count_if(is_bad_review()).alias("bad"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy(
        F.unix_date("purchase_date")
    )

    def rolling_sum(column: str) -> Column:
        return F.sum(column).over(seller_window.rangeBetween(1 - ROLLING_DAYS, 0))

    return daily_totals.select(
        "seller_id",
        "purchase_date",
        "orders_day",
        rolling_sum("orders_day").alias("orders_30d"),
        (rolling_sum("late") / rolling_sum("orders_day")).alias("late_rate_30d"),
        (rolling_sum("bad") / rolling_sum("orders_day")).alias("bad_review_rate_30d"),
    )


def seller_handover_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute late deliveries to the seller or the carrier.

    A handover is missed when the carrier gets the order after the earliest deadline of the seller's
    items in it. An order that is late despite an on-time handover was delayed in transit.
    """
    core = Core(spark, source_dir)
    ts_cols = ["deadline", "delivered_carrier_ts"]
    handovers = parcels(core, "seller_id", "delivery_delay_days", *ts_cols)
    missed_deadline = F.col("delivered_carrier_ts") > F.col("deadline")
    return (
        handovers.dropna(subset=ts_cols)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("handovers"),
            F.count_if(missed_deadline).alias("missed_handovers"),
            F.count_if(missed_deadline & is_late()).alias("late_after_missed"),
            F.count_if(~missed_deadline & is_late()).alias("late_after_kept"),
            F.avg(F.when(missed_deadline, hours_between(*ts_cols))).alias(
                "avg_hours_over"
            ),
        )
    )


def seller_rate_intervals(
    spark: SparkSession, source_dir: str, *, confidence: float = 0.99
) -> DataFrame:
    """Test whether each seller's late and bad-review rates differ significantly from the market.

    Scoring requires 20 orders and uses point estimates. The Wilson score interval accounts for
    sample size instead, so it also flags a new seller whose first orders all had problems.
    """
    issues = {"late": is_late(), "bad_review": is_bad_review()}
    issue_counts = (
        F.count_if(condition).alias(name) for name, condition in issues.items()
    )
    by_seller = build_seller_orders(Core(spark, source_dir)).groupBy("seller_id")
    sellers = stage(
        by_seller.agg(F.count("*").alias("orders"), *issue_counts), "seller-troubles"
    )
    overall_rates = F.array(*(F.sum(name) / F.sum("orders") for name in issues))
    market_rates = sellers.agg(
        F.map_from_arrays(F.lit(list(issues)), overall_rates)
    ).scalar()

    rate = safe_divide("cases", "orders")
    market_rate = F.col("market_rate")
    z2_over_n = NormalDist().inv_cdf((1 + confidence) / 2) ** 2 / F.col("orders")
    margin = F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    lower, upper = (
        (rate + z2_over_n / 2 + sign * margin) / (1 + z2_over_n) for sign in (-1, 1)
    )
    finding = (
        F.when(denoised(lower - market_rate) > 0, "worse")
        .when(denoised(upper - market_rate) < 0, "better")
        .otherwise("unclear")
    )
    unpivoted = sellers.unpivot(
        ["seller_id", "orders"], list(issues), "trouble", "cases"
    )
    return unpivoted.withColumn("market_rate", market_rates[F.col("trouble")]).select(
        "seller_id",
        "trouble",
        "orders",
        rate.alias("rate"),
        lower.alias("lowest_rate"),
        upper.alias("highest_rate"),
        "market_rate",
        finding.alias("finding"),
    )
