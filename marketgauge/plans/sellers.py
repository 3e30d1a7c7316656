"""Seller scoring: reliability, product quality, price fairness and shipping fairness.

Three of the four dimensions are computed in one pass over parcels; only pricing rereads the items.
Pass additional grouping columns as ``group_cols`` to score multiple periods in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import (
    freight_per_km,
    is_bad_review,
    is_late,
    weighted_mean,
)
from marketgauge.functions.scorecard import Scorecard
from marketgauge.operators.scoring import sort_scores_for_output, score
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.plans.parcels import (
    aggregate_parcels,
    parcels,
    with_outcome,
    with_review,
)
from marketgauge.plans.prices import (
    compute_price_indexes,
    build_offers,
    aggregate_price_points,
)
from marketgauge.plans.scorecards import SELLER_CARD
from marketgauge.sources.tables import output_table


def reliability_aggregates() -> list[Column]:
    """Return reliability aggregates over parcels, counting each matched order once."""
    order_count = F.count("purchase_date")
    return [
        order_count.alias("orders_served"),
        F.try_divide(F.count_if(is_late()), order_count).alias("late_rate"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.avg(F.when(F.isnotnull("purchase_date"), F.col("review_score"))).alias(
            "seller_overall_review"
        ),
    ]


def quality_aggregates() -> list[Column]:
    """Return product quality aggregates over parcels, weighting each review by units sold."""
    return [
        F.sum("units").alias("units_sold"),
        weighted_mean(F.col("review_score"), "units").alias("prod_avg_review"),
        weighted_mean(is_bad_review(), "units").alias("bad_review_rate"),
    ]


def shipping_aggregates() -> list[Column]:
    """Return shipping aggregates over parcels, counting only units with a non-null distance."""
    has_distance = F.isnotnull("distance_km")
    rate_sum = freight_per_km("freight")
    units_with_rate = F.when(rate_sum.isNotNull(), F.col("charged_units"))
    return [
        F.sum(F.when(has_distance, F.col("units"))).alias("shipments"),
        F.try_divide(F.sum(rate_sum), F.sum(units_with_rate)).alias(
            "avg_freight_per_km"
        ),
        weighted_mean(F.when(has_distance, F.col("review_score")), "units").alias(
            "ship_avg_review"
        ),
    ]


def build_seller_orders(core: Core) -> DataFrame:
    """Return one row per seller and matched order, with its purchase date, delay and review."""
    return parcels(
        core, "seller_id", "purchase_date", "delivery_delay_days", "review_score"
    )


def build_parcel_outcomes(core: Core) -> DataFrame:
    """Return parcels with purchase date, delay, review and distance, even if no order matches."""
    return with_outcome(core, aggregate_parcels(core))


def compute_mean_price_index(
    offers_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each seller's mean price index, weighting all products equally."""
    by_seller = offers_df.groupBy(*group_cols, "seller_id")
    return by_seller.agg(F.avg("price_index").alias("avg_price_index"))


def combine_metrics(
    outcomes_df: DataFrame, offers_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all seller metrics from ``build_parcel_outcomes`` and ``build_offers`` output."""
    seller_keys = [*group_cols, "seller_id"]
    service_metrics_df = outcomes_df.groupBy(*seller_keys).agg(
        *reliability_aggregates(), *quality_aggregates(), *shipping_aggregates()
    )
    return service_metrics_df.join(
        compute_mean_price_index(offers_df, group_cols), seller_keys, "left"
    )


def measure_sellers(core: Core) -> DataFrame:
    """Compute all metrics for each seller over the full history."""
    if core.sold_lines is None:
        return combine_metrics(build_parcel_outcomes(core), build_offers(core))
    # Units are additive. Keep order-level values on one line per parcel to avoid double counting.
    order_cols = ("purchase_date", "delivery_delay_days")
    masked_cols = {
        name: F.when(F.col("opens_parcel"), F.col(name)) for name in order_cols
    }
    return combine_metrics(core.sold_lines.withColumns(masked_cols), build_offers(core))


def score_sellers(core: Core, card: Scorecard = SELLER_CARD) -> DataFrame:
    """Compute the seller score table, unsorted."""
    return score(measure_sellers(core), card).select(
        "seller_id", "orders_served", "shipments", *card.result_columns
    )


def seller_ratings(core: Core) -> DataFrame:
    """Read stored seller scores for reporting, or compute them with the default scorecard."""
    return core.stored_or("seller_scores", lambda: score_sellers(core))


def score_sellers_by_period(
    core: Core, periods: Column, card: Scorecard = SELLER_CARD
) -> DataFrame:
    """Score sellers independently for each ``period``, using only that period's orders.

    ``periods`` is an expression over ``purchase_date`` giving the array of periods an order belongs
    to. Market prices, the minimum sample size and ranks are all evaluated per period, but orders,
    reviews and locations are joined only once.
    """
    group_cols = ["period"]
    dated_df = build_parcel_outcomes(core).filter(F.isnotnull("purchase_date"))
    outcomes_df = dated_df.withColumn("period", F.explode(periods))
    items_df = build_sales(core, "product_id", "seller_id", "price", "purchase_date")
    prices_df = aggregate_price_points(
        items_df.withColumn("periods", periods), "periods", "seller_id"
    )
    offers_df = compute_price_indexes(
        core, prices_df.withColumn("period", F.explode("periods")), group_cols
    )
    return score(combine_metrics(outcomes_df, offers_df, group_cols), card, group_cols)


def seller_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    card: Scorecard = SELLER_CARD,
) -> DataFrame:
    """Score and tier sellers with enough orders, and write the table in descending score order.

    Null metrics rank lowest, which inflates a seller's score on lower-is-better metrics; see
    ``seller_scores_neutral_nulls`` for the affected sellers.
    """
    scores_df = score_sellers(Core(spark, source_dir), card)
    return output_table(spark, output_dir, "seller_scores").replace(
        sort_scores_for_output(scores_df, card)
    )


def seller_metric_ranks(
    spark: SparkSession, source_dir: str, *, card: Scorecard = SELLER_CARD
) -> DataFrame:
    """Return all seller metrics, with percent ranks for the seven used in scoring."""
    return score(measure_sellers(Core(spark, source_dir)), card).select(
        "seller_id",
        "orders_served",
        "late_rate",
        "avg_delay_days",
        "seller_overall_review",
        "units_sold",
        "prod_avg_review",
        "bad_review_rate",
        "avg_price_index",
        "shipments",
        "avg_freight_per_km",
        "ship_avg_review",
        "pr_late_rate",
        "pr_bad_rate",
        "pr_price_index",
        "pr_freight_km",
        "pr_overall_review",
        "pr_prod_review",
        "pr_ship_review",
    )


def seller_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's late rate, mean delay and mean review, counting each order once."""
    core = Core(spark, source_dir)
    return build_seller_orders(core).groupBy("seller_id").agg(*reliability_aggregates())


def seller_product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's unit-weighted mean review and bad review rate.

    Includes units with no matching order.
    """
    core = Core(spark, source_dir)
    return (
        with_review(core, aggregate_parcels(core))
        .groupBy("seller_id")
        .agg(*quality_aggregates())
    )


def seller_product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's average price per product and its ratio to the market median."""
    return build_offers(Core(spark, source_dir))


def seller_price_fairness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's mean price index; below 1 means cheaper than the market."""
    return compute_mean_price_index(build_offers(Core(spark, source_dir)))


def seller_shipping_fairness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's mean freight per km and mean review for units with a known distance."""
    columns = [
        "seller_id",
        "units",
        "freight",
        "charged_units",
        "review_score",
        "distance_km",
    ]
    parcels_df = parcels(Core(spark, source_dir), *columns)
    return (
        parcels_df.groupBy("seller_id")
        .agg(*shipping_aggregates())
        .filter(F.isnotnull("shipments"))
    )
