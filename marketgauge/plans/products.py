"""Product scoring: popularity, satisfaction, delivery, price position and shipping cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import (
    freight_per_km,
    is_bad_review,
    is_late,
    round_score,
    weighted_mean,
    weighted_stddev,
)
from marketgauge.functions.scorecard import Scorecard
from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.operators.scoring import sort_scores_for_output, score
from marketgauge.plans.core import Core
from marketgauge.plans.marts import get_product_attributes, build_sales
from marketgauge.plans.parcels import sold_lines, materialize_order_lines
from marketgauge.plans.prices import (
    aggregate_price_points,
    with_category_price,
    with_median_price,
    with_price_position,
)
from marketgauge.plans.scorecards import PRODUCT_CARD
from marketgauge.sources.tables import output_table

KPI_COLUMNS = (
    "product_id",
    "category_en",
    "units_sold",
    "orders",
    "customers",
    "repeat_customer_rate",
    "median_price",
    "avg_price",
    "price_volatility",
    "avg_review",
    "bad_review_rate",
    "avg_delay_days",
    "late_rate",
    "avg_freight_per_km",
    "avg_vol_cm3",
)


def aggregate_product_metrics(core: Core, periods: Column | None = None) -> DataFrame:
    """Aggregate unit, revenue, price, review, delivery and freight metrics per sold product.

    All metrics are derived from order lines pre-aggregated by product and price. Category and
    volume are joined after aggregation to avoid a unit-level shuffle. If ``periods`` is given (the
    array of periods a ``purchase_date`` belongs to), returns one row per product and ``period``.
    """

    def units_if(condition: Column) -> Column:
        return F.when(condition, F.col("units")).otherwise(0)

    additive_measures = {
        "units": F.col("units"),
        "revenue": F.col("revenue"),
        "stars": F.col("review_score") * F.col("units"),
        "reviewed": units_if(F.isnotnull("review_score")),
        "bad": units_if(is_bad_review()),
        "delay_days": F.col("delivery_delay_days") * F.col("units"),
        "delivered": units_if(F.isnotnull("delivery_delay_days")),
        "late": units_if(is_late()),
        "freight_rates": freight_per_km("freight"),
        "rated": F.when(freight_per_km("freight").isNotNull(), F.col("charged_units")),
    }
    lines_df = sold_lines(core).filter(F.isnotnull("purchase_date"))
    group_cols = []
    if periods is not None:
        lines_df = lines_df.withColumn("period", F.explode(periods))
        group_cols = ["period"]
    totals_df = lines_df.groupBy(*group_cols, "product_id", "price").agg(
        *(F.sum(measure).alias(name) for name, measure in additive_measures.items())
    )

    def ratio_of_sums(numerator: str, denominator: str) -> Column:
        return F.try_divide(F.sum(numerator), F.sum(denominator))

    by_product = with_median_price(core, totals_df, group_cols).groupBy(
        *group_cols, "product_id"
    )
    products_df = by_product.agg(
        F.sum("units").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.max("median_price").alias("median_price"),
        weighted_mean(F.col("price"), "units").alias("avg_price"),
        weighted_stddev(F.col("price") - F.col("median_price"), "units").alias(
            "price_volatility"
        ),
        ratio_of_sums("stars", "reviewed").alias("avg_review"),
        ratio_of_sums("bad", "units").alias("bad_review_rate"),
        ratio_of_sums("delay_days", "delivered").alias("avg_delay_days"),
        ratio_of_sums("late", "units").alias("late_rate"),
        ratio_of_sums("freight_rates", "rated").alias("avg_freight_per_km"),
    )
    enriched_df = products_df.join(
        get_product_attributes(core).drop("weight_g"), "product_id", "left"
    )
    return enriched_df.withColumnRenamed("volume_cm3", "avg_vol_cm3")


def with_demand(products_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each product's distinct order count, distinct customer count and repeat customer rate.

    ``repeat_customer_rate`` is the units bought by the product's repeat customers divided by its
    total customer count, so it can exceed 1; see ``product_repeat_buyers`` for the true share.
    ``lines_df`` is the output of ``materialize_order_lines``.
    """
    buyers_df = (
        lines_df.filter(F.isnotnull("purchase_date"))
        .groupBy("product_id", "customer_id")
        .agg(
            F.sum("units").alias("units"), F.count_if("opens_purchase").alias("orders")
        )
    )
    repeat_units = F.when(F.col("orders") > 1, F.col("units")).otherwise(0)
    # Each order has one customer, so per-customer order counts sum to the product's order count.
    demand_df = buyers_df.groupBy("product_id").agg(
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
        F.avg(repeat_units).alias("repeat_customer_rate"),
    )
    return products_df.join(demand_df, "product_id", "left")


def with_category(core: Core, medians_df: DataFrame) -> DataFrame:
    """Add ``category_en`` to a DataFrame of ``product_id`` and ``median_price``."""
    enriched_df = medians_df.join(core.products, "product_id", "left")
    return enriched_df.select("product_id", "category_en", "median_price")


def compute_product_metrics(core: Core) -> DataFrame:
    """Compute scoring metrics for every sold product, skipping the expensive customer counts."""
    return with_price_position(with_category_price(aggregate_product_metrics(core)))


def score_products(core: Core, card: Scorecard = PRODUCT_CARD) -> DataFrame:
    """Compute the product score table, unsorted.

    Products with too few units to be scored still contribute to their category's median price, but
    their customers are not counted.
    """
    lines_df = materialize_order_lines(core)
    products_df = compute_product_metrics(core).filter(card.has_evidence())
    eligible_ids_df = broadcast_if_small(products_df.select("product_id"))
    products_df = with_demand(
        products_df, join_lookup(lines_df, eligible_ids_df, "product_id", "left_semi")
    )
    return score(products_df, card).select(
        *(name for name in KPI_COLUMNS if name != "orders"),
        *(
            round_score(name).alias(name)
            for name in [*card.subscore_columns, card.score_column]
        ),
        card.tier_column,
    )


def score_products_by_period(
    core: Core, periods: Column, card: Scorecard = PRODUCT_CARD
) -> DataFrame:
    """Score products independently for each ``period``, using only that period's orders."""
    metrics_df = with_category_price(
        aggregate_product_metrics(core, periods), ["period"]
    )
    return score(with_price_position(metrics_df), card, ["period"])


def product_ratings(core: Core) -> DataFrame:
    """Read stored product scores for reporting, or compute them with the default scorecard."""
    scores_df = core.stored_or(
        "product_scores", lambda: score(compute_product_metrics(core), PRODUCT_CARD)
    )
    return scores_df.select(
        "product_id",
        "category_en",
        "units_sold",
        round_score("overall_product_score").alias("overall_product_score"),
        "product_tier",
    )


def product_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    card: Scorecard = PRODUCT_CARD,
) -> DataFrame:
    """Score and tier products with enough sales, and write the table in descending score order.

    Tiers are assigned before scores are rounded to two decimals: 79.996 is shown as 80.00 but does
    not reach the ``HERO`` tier.
    """
    scores_df = score_products(Core(spark, source_dir), card)
    return output_table(spark, output_dir, "product_scores").replace(
        sort_scores_for_output(scores_df, card)
    )


def product_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return demand, repurchase, price, review, delivery, freight and size KPIs per sold product."""
    core = Core(spark, source_dir)
    lines_df = materialize_order_lines(core)
    return with_demand(aggregate_product_metrics(core), lines_df).select(*KPI_COLUMNS)


def product_price_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sold product's median price relative to its category's median of medians."""
    core = Core(spark, source_dir)
    prices_df = with_median_price(
        core, aggregate_price_points(build_sales(core, "product_id", "price"))
    )
    medians_df = prices_df.select("product_id", "median_price").distinct()
    return with_price_position(with_category_price(with_category(core, medians_df)))


def product_metric_ranks(
    spark: SparkSession, source_dir: str, *, card: Scorecard = PRODUCT_CARD
) -> DataFrame:
    """Return the seven metrics used in the product scores, with their percent ranks."""
    return score(compute_product_metrics(Core(spark, source_dir)), card).select(
        "product_id",
        "units_sold",
        "avg_review",
        "bad_review_rate",
        "avg_delay_days",
        "late_rate",
        "price_position",
        "avg_freight_per_km",
        "pr_units",
        "pr_avg_review",
        "pr_bad_rate",
        "pr_delay",
        "pr_late_rate",
        "pr_price_pos",
        "pr_freight_km",
    )
