"""Customer scoring by recency, frequency and monetary value (RFM), across all order statuses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.dates import days_between
from marketgauge.functions.scorecard import Scorecard
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.scoring import sort_scores_for_output, score
from marketgauge.plans.core import Core
from marketgauge.plans.scorecards import CUSTOMER_CARD
from marketgauge.plans.views import get_as_of_date, with_order_date_metrics
from marketgauge.sources.tables import output_table

RFM_COLUMNS = ("recency_days", "freq_orders", "monetary")


def build_orders_with_revenue(core: Core) -> DataFrame:
    """Return orders with date metrics and ``revenue`` (excluding freight; null without prices)."""
    revenue = core.items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    return with_order_date_metrics(core.orders).join(revenue, "order_id", "left")


def with_customer_unique_id(core: Core, df: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` by joining on ``customer_id``, dropping unmatched rows."""
    id_lookup = core.customers.select("customer_id", "customer_unique_id")
    return join_lookup(df, id_lookup, "customer_id", "inner")


def aggregate_purchases(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the last purchase date, order count and total ``revenue`` for each group."""
    return orders.groupBy(*group_cols).agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count("purchase_date").alias("freq_orders"),
        F.sum("revenue").alias("monetary"),
    )


def with_recency(totals: DataFrame, as_of_date: Column) -> DataFrame:
    """Add ``as_of_date`` as ``max_date``, and the days since the last purchase as ``recency_days``."""
    with_max_date = totals.withColumn("max_date", as_of_date)
    return with_max_date.withColumn(
        "recency_days", days_between("last_purchase", "max_date")
    )


def measure_customers(core: Core) -> DataFrame:
    """Compute RFM metrics for every customer record with at least one order."""
    if core.sold_lines is None:
        purchases = build_orders_with_revenue(core)
    else:
        # Order lines already have the customer ID, so union them with the orders to avoid a join.
        line_revenue = core.sold_lines.filter(F.isnotnull("purchase_date")).select(
            "customer_id", "revenue"
        )
        purchases = with_order_date_metrics(core.orders).unionByName(
            line_revenue, allowMissingColumns=True
        )
    rfm = with_recency(
        aggregate_purchases(purchases, "customer_id"), get_as_of_date(core.orders)
    )
    return rfm.select("customer_id", "last_purchase", "max_date", *RFM_COLUMNS)


def score_customers(core: Core, card: Scorecard = CUSTOMER_CARD) -> DataFrame:
    """Compute the customer score table, unsorted."""
    scored = score(measure_customers(core).select("customer_id", *RFM_COLUMNS), card)
    return scored.select("customer_id", *RFM_COLUMNS, *card.result_columns)


def customer_ratings(core: Core) -> DataFrame:
    """Read the stored customer scores for reports, or compute them with the default scorecard."""
    return core.stored_or("customer_scores", lambda: score_customers(core))


def customer_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    card: Scorecard = CUSTOMER_CARD,
) -> DataFrame:
    """Score and segment every customer record with an order, and write them by descending score."""
    scores = score_customers(Core(spark, source_dir), card)
    return output_table(spark, output_dir, "customer_scores").replace(
        sort_scores_for_output(scores, card)
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last purchase date and RFM model features for each customer with an order."""
    return measure_customers(Core(spark, source_dir))


def customer_scores_by_person(
    spark: SparkSession, source_dir: str, *, card: Scorecard = CUSTOMER_CARD
) -> DataFrame:
    """Score customers by ``customer_unique_id`` instead of ``customer_id``.

    A ``customer_id`` is often created per checkout, hiding repeat buyers from ``customer_scores``.
    """
    core = Core(spark, source_dir)
    customer_totals = with_customer_unique_id(
        core, aggregate_purchases(build_orders_with_revenue(core), "customer_id")
    )
    person_totals = customer_totals.groupBy("customer_unique_id").agg(
        F.count("*").alias("customer_records"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("freq_orders").alias("freq_orders"),
        F.sum("monetary").alias("monetary"),
    )
    scored = score(with_recency(person_totals, get_as_of_date(core.orders)), card)
    return scored.select(
        "customer_unique_id", "customer_records", *RFM_COLUMNS, *card.result_columns
    )
