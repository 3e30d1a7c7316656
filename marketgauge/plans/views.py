"""Views with one row per order, so they can be joined to items without fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.dates import days_between
from marketgauge.plans.core import Core


def get_latest_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return the ID, score and timestamp of each order's most recently answered review.

    Null timestamps are treated as earliest. Ties are broken by highest ID, then highest score, so
    the result is deterministic regardless of row order.
    """
    review_struct = F.struct("review_answered_ts", "review_id", "review_score")
    return (
        reviews_df.groupBy("order_id")
        .agg(F.max(review_struct).alias("last"))
        .select(
            "order_id", "last.review_id", "last.review_score", "last.review_answered_ts"
        )
    )


def get_latest_review_scores(reviews_df: DataFrame) -> DataFrame:
    """Return the ``review_score`` of each order's latest review, even if it is null."""
    return get_latest_reviews(reviews_df).select("order_id", "review_score")


def with_order_date_metrics(orders_df: DataFrame) -> DataFrame:
    """Add purchase date parts, lead time and delivery delay; a positive delay means late."""
    purchase_date = F.col("order_purchase_ts").cast("date")
    return orders_df.withColumns(
        {
            "purchase_date": purchase_date,
            "purchase_year": F.year(purchase_date).cast("bigint"),
            "purchase_month": F.month(purchase_date).cast("bigint"),
            "leadtime_days": days_between("order_purchase_ts", "delivered_customer_ts"),
            "delivery_delay_days": days_between(
                "estimated_delivery_ts", "delivered_customer_ts"
            ),
        }
    )


def aggregate_payments(payments_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate total paid, sorted distinct payment types and maximum installments per order."""
    payment_types = F.sort_array(F.collect_set("payment_type"))
    return payments_df.groupBy("order_id").agg(
        *extra_aggregates,
        F.sum("payment_value").alias("payment_total"),
        F.when(F.size(payment_types) > 0, F.array_join(payment_types, ",")).alias(
            "payment_types"
        ),
        F.max("payment_installments").alias("max_installments"),
    )


def get_as_of_date(orders_df: DataFrame, lookback_days: int = 0) -> Column:
    """Return the latest purchase date minus ``lookback_days`` as a constant expression.

    Used instead of the current date so that results don't depend on when the job runs. Collecting
    it once allows later filters on it to be pushed down to the scans.
    """
    latest_date = orders_df.agg(F.max("order_purchase_ts").cast("date")).first()[0]
    return F.date_sub(F.lit(latest_date).cast("date"), lookback_days)


def publish(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``view_name`` and return it."""
    df.createOrReplaceTempView(view_name)
    return df


def reviews_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``v_reviews_latest``: the score of each order's most recently answered review."""
    return publish(
        get_latest_review_scores(Core(spark, source_dir).reviews), "v_reviews_latest"
    )


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``v_orders_enriched``: orders with lead time and delay in calendar days."""
    return publish(
        with_order_date_metrics(Core(spark, source_dir).orders), "v_orders_enriched"
    )


def payments_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``v_payments_by_order``: payments aggregated to one row per order."""
    return publish(
        aggregate_payments(Core(spark, source_dir).payments), "v_payments_by_order"
    )
