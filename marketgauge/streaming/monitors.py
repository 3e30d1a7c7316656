"""Streaming monitors for orders, reviews and customers.

All streaming state is held in aggregations, which partially aggregate hot keys before the shuffle.
A stream-stream join would send all rows of a hot key to one task, so streams are unioned instead.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import is_bad_review, is_late
from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.plans.core import Core, typed_order_items, typed_orders, typed_reviews
from marketgauge.plans.views import with_order_date_metrics
from marketgauge.sources.scratch import stage
from marketgauge.streaming.runner import IN_BATCHES, Pace, StreamJob, deduplicate_stream

MIN_REVIEWS_FOR_ALERT = 3
SUPPORT_WINDOW_DAYS = 60

REVIEW_COLUMNS = ("order_id", "review_id", "review_answered_ts", "review_score")
LATE_ORDER_COLUMNS = (
    "order_id",
    "order_purchase_ts",
    "customer_id",
    "delivery_delay_days",
)
SELLER_WEEK_KEYS = ("seller_id", "week_start")
DAILY_COUNT_COLUMNS = ("orders", "customers", "delivered_orders")


def stream_daily_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES
) -> DataFrame:
    """Maintain order, customer and delivery counts, late rate and lead time per purchase date.

    Streaming does not support distinct counts, so customers are deduplicated per day and summed.
    """
    job = StreamJob(spark, source_dir, output_dir, "daily_orders", pace)
    orders = _read_orders(job)
    daily_customers = deduplicate_stream(orders.select("purchase_date", "customer_id"))
    order_metrics = orders.select(
        "purchase_date",
        F.lit(1).alias("orders"),
        F.isnotnull("delivered_customer_ts").cast("int").alias("delivered_orders"),
        is_late().cast("int").alias("late_orders"),
        "leadtime_days",
    )
    customer_increments = daily_customers.select(
        "purchase_date", F.lit(1).alias("customers")
    )
    increments = order_metrics.unionByName(
        customer_increments, allowMissingColumns=True
    )
    daily_totals = job.accumulate(
        increments, ["purchase_date"], _aggregate_daily_totals
    )
    return daily_totals.drop("late_orders", "leadtime_days")


def stream_seller_review_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES
) -> DataFrame:
    """Count weekly reviews per seller; alert if there are three or more and at least half are bad.

    Each distinct review response counts toward every seller on the order. Weeks start on Monday.
    New reviews in each micro-batch are pre-aggregated by order before the join to sellers.
    """
    job = StreamJob(spark, source_dir, output_dir, "seller_review_alerts", pace)
    week_start = F.trunc(F.col("review_answered_ts").cast("date"), "week").alias(
        "week_start"
    )

    @cache
    def get_order_sellers() -> DataFrame:
        order_sellers = (
            Core(spark, source_dir).items.select("order_id", "seller_id").distinct()
        )
        return order_sellers if pace.paused else stage(order_sellers, "order-sellers")

    def count_seller_reviews(batch_df: DataFrame) -> DataFrame:
        counts = batch_df.groupBy("order_id", week_start).agg(
            F.count("*").alias("reviews"),
            F.count_if(is_bad_review()).alias("bad_reviews"),
        )
        return join_lookup(
            get_order_sellers(), broadcast_if_small(counts), "order_id", "inner"
        )

    reviews = deduplicate_stream(_read_reviews(job).dropna())
    return job.accumulate(
        reviews, SELLER_WEEK_KEYS, _aggregate_seller_weeks, count_seller_reviews
    )


def stream_customer_rfm(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES
) -> DataFrame:
    """Maintain each customer's last purchase date, order count and total spend for RFM scoring.

    The state holds each order's customer and running price total, so items can arrive arbitrarily
    long before their order. A new order adds its running total; later items add only their price.
    """
    job = StreamJob(spark, source_dir, output_dir, "customer_rfm", pace)
    orders = _read_orders(job).select("order_id", "customer_id", "purchase_date")
    prices = typed_order_items(job.read("raw_order_items")).select("order_id", "price")
    events = orders.unionByName(prices, allowMissingColumns=True)
    running_totals = events.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.sum("price").alias("prices_so_far")
    )

    def compute_order_increments(batch_df: DataFrame) -> DataFrame:
        is_new_order = F.count("purchase_date") > 0
        increments = batch_df.groupBy("order_id").agg(
            F.max("customer_id").alias("customer_id"),
            F.max("purchase_date").alias("last_purchase"),
            F.count("purchase_date").alias("freq_orders"),
            F.when(is_new_order, F.max("prices_so_far"))
            .otherwise(F.sum("price"))
            .alias("monetary"),
        )
        return increments.filter(F.isnotnull("customer_id"))

    events_and_totals = events.unionByName(running_totals, allowMissingColumns=True)
    return job.accumulate(
        events_and_totals,
        ["customer_id"],
        _aggregate_customer_totals,
        compute_order_increments,
    )


def stream_late_order_reviews(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = IN_BATCHES
) -> DataFrame:
    """Open one support case for each bad review of a late order within 60 days of its purchase.

    Late orders and deduplicated bad reviews are buffered in the ``waiting`` table. A case is opened
    once both sides have arrived, using a batch join whose skewed partitions Spark can split.
    """
    job = StreamJob(spark, source_dir, output_dir, "late_order_reviews", pace)
    late_orders = _read_orders(job).filter(is_late()).select(*LATE_ORDER_COLUMNS)
    bad_reviews = deduplicate_stream(
        _read_reviews(job).dropna().filter(is_bad_review())
    )
    events = bad_reviews.unionByName(late_orders, allowMissingColumns=True)
    buffer_table = job.append_table(events.schema, "waiting")
    cases_table = job.append_table(events.drop("order_purchase_ts").schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_df = broadcast_if_small(batch_df)
        buffered_df = buffer_table.read()
        # Write the cases first so a replayed batch is never joined with its own buffered rows.
        cases_table.append(
            _build_support_cases(new_df, buffered_df.union(batch_df)).union(
                _build_support_cases(buffered_df, new_df)
            ),
            label,
        )
        buffer_table.append(batch_df, label)

    job.for_each_batch(events, write_batch)
    return cases_table.read()


def _build_support_cases(
    review_events: DataFrame, order_events: DataFrame
) -> DataFrame:
    bad_reviews = review_events.filter(F.isnotnull("review_id")).select(*REVIEW_COLUMNS)
    orders = order_events.filter(F.isnull("review_id")).select(*LATE_ORDER_COLUMNS)
    purchase_ts = F.col("order_purchase_ts")
    window_end = purchase_ts + F.make_dt_interval(days=F.lit(SUPPORT_WINDOW_DAYS))
    in_window = F.col("review_answered_ts").between(purchase_ts, window_end)
    return join_lookup(bad_reviews, orders, "order_id", "inner").filter(in_window)


def _aggregate_daily_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("purchase_date").agg(
        *(
            F.sum(name).alias(name)
            for name in (*DAILY_COUNT_COLUMNS, "late_orders", "leadtime_days")
        ),
        F.try_divide(F.sum("late_orders"), F.sum("orders")).alias("late_rate"),
        F.try_divide(F.sum("leadtime_days"), F.sum("delivered_orders")).alias(
            "avg_leadtime_days"
        ),
    )


def _aggregate_seller_weeks(counts: DataFrame) -> DataFrame:
    review_count = F.sum("reviews")
    bad_review_count = F.sum("bad_reviews")
    should_alert = (review_count >= MIN_REVIEWS_FOR_ALERT) & (
        2 * bad_review_count >= review_count
    )
    return counts.groupBy(*SELLER_WEEK_KEYS).agg(
        review_count.alias("reviews"),
        bad_review_count.alias("bad_reviews"),
        should_alert.alias("alert"),
    )


def _aggregate_customer_totals(additions: DataFrame) -> DataFrame:
    return additions.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("freq_orders").alias("freq_orders"),
        F.sum("monetary").alias("monetary"),
    )


def _read_orders(job: StreamJob) -> DataFrame:
    return with_order_date_metrics(typed_orders(job.read("raw_orders")))


def _read_reviews(job: StreamJob) -> DataFrame:
    return typed_reviews(job.read("raw_reviews")).select(*REVIEW_COLUMNS)
