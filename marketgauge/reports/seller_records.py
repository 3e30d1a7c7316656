"""Point-in-time seller reports: weekly order backlog and performance as of each purchase."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.dates import days_between
from marketgauge.functions.measures import is_bad_review, is_late
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.running_counts import compute_exclusive_prefix_sums
from marketgauge.operators.skew import detect_hot_groups
from marketgauge.plans.core import Core
from marketgauge.plans.parcels import parcels
from marketgauge.sources.scratch import stage

# Orders with one of these statuses but no delivery timestamp are excluded from the backlog.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")
MILESTONES = {
    "placed": "order_purchase_ts",
    "approved": "order_approved_ts",
    "handed_over": "delivered_carrier_ts",
    "delivered": "delivered_customer_ts",
    "due": "estimated_delivery_ts",
}
HISTORY_COUNT_COLUMNS = (
    "prior_orders",
    "delivered_orders",
    "late_orders",
    "reviewed_orders",
    "bad_reviews",
)
CUMULATIVE_COLUMNS = (*HISTORY_COUNT_COLUMNS, "stars")


def seller_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each seller's open orders by fulfillment stage, and those overdue, as of every Sunday.

    Scoring treats undelivered orders as not late, so only this report surfaces them. Weeks with no
    purchases anywhere in the marketplace are excluded.
    """
    core = Core(spark, source_dir)
    week_ends = core.orders.agg(
        F.collect_set(_week_end_date("order_purchase_ts"))
    ).first()[0]
    parcels_df = parcels(
        core, "seller_id", "order_status", "purchase_date", *MILESTONES.values()
    )
    delivered_or_open = F.isnotnull("delivered_customer_ts") | ~F.col(
        "order_status"
    ).isin(*CLOSED_STATUSES)
    # Pre-aggregate parcels with the same milestone weeks so each cohort is exploded only once.
    cohorts = (
        parcels_df.filter(delivered_or_open)
        .groupBy(
            "seller_id",
            *(
                _week_end_date(ts_col).alias(name)
                for name, ts_col in MILESTONES.items()
            ),
        )
        .agg(F.count("*").alias("parcels"), F.min("purchase_date").alias("earliest"))
    )
    last_open = F.least(
        F.date_sub("delivered", 7), F.lit(max(week_ends, default=None)).cast("date")
    )
    open_weeks = F.sequence("placed", last_open, F.expr("INTERVAL 7 DAYS"))

    def reached(milestone: str) -> Column:
        return F.coalesce(F.col(milestone) <= F.col("week_end"), F.lit(False))

    def count_parcels_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("parcels")).otherwise(0))

    return (
        cohorts.withColumn(
            "week_end", F.explode(F.when(F.col("placed") <= last_open, open_weeks))
        )
        .filter(F.col("week_end").isin(week_ends))
        .groupBy("seller_id", "week_end")
        .agg(
            F.sum("parcels").alias("open_orders"),
            count_parcels_if(reached("handed_over")).alias("with_carrier"),
            count_parcels_if(~reached("handed_over") & reached("approved")).alias(
                "with_seller"
            ),
            count_parcels_if(~reached("handed_over") & ~reached("approved")).alias(
                "unapproved"
            ),
            count_parcels_if(reached("due")).alias("overdue_orders"),
            F.min("earliest").alias("earliest"),
        )
        .withColumn("oldest_days", days_between("earliest", "week_end"))
        .drop("earliest")
    )


def seller_record_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each seller's delivery and review metrics as known just before each of their orders.

    This lets alerting and recommendation rules be backtested without look-ahead bias. To avoid a
    self-join, purchases, deliveries and reviews are treated as deltas and summed over time. Hot
    sellers are partitioned by day, so that no task holds their whole history.
    """
    core = Core(spark, source_dir)
    purchase_cols = ["seller_id", "order_id", "order_purchase_ts"]
    parcels_df = parcels(
        core, *purchase_cols, "delivered_customer_ts", "delivery_delay_days"
    )
    deltas = _build_history_deltas(
        stage(_with_review_intervals(parcels_df, core.reviews), "parcels")
    )
    is_hot = detect_hot_groups(deltas, "seller_id")
    dated_deltas = deltas.withColumn("cell", F.col("moment").cast("date"))
    running_totals = compute_exclusive_prefix_sums(
        dated_deltas,
        ["seller_id"],
        "moment",
        CUMULATIVE_COLUMNS,
        False if is_hot is None else is_hot,
    )
    # Prior totals are undefined for a purchase without a timestamp, so set them to null.
    masked_totals = {
        name: F.when(F.isnotnull("moment"), F.col(name)) for name in CUMULATIVE_COLUMNS
    }
    return (
        running_totals.filter(F.col("is_purchase"))
        .withColumns(masked_totals)
        .withColumnRenamed("moment", "order_purchase_ts")
        .select(
            *purchase_cols,
            *HISTORY_COUNT_COLUMNS,
            F.try_divide("stars", "reviewed_orders").alias("avg_review"),
        )
    )


def _week_end_date(ts_col: str) -> Column:
    """Return the Sunday that ends the timestamp's week."""
    return F.next_day(F.date_sub(F.col(ts_col).cast("date"), 1), "Sunday")


def _build_history_deltas(parcel_reviews: DataFrame) -> DataFrame:
    """Convert ``_with_review_intervals`` rows to per-event deltas, timestamped by ``moment``."""

    def build_delta(ts_col: str, condition: Column, **increments: Column) -> Column:
        is_purchase = F.lit(ts_col == "order_purchase_ts")
        # Some deliveries and reviews predate their purchase. Clamp them to the purchase timestamp.
        return F.struct(
            (condition & (is_purchase | F.isnotnull(ts_col))).alias("happens"),
            F.greatest(ts_col, "order_purchase_ts").alias("moment"),
            is_purchase.alias("is_purchase"),
            *(
                increments.get(name, F.lit(0)).cast("bigint").alias(name)
                for name in CUMULATIVE_COLUMNS
            ),
        )

    def review_increments(sign: int) -> dict[str, Column]:
        return {
            "reviewed_orders": F.lit(sign),
            "bad_reviews": sign * is_bad_review().cast("int"),
            "stars": sign * F.col("review_score"),
        }

    is_latest_row = F.isnull("end")
    superseded_at_purchase = F.coalesce(
        F.col("end") <= F.col("order_purchase_ts"), F.lit(False)
    )
    has_valid_review = F.isnotnull("review_score") & ~superseded_at_purchase
    deltas = F.array(
        build_delta(
            "order_purchase_ts",
            is_latest_row,
            prior_orders=F.isnotnull("order_purchase_ts"),
        ),
        build_delta(
            "delivered_customer_ts",
            is_latest_row,
            delivered_orders=F.lit(1),
            late_orders=is_late(),
        ),
        build_delta("start", has_valid_review, **review_increments(1)),
        build_delta("end", has_valid_review, **review_increments(-1)),
    )
    return (
        parcel_reviews.select("seller_id", "order_id", F.inline(deltas))
        .filter(F.col("happens"))
        .withColumn("order_id", F.when(F.col("is_purchase"), F.col("order_id")))
        .drop("happens")
    )


def _with_review_intervals(parcels_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join parcels to their review intervals. One row per parcel has a null ``end``."""
    is_hot = detect_hot_groups(reviews, "order_id")
    intervals = _build_review_intervals(reviews, is_hot)
    if is_hot is None:
        return join_lookup(parcels_df, intervals, "order_id")
    # Spark can split a hot order's reviews across tasks only in an inner join.
    intervals = stage(intervals, "answers")
    is_hot_superseded = is_hot & F.isnotnull("end")
    superseded = join_lookup(
        parcels_df, intervals.filter(is_hot_superseded), "order_id", "inner"
    )
    return join_lookup(
        parcels_df, intervals.filter(~is_hot_superseded), "order_id"
    ).union(superseded)


def _build_review_intervals(reviews: DataFrame, is_hot: Column | None) -> DataFrame:
    """Build each review's validity interval, from ``start`` to the order's next review, ``end``."""
    dated_reviews = reviews.withColumnRenamed("review_answered_ts", "start").dropna(
        subset="start"
    )
    if is_hot is None:
        return _with_interval_end_by_sorting(dated_reviews)
    return _with_interval_end_by_sorting(dated_reviews.filter(~is_hot)).union(
        _with_interval_end_by_day(dated_reviews.filter(is_hot))
    )


def _with_interval_end_by_sorting(reviews: DataFrame) -> DataFrame:
    """Add ``end`` with one shuffle by order. On timestamp ties, keep only the last review."""
    order_window = Window.partitionBy("order_id").orderBy(
        "start", "review_id", "review_score"
    )
    return (
        reviews.withColumn("end", F.lead("start").over(order_window))
        .filter(~F.col("end").eqNullSafe(F.col("start")))
        .select("order_id", "review_score", "start", "end")
    )


def _with_interval_end_by_day(reviews: DataFrame) -> DataFrame:
    """Find ``end`` within each day, then across days, to spread a hot order over several tasks."""
    reviews = (
        reviews.groupBy("order_id", "start")
        .agg(
            F.max(F.struct("review_id", "review_score"))["review_score"].alias(
                "review_score"
            )
        )
        .withColumn("day", F.col("start").cast("date"))
    )
    next_day_start = F.lead(F.min("start")).over(
        Window.partitionBy("order_id").orderBy("day")
    )
    daily_ends = reviews.groupBy("order_id", "day").agg(next_day_start.alias("end"))
    next_in_day = F.lead("start").over(
        Window.partitionBy("order_id", "day").orderBy("start")
    )
    return join_lookup(reviews, daily_ends, ["order_id", "day"]).select(
        "order_id", "review_score", "start", F.coalesce(next_in_day, "end").alias("end")
    )
