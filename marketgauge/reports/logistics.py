"""Shipping lane performance, delivery promises and distance savings from nearer sellers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.measures import is_late, weighted_mean
from marketgauge.operators.medians import with_lower_median
from marketgauge.operators.nearest import with_nearest_km
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.plans.parcels import parcels
from marketgauge.sources.scratch import stage


def delivery_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unit-weighted distance, freight, reviews, lead time and late rate per state pair."""
    core = Core(spark, source_dir)
    lane_keys = ["seller_state", "customer_state"]
    outcome_cols = ["leadtime_days", "review_score"]
    measure_cols = ["units", "freight", "charged_units", "distance_km"]
    located_units = F.when(F.isnotnull("distance_km"), F.col("units"))
    partial_aggs = (
        parcels(core, *lane_keys, *outcome_cols, *measure_cols, "delivery_delay_days")
        .groupBy(*lane_keys, *outcome_cols, is_late().alias("late"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("units", "freight", "charged_units")
            ),
            F.sum(F.col("distance_km") * F.col("units")).alias("unit_km"),
            F.sum(located_units).alias("located_units"),
        )
    )
    # Pre-aggregation bounds a lane's rows by its distinct lead times and scores, so no key is hot.
    with_median = with_lower_median(
        partial_aggs, lane_keys, "leadtime_days", "median", weight="units", hot=None
    )
    return with_median.groupBy(*lane_keys).agg(
        F.sum("units").alias("units"),
        F.try_divide(F.sum("unit_km"), F.sum("located_units")).alias("avg_distance_km"),
        F.try_divide(F.sum("freight").cast("double"), F.sum("charged_units")).alias(
            "avg_freight"
        ),
        weighted_mean(F.col("review_score"), "units").alias("avg_review"),
        F.max("median").alias("median_leadtime_days"),
        weighted_mean(F.col("late"), "units").alias("late_rate"),
    )


def delivery_promises(
    spark: SparkSession, source_dir: str, *, on_time: float = 0.95
) -> DataFrame:
    """Return each lane's mean promised days and the minimum needed to meet the ``on_time`` rate.

    Sellers are penalised for missing the promised date, so an unrealistic promise on a lane lowers
    their scores through no fault of their own. Negative lead times are excluded.
    """
    lane_keys = ["seller_state", "customer_state"]
    lead_time = F.col("leadtime_days")
    delay = F.col("delivery_delay_days")
    counts = (
        parcels(
            Core(spark, source_dir), *lane_keys, "leadtime_days", "delivery_delay_days"
        )
        .filter((lead_time >= 0) & delay.isNotNull())
        .groupBy(*lane_keys, lead_time)
        .agg(
            F.count("*").alias("parcels"),
            F.sum(lead_time - delay).alias("promised_days"),
            F.count_if(~is_late()).alias("kept"),
        )
    )
    lane_window = Window.partitionBy(*lane_keys)
    parcel_count = F.sum("parcels")
    lead_time_cdf = counts.withColumn(
        "arrived",
        parcel_count.over(lane_window.orderBy(lead_time))
        / parcel_count.over(lane_window),
    )
    return lead_time_cdf.groupBy(*lane_keys).agg(
        parcel_count.alias("parcels"),
        (F.sum("promised_days") / parcel_count).alias("avg_promised_days"),
        (F.sum("kept") / parcel_count).alias("on_time_share"),
        F.min(F.when(F.col("arrived") >= on_time, lead_time)).alias("days_to_promise"),
    )


def nearer_seller_savings(
    spark: SparkSession, source_dir: str, *, min_saving_km: float = 100
) -> DataFrame:
    """Compare each product's mean shipping distance with the mean distance from its nearest seller.

    ``units_with_nearer`` counts the units that could have saved more than ``min_saving_km``.
    """
    coord_cols = ["customer_lat", "customer_lng", "seller_lat", "seller_lng"]
    route_cols = ["product_id", "seller_id", "distance_km", *coord_cols]
    located_sales = build_sales(Core(spark, source_dir), *route_cols).dropna(
        subset=coord_cols
    )
    routes = stage(
        located_sales.groupBy(*route_cols).agg(F.count("*").alias("units")), "trips"
    )
    routes_with_nearest = with_nearest_km(
        routes.withColumnsRenamed({"customer_lat": "lat", "customer_lng": "lng"}).drop(
            *coord_cols
        ),
        routes.withColumnsRenamed({"seller_lat": "lat", "seller_lng": "lng"}),
        "product_id",
    )
    has_nearer_seller = F.col("distance_km") - F.col("nearest_km") > min_saving_km
    return routes_with_nearest.groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.count_distinct("seller_id").alias("sellers"),
        weighted_mean(F.col("distance_km"), "units").alias("avg_distance_km"),
        weighted_mean(F.col("nearest_km"), "units").alias("avg_nearest_km"),
        F.sum(F.when(has_nearer_seller, F.col("units")).otherwise(0)).alias(
            "units_with_nearer"
        ),
    )
