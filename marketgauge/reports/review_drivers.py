"""Effects of delivery delay, distance and freight on review scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import (
    is_bad_review,
    is_late,
    fraction_where,
    weighted_mean,
)
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.least_squares import fit_linear, compute_moments
from marketgauge.operators.ranking import mid_rank, with_ranks
from marketgauge.plans.core import Core
from marketgauge.plans.parcels import parcels
from marketgauge.sources.literals import create_literal_df

# In days, kilometres and currency units, respectively.
BAND_WIDTHS = {"delay": 7, "distance": 250, "freight": 10}


def build_reviewed_orders(core: Core) -> DataFrame:
    """Return one row per reviewed order with items: score, delay, max distance, total freight."""
    order_cols = ["order_id", "review_score", "delivery_delay_days"]
    return (
        parcels(core, *order_cols, "distance_km", "freight")
        .filter(F.isnotnull("review_score"))
        .groupBy(*order_cols)
        .agg(
            F.round(F.max("distance_km"), 6).alias("distance"),
            F.sum("freight").alias("freight"),
        )
        .withColumnRenamed("delivery_delay_days", "delay")
    )


def review_by_driver_band(
    spark: SparkSession, source_dir: str, *, widths: Mapping[str, int] = BAND_WIDTHS
) -> DataFrame:
    """Aggregate review scores by delay, distance and freight band. ``band_end`` is inclusive."""

    def band_end(driver: str) -> Column:
        # Use integer arithmetic, since dividing a decimal by the width would round it.
        ceiling = F.ceil(driver).cast("bigint")
        return (ceiling + F.pmod(-ceiling, F.lit(widths[driver]))).alias(driver)

    bands = build_reviewed_orders(Core(spark, source_dir)).select(
        "review_score", *map(band_end, widths)
    )
    return (
        bands.unpivot("review_score", list(widths), "driver", "band_end")
        .groupBy("driver", "band_end")
        .agg(
            F.count("*").alias("orders"),
            F.avg("review_score").alias("avg_review"),
            fraction_where(is_bad_review()).alias("bad_review_rate"),
        )
    )


def review_driver_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of review score with delay, distance and freight.

    Both use distinct (value, score) pairs weighted by count, which are far fewer than the orders.
    """
    drivers = list(BAND_WIDTHS)
    pair_counts = (
        build_reviewed_orders(Core(spark, source_dir))
        .select(
            "review_score", *(F.col(driver).cast("decimal(38,9)") for driver in drivers)
        )
        .unpivot("review_score", drivers, "driver", "value")
        .filter(F.isnotnull("value"))
        .groupBy("driver", "value", "review_score")
        .agg(F.count("*").alias("orders"))
    )
    rank_inputs = {"value_rank": F.col("value"), "score_rank": F.col("review_score")}
    ranked = with_ranks(
        pair_counts, rank_inputs, mid_rank(), ["driver"], weight="orders"
    )
    means = ranked.groupBy("driver").agg(
        weighted_mean(F.col("value"), "orders").alias("mean_value"),
        weighted_mean(F.col("review_score"), "orders").alias("mean_score"),
        ((F.sum("orders") + 1) / 2).alias("mean_rank"),
    )
    both_have_variance = (F.max("value") > F.min("value")) & (
        F.max("review_score") > F.min("review_score")
    )

    def correlation(x: Column, y: Column) -> Column:
        xx, yy, xy = (
            F.sum(a * b * F.col("orders")) for a, b in ((x, x), (y, y), (x, y))
        )
        clamped = F.greatest(
            F.least(F.try_divide(xy, F.sqrt(xx * yy)), F.lit(1.0)), F.lit(-1.0)
        )
        return F.when(both_have_variance, clamped)

    pearson = correlation(
        F.col("value") - F.col("mean_value"),
        F.col("review_score") - F.col("mean_score"),
    )
    spearman = correlation(
        *(F.col(rank_col) - F.col("mean_rank") for rank_col in rank_inputs)
    )
    correlations = (
        join_lookup(ranked, means, "driver")
        .groupBy("driver")
        .agg(
            F.sum("orders").alias("orders"),
            pearson.alias("pearson"),
            spearman.alias("spearman"),
        )
    )
    all_drivers = create_literal_df(
        spark, [(driver,) for driver in drivers], "driver string"
    )
    return all_drivers.join(correlations, "driver", "left").fillna(0, "orders")


def review_driver_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress review score on delay in days, a late flag, distance per 100 km and freight.

    The coefficients are null if the fit has no unique solution, e.g. with collinear features.
    """
    orders = build_reviewed_orders(Core(spark, source_dir)).withColumns(
        {"late": is_late("delay"), "distance": F.col("distance") / 100}
    )
    feature_cols = ["delay", "late", "distance", "freight"]
    moments = compute_moments(orders, [*feature_cols, "review_score"])
    fit = fit_linear(moments, feature_cols, "review_score")
    coefficient_rows = [
        (
            term,
            value if fit.unique else None,
            moments.count,
            fit.r_squared if fit.unique else None,
        )
        for term, value in {"intercept": fit.intercept, **fit.slopes}.items()
    ]
    return create_literal_df(
        spark,
        coefficient_rows,
        "term string, coefficient double, orders bigint, r_squared double",
    )
