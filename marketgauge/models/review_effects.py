"""Decompose review scores into seller and product effects.

Each unit's score is modelled as the overall mean plus a seller effect plus a product effect, both
shrunk towards 0. Product effects have a closed form given the seller effects, so only the seller
effects are iterated. Plain alternating updates converge slowly when a seller dominates their
products' sales, because the two effects are confounded. Each update is therefore scaled to
compensate for the share that the product effects will absorb, and uses momentum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.operators.joins import join_lookup
from marketgauge.plans.core import Core
from marketgauge.plans.marts import build_sales
from marketgauge.sources.scratch import Workspace, stage

# Shrinkage prior: each effect is estimated as if it had this many extra units at the mean score.
PRIOR_UNITS = 10

# The seller equations are diagonally dominant, so any step size <= 1 and momentum < 1 converge.
STEP_SIZE = 0.95
MOMENTUM = 0.25


def seller_product_review_effects(
    spark: SparkSession, source_dir: str, *, tolerance: float = 0.008
) -> DataFrame:
    """Estimate each seller's and product's effect on review scores, in stars relative to the mean.

    The joint fit avoids penalising a seller for poor products, or a product for poor sellers.
    Iteration stops when every effect is within ``tolerance`` of its conditional estimate given the
    other side's effects.
    """
    offers = (
        build_sales(Core(spark, source_dir), "seller_id", "product_id", "review_score")
        .filter(F.isnotnull("review_score"))
        .groupBy("seller_id", "product_id")
        .agg(F.count("*").alias("units"), F.sum("review_score").alias("stars"))
    )
    offers = stage(offers, "reviewed-offers")
    mean_score = F.lit(offers.agg(F.sum("stars") / F.sum("units")).first()[0]).cast(
        "double"
    )
    offers = offers.withColumn("surplus", F.col("stars") - F.col("units") * mean_score)
    sellers = _solve_seller_effects(offers, tolerance)

    def format_effects(kind: str, effects: DataFrame) -> DataFrame:
        entity_id = F.col(f"{kind}_id").alias("entity_id")
        overall_mean = mean_score.alias("overall_mean")
        return effects.select(
            F.lit(kind).alias("kind"), entity_id, "units", overall_mean, "effect"
        )

    products = _conditional_effects(offers, sellers, "seller_id", "product_id")
    return format_effects("seller", sellers).unionByName(
        format_effects("product", products)
    )


def _conditional_effects(
    offers: DataFrame, effects: DataFrame, given_key: str, target_key: str
) -> DataFrame:
    """Estimate the effect per ``target_key``, holding the effects per ``given_key`` constant."""
    residual_sum = F.sum(F.col("surplus") - F.col("units") * F.col("effect"))
    by_entity = join_lookup(
        offers, effects.select(given_key, "effect"), given_key
    ).groupBy(target_key)
    return by_entity.agg(
        F.sum("units").alias("units"),
        (residual_sum / _smoothed_unit_count()).alias("effect"),
    )


def _smoothed_unit_count() -> Column:
    return F.sum("units") + PRIOR_UNITS


def _solve_seller_effects(offers: DataFrame, tolerance: float) -> DataFrame:
    products = offers.groupBy("product_id").agg(
        _smoothed_unit_count().alias("product_evidence")
    )
    absorbed_units = F.sum(F.col("units") / F.col("product_evidence") * F.col("units"))
    sellers = (
        join_lookup(offers, products, "product_id")
        .groupBy("seller_id")
        .agg(
            F.sum("units").alias("units"),
            (_smoothed_unit_count() / (_smoothed_unit_count() - absorbed_units)).alias(
                "gain"
            ),
        )
        .withColumns({"effect": F.lit(0.0), "move": F.lit(0.0)})
    )
    with Workspace(offers.sparkSession) as workspace:
        while True:
            products = _conditional_effects(offers, sellers, "seller_id", "product_id")
            implied_effects = _conditional_effects(
                offers, products, "product_id", "seller_id"
            )
            targets = implied_effects.select(
                "seller_id", F.col("effect").alias("target")
            )
            sellers = workspace.stage(
                sellers.join(targets, "seller_id"), "seller-effects"
            )
            residual = F.col("target") - F.col("effect")
            if sellers.filter(F.abs(residual) > tolerance).isEmpty():
                workspace.keep("seller-effects")
                return sellers
            step = MOMENTUM * F.col("move") + STEP_SIZE * F.col("gain") * residual
            updated = sellers.withColumns(
                {"effect": F.col("effect") + step, "move": step}
            )
            sellers = updated.drop("target")
