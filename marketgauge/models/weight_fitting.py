"""Fit the seller dimension weights by how well each dimension predicts later order outcomes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import is_bad_review, is_late
from marketgauge.operators.joins import join_lookup
from marketgauge.operators.least_squares import (
    Moments,
    fit_non_negative,
    compute_moments,
)
from marketgauge.plans.core import Core
from marketgauge.plans.scorecards import SELLER_CARD
from marketgauge.plans.sellers import score_sellers_by_period, build_seller_orders
from marketgauge.plans.views import get_as_of_date
from marketgauge.sources.literals import create_literal_df
from marketgauge.sources.scratch import stage

DIMENSIONS = SELLER_CARD.subscore_columns

# Sellers are scored as of this many horizons before the latest purchase.
TRAINING, TEST = 2, 1


def seller_weight_fitting(
    spark: SparkSession, source_dir: str, *, horizon_days: int = 120
) -> DataFrame:
    """Return one row per seller dimension with its standard and fitted weights.

    Sellers are scored as of two horizons ago. The success of each order in the next horizon
    (neither late nor badly reviewed) is regressed on those subscores with non-negative weights.
    The fitted weights sum to 1 and can be passed to ``Scorecard.tuned``. If no dimension is
    predictive, they fall back to the standard weights.

    The last horizon is held out. The three ``test`` correlations compare order success in that
    horizon with the dimension alone, the standard score and the fitted score.
    """
    orders = stage(
        _scored_orders(Core(spark, source_dir), horizon_days), "scored-orders"
    )
    train_moments, test_moments = (
        compute_moments(
            orders.filter(F.col("period") == period), [*DIMENSIONS, "went_well"]
        )
        for period in (TRAINING, TEST)
    )
    weights = fit_weights(train_moments)
    score_corrs = [
        _correlation(test_moments, SELLER_CARD.weights),
        _correlation(test_moments, weights),
    ]
    dimension_corrs = [
        _correlation(test_moments, one_hot) for one_hot in np.eye(len(DIMENSIONS))
    ]
    rows = [
        (*dimension_values, *score_corrs, train_moments.count, test_moments.count)
        for dimension_values in zip(
            DIMENSIONS, SELLER_CARD.weights, weights, dimension_corrs
        )
    ]
    return create_literal_df(
        spark,
        rows,
        """dimension string, standard_weight double, fitted_weight double,
        test_dimension_correlation double, test_standard_correlation double,
        test_fitted_correlation double, training_orders bigint, test_orders bigint""",
    )


def fit_weights(moments: Moments) -> list[float]:
    """Fit non-negative weights that sum to 1 and maximise correlation with order success."""
    fit = fit_non_negative(moments, DIMENSIONS, "went_well")
    if fit is None:
        return SELLER_CARD.weights
    return [fit.slopes.get(name, 0.0) / sum(fit.slopes.values()) for name in DIMENSIONS]


def _scored_orders(core: Core, horizon_days: int) -> DataFrame:
    """Join the last two horizons' orders to seller subscores as of the start of each horizon."""
    horizons_ago = F.floor(
        F.datediff(get_as_of_date(core.orders), "purchase_date") / horizon_days
    )
    periods = F.filter(F.lit([TRAINING, TEST]), lambda period: period <= horizons_ago)
    scores = score_sellers_by_period(core, periods).select(
        "period", "seller_id", *DIMENSIONS
    )
    outcomes = (
        build_seller_orders(core)
        .filter(horizons_ago < TRAINING)
        .select(
            (horizons_ago + 1).cast("int").alias("period"),
            "seller_id",
            (~is_late() & ~is_bad_review()).alias("went_well"),
        )
    )
    return join_lookup(outcomes, scores, ["period", "seller_id"], "inner").drop(
        "seller_id"
    )


def _correlation(moments: Moments, weights: Sequence[float]) -> float | None:
    """Return the weighted score's correlation with the last column; None if either is constant."""
    coefs = np.append(weights, 0.0)
    covariance = moments.covariance
    var_product = (coefs @ covariance @ coefs) * covariance[-1, -1]
    return (
        float(coefs @ covariance[-1] / np.sqrt(var_product))
        if var_product > 0
        else None
    )
