"""Single-pass least squares: Spark aggregates the moments and the driver solves a small system."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.measures import total

# A linear combination of standardised features below this variance is constant up to rounding error.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    columns: Sequence[str]
    count: int
    means: np.ndarray
    covariance: np.ndarray

    def of(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of the given columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            columns,
            self.count,
            self.means[indices],
            self.covariance[indices][:, indices],
        )


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. If it is not ``unique``, other coefficients give the same predictions."""

    intercept: float
    slopes: dict[str, float]
    r_squared: float | None
    unique: bool

    def prediction(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return total([F.lit(self.intercept), *terms])


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, skipping rows with a missing value in any of them."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    complete_df = df.select(*(F.col(name).cast("double") for name in columns)).dropna()
    count, means, has_variance, covariances = complete_df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.max(name) > F.min(name) for name in columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances):
        if has_variance[i] and has_variance[j]:
            matrix[i, j] = matrix[j, i] = covariance
    return Moments(
        list(columns), count, np.array([mean or 0.0 for mean in means]), matrix
    )


def fit_linear(moments: Moments, features: Sequence[str], target: str) -> LinearFit:
    """Fit ordinary least squares with an intercept and no regularisation."""
    moments = moments.of([*features, target])
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    stddev = np.sqrt(np.diag(cov_xx))
    stddev[stddev == 0] = 1
    correlation = cov_xx / np.outer(stddev, stddev)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, cov_xy / stddev, COLLINEARITY_TOLERANCE
    )
    slopes = solution / stddev
    var_y = moments.covariance[-1, -1]
    return LinearFit(
        intercept=float(moments.means[-1] - slopes @ moments.means[:-1]),
        slopes=dict(zip(features, slopes.tolist())),
        r_squared=float(np.clip(slopes @ cov_xy / var_y, 0, 1)) if var_y else None,
        unique=bool(rank == len(features)),
    )


def fit_non_negative(
    moments: Moments, features: Sequence[str], target: str
) -> LinearFit | None:
    """Fit non-negative least squares.

    Returns None if no feature correlates positively with the target. Every feature subset is
    tried, so this is only suitable for a small number of features.
    """
    subsets = (
        subset
        for size in range(len(features))
        for subset in combinations(features, size + 1)
    )
    fits = (fit_linear(moments, subset, target) for subset in subsets)
    positive_fits = [fit for fit in fits if min(fit.slopes.values()) > 0]
    return max(positive_fits, key=lambda fit: fit.r_squared, default=None)
