"""Scorecards: the weights and thresholds that turn percent ranks into a score and a tier.

A scorecard is plain data, so a team can tune it without changing the jobs.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.measures import denoised, total


@dataclass(frozen=True)
class Metric:
    """A metric column, its percent rank column and its maximum points within a dimension."""

    column: str
    rank: str
    points: float = 100
    lower_is_better: bool = False

    def points_earned(self) -> Column:
        """Return the points scaled by percent rank, inverting the rank if lower is better."""
        rank = F.col(self.rank)
        return self.points * (1 - rank if self.lower_is_better else rank)


@dataclass(frozen=True)
class Dimension:
    """A subscore from 0 to 100 and its weight in the overall score."""

    name: str
    weight: float
    metrics: Sequence[Metric]

    def __post_init__(self) -> None:
        _validate_weights(
            100, (metric.points for metric in self.metrics), f"{self.name} points"
        )

    def subscore(self) -> Column:
        """Return the sum of the points earned across the dimension's metrics."""
        return total(metric.points_earned() for metric in self.metrics)


@dataclass(frozen=True)
class Scorecard:
    """A scoring configuration of weighted dimensions and (name, minimum score) tiers.

    Rows with ``evidence_column`` below ``min_evidence`` are excluded from scoring and ranking.
    """

    key_column: str
    score_column: str
    tier_column: str
    evidence_column: str
    min_evidence: int
    dimensions: Sequence[Dimension]
    tiers: Sequence[tuple[str, float]]

    def __post_init__(self) -> None:
        _validate_weights(1, self.weights, f"{self.score_column} weights")
        thresholds = [threshold for _, threshold in self.tiers]
        if thresholds != sorted(set(thresholds), reverse=True) or thresholds[-1:] != [
            0
        ]:
            raise ValueError(
                f"{self.tier_column} limits must fall and end at 0, got {thresholds}"
            )
        if self.min_evidence < 1:
            raise ValueError(f"A score takes {self.evidence_column} of at least 1")

    @property
    def metrics(self) -> list[Metric]:
        """The metrics of all dimensions."""
        return [metric for dimension in self.dimensions for metric in dimension.metrics]

    @property
    def subscore_columns(self) -> list[str]:
        """The subscore column names, one per dimension."""
        return [dimension.name for dimension in self.dimensions]

    @property
    def result_columns(self) -> list[str]:
        """The subscore, overall score and tier column names."""
        return [*self.subscore_columns, self.score_column, self.tier_column]

    @property
    def weights(self) -> list[float]:
        """The weights of the dimensions."""
        return [dimension.weight for dimension in self.dimensions]

    def weight_of(self, name: str) -> float:
        """Return the weight of the named dimension."""
        return self.weights[self.subscore_columns.index(name)]

    def tuned(
        self,
        weights: Sequence[float] | None = None,
        tiers: Sequence[tuple[str, float]] | None = None,
        min_evidence: int | None = None,
    ) -> "Scorecard":
        """Return a copy with the given overrides. Weights must be in dimension order."""
        weights = self.weights if weights is None else weights
        if len(weights) != len(self.dimensions):
            raise ValueError(
                f"Expected weights for {self.subscore_columns}, got {weights}"
            )
        pairs = zip(self.dimensions, weights, strict=True)
        return replace(
            self,
            dimensions=[
                replace(dimension, weight=weight) for dimension, weight in pairs
            ],
            tiers=self.tiers if tiers is None else tiers,
            min_evidence=self.min_evidence if min_evidence is None else min_evidence,
        )

    def has_evidence(self) -> Column:
        """Return whether a row meets the ``min_evidence`` threshold for scoring."""
        return F.col(self.evidence_column) >= self.min_evidence

    def overall(self) -> Column:
        """Return the weighted sum of the subscore columns."""
        return total(
            F.col(dimension.name) * dimension.weight for dimension in self.dimensions
        )

    def tier(self, score: Column) -> Column:
        """Return the highest tier whose threshold the score meets."""
        score = denoised(score)
        tier_expr = F.lit(self.tiers[-1][0])
        for name, threshold in reversed(self.tiers[:-1]):
            tier_expr = F.when(score >= threshold, name).otherwise(tier_expr)
        return tier_expr


def _validate_weights(
    expected_sum: float, weights: Iterable[float], label: str
) -> None:
    weights = list(weights)
    if any(w < 0 for w in weights) or not math.isclose(
        sum(weights), expected_sum, rel_tol=1e-6
    ):
        raise ValueError(
            f"{label} must be non-negative and sum to {expected_sum}, got {weights}"
        )
