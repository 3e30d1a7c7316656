"""Apply a scorecard to a table of metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.ids import id_as_string, unpack_ids
from marketgauge.functions.measures import denoised
from marketgauge.functions.scorecard import Metric, Scorecard
from marketgauge.operators.ranking import percent_rank, with_ranks


def with_metric_ranks(
    df: DataFrame,
    metrics: Sequence[Metric],
    group_cols: Sequence[str] = (),
    rule: Column | None = None,
) -> DataFrame:
    """Add each metric's rank within its group. ``rule`` defaults to percent rank."""
    dtypes = dict(df.dtypes)
    values = {
        metric.rank: (denoised if dtypes[metric.column] == "double" else F.col)(
            metric.column
        )
        for metric in metrics
    }
    return with_ranks(df, values, percent_rank() if rule is None else rule, group_cols)


def with_scores(ranked: DataFrame, card: Scorecard) -> DataFrame:
    """Add or replace the subscores, overall score and tier derived from the ranks."""
    return (
        ranked.withColumns(
            {dimension.name: dimension.subscore() for dimension in card.dimensions}
        )
        .withColumn(card.score_column, card.overall())
        .withColumn(card.tier_column, card.tier(F.col(card.score_column)))
    )


def score(df: DataFrame, card: Scorecard, group_cols: Sequence[str] = ()) -> DataFrame:
    """Filter to rows with enough data to score and add per-group ranks, unrounded scores and tier."""
    eligible = df.filter(card.has_evidence())
    return with_scores(with_metric_ranks(eligible, card.metrics, group_cols), card)


def sort_scores_for_output(scores: DataFrame, card: Scorecard) -> DataFrame:
    """Sort by descending score, breaking ties by the key as a string, and unpack the IDs."""
    return unpack_ids(
        scores.orderBy(F.desc(card.score_column), id_as_string(scores, card.key_column))
    )
