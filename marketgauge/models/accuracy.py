"""Evaluate the predictive models on held-out orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.concurrency import run_concurrently
from marketgauge.functions.measures import denoised, fraction_where
from marketgauge.models.churn import customer_churn_model
from marketgauge.models.order_risks import bad_review_model, late_delivery_model
from marketgauge.operators.joins import union_all
from marketgauge.operators.ranking import mid_rank, with_ranks

MODELS = {
    model.__name__: model
    for model in (bad_review_model, late_delivery_model, customer_churn_model)
}


def model_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row of holdout ``evaluate_predictions`` metrics per model, to monitor drift."""

    def evaluate_model(name: str) -> DataFrame:
        return evaluate_predictions(MODELS[name](spark, source_dir)).select(
            F.lit(name).alias("model"), "*"
        )

    return union_all(run_concurrently(spark, evaluate_model, MODELS).values())


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute evaluation metrics from rows of (id, outcome, predicted probability).

    ``area_under_roc`` is the exact probability that a positive example scores higher than a
    negative one; it is null unless both classes are present. A large gap between
    ``mean_probability`` and ``positive_share`` indicates that the base rate has drifted since the
    training period.
    """
    outcome = F.col("outcome")
    probability = F.col("probability")
    examples = predictions.toDF("id", "outcome", "probability").drop("id")
    num_positive = F.count_if(outcome)
    num_negative = F.count_if(~outcome)
    mean_negatives_below = (
        F.avg(F.when(outcome, F.col("rank"))) - (num_positive + 1) / 2
    )
    return with_ranks(examples, {"rank": denoised(probability)}, mid_rank()).agg(
        F.count("*").alias("cases"),
        fraction_where(outcome).alias("positive_share"),
        F.avg(probability).alias("mean_probability"),
        F.avg((outcome.cast("double") - probability) ** 2).alias("mean_squared_error"),
        F.try_divide(mean_negatives_below, num_negative).alias("area_under_roc"),
    )
