"""Logistic regression and target encoding shared by the predictive models."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.ids import id_as_string, unpack_ids
from marketgauge.functions.measures import total
from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.sources.scratch import stage

FOLDS = 5

# Target encoding smoothing: the number of pseudo-observations at the overall positive rate.
PRIOR_CASES = 40

# L2 regularization strength, as a number of pseudo-observations in which no feature has an effect.
PENALTY_CASES = 10


def fit_predict(
    dataset: DataFrame,
    passthrough_columns: list[str],
    features: Mapping[str, Column],
    output_column: str,
) -> DataFrame:
    """Fit a logistic regression on rows with a 0/1 ``label`` and score the unlabeled rows.

    Returns the ``passthrough_columns`` of the unlabeled rows and their positive-class probability
    as ``output_column``. Missing features are filled with 0. Unless the training data contains
    both classes, every row gets the ``base_rate``.
    """
    feature_columns = (
        expr.cast("double").alias(feature) for feature, expr in features.items()
    )
    dataset = stage(
        dataset.select(*passthrough_columns, "label", *feature_columns).fillna(
            0.0, list(features)
        ),
        "cases",
    )
    num_labeled, num_positive = count_outcomes(dataset)
    probability = F.lit(base_rate(num_labeled, num_positive))
    if 0 < num_positive < num_labeled:
        feature_vector = array_to_vector(F.array(*features)).alias("features")
        training = dataset.filter(F.isnotnull("label")).select(feature_vector, "label")
        model = LogisticRegression(regParam=PENALTY_CASES / num_labeled, tol=1e-9).fit(
            training
        )
        coefficients = zip(features, model.coefficients.toArray().tolist())
        log_odds = (
            total(F.col(feature) * coef for feature, coef in coefficients)
            + model.intercept
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return unpack_ids(
        dataset.filter(F.isnull("label")).select(
            *passthrough_columns, probability.alias(output_column)
        )
    )


def log_transform(column: str) -> Column:
    """Apply ``log1p`` to reduce right skew. Null and negative values are treated as 0."""
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))


def count_outcomes(df: DataFrame) -> tuple[int, int]:
    """Return the number of labeled rows and the number whose ``label`` is 1."""
    return tuple(df.agg(F.count("label"), F.count_if(F.col("label") == 1)).first())


def base_rate(num_labeled: int, num_positive: int) -> float:
    """Return the Laplace-smoothed positive rate: never 0 or 1, and 0.5 if there are no labels."""
    return (num_positive + 1) / (num_labeled + 2)


def with_target_encoding(
    df: DataFrame, id_column: str, keys: Mapping[str, Column]
) -> DataFrame:
    """Add a column per named key with the log ratio of its positive rate to the overall rate.

    ``df`` should already be staged. Labeled rows are encoded out-of-fold, so that a row's own
    label does not leak into its features.

    A key's encodings for all folds are stored in one row, so the lookup table can be broadcast for
    many more keys before ``df`` has to be shuffled.
    """
    overall_rate = base_rate(*count_outcomes(df))
    fold = F.when(
        F.isnotnull("label"),
        F.pmod(F.xxhash64(id_as_string(df, id_column)), F.lit(FOLDS)),
    )
    encoded = df = df.withColumn("fold", fold)

    def encode_out_of_fold(excluded_fold: int) -> Column:
        is_other_fold = F.col("fold") != excluded_fold
        num_positive = F.count_if(is_other_fold & (F.col("label") == 1))
        rate = (num_positive + PRIOR_CASES * overall_rate) / (
            F.count_if(is_other_fold) + PRIOR_CASES
        )
        return F.log(rate / overall_rate)

    # The last encoding includes every fold and is used for unlabeled rows.
    fold_encodings = F.array(*map(encode_out_of_fold, range(FOLDS + 1)))
    fold_index = F.coalesce("fold", F.lit(FOLDS)).cast("int")
    for name, key in keys.items():
        encodings = stage(
            df.groupBy(key.alias("key")).agg(fold_encodings.alias(name)),
            "track-records",
        )
        encoded = join_lookup(
            encoded.withColumn("key", key), broadcast_if_small(encodings), "key"
        )
        encoded = encoded.withColumn(name, F.get(name, fold_index))
    return encoded.drop("key", "fold")
