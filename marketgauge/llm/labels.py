"""Fold assignment and bounded sampling of manually labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.rows import bounded_sample


def fold_id(num_folds: int) -> Column:
    """Return the fold index: the CRC-32 of ``doc_id`` cast to a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the majority ``label`` (0 or 1) per ``doc_id``, ignoring nulls and dropping ties."""
    positive_rate = F.avg(F.col(label_col).cast("int"))
    doc_rates = (
        labels.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(positive_rate.alias("share"))
    )
    without_ties = doc_rates.filter(F.col("share") != 0.5)
    return without_ties.select(
        "doc_id", (F.col("share") > 0.5).cast("int").alias("label")
    )


def sample_labelled_texts(
    docs: DataFrame, candidates: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_rows`` labelled ``candidates``.

    Duplicate rows count once. Ids that map to multiple distinct texts are dropped as ambiguous.
    """
    sample = bounded_sample(
        candidates.join(docs.select("doc_id"), "doc_id", "semi"), max_rows
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    has_single_text = F.min(F.xxhash64("text")) == F.max(F.xxhash64("text"))
    return (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.first("text").alias("text"), has_single_text.alias("is_clear"))
        .filter("is_clear")
        .drop("is_clear")
    )
