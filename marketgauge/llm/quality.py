"""Score the quality of training text with an additive model over surface-level signals.

The model is a set of small lookup tables, one per signal plus a few for pairs of signals, so it is
directly interpretable. Scoring runs in a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from marketgauge.llm.additive_model import AdditiveModel, fit_additive_model
from marketgauge.llm.arrays import list_array
from marketgauge.llm.labels import sample_labelled_texts, majority_labels
from marketgauge.llm.text_signals import SIGNALS, compute_signals
from marketgauge.llm.words import chunks, make_text_udf

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7
# In the absence of labels, a text is assumed to be high quality.
PRIOR = 0.9


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on a deterministic sample of at most ``max_rows`` texts.

    Null labels, tied votes and ids that map to different texts are excluded. Unless both classes
    are present, all texts get the same score, which is 0.9 if there are no labels.
    """

    def extract_signals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            signals = list_array(
                compute_signals(chunk["text"]).ravel(), [len(SIGNALS)] * chunk.num_rows
            )
            yield chunk.drop_columns("text").append_column("signals", signals)

    sample = sample_labelled_texts(docs, majority_labels(labels, "quality"), max_rows)
    schema = f"{sample.drop('text').schema.toDDL()}, signals array<double>"
    table = sample.mapInArrow(extract_signals, schema).toArrow().sort_by("doc_id")
    features = (
        table["signals"].combine_chunks().flatten().to_numpy().reshape(-1, len(SIGNALS))
    )
    return fit_additive_model(
        features, table["label"].to_numpy().astype(np.float64), prior=PRIOR
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that the whole text is high quality. Null is scored as empty text."""
    return make_text_udf(
        lambda texts: model.probabilities(compute_signals(texts)), "double"
    )(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns and duplicates."""
    return docs.filter(quality_score(docs["text"], model) >= min_score)
