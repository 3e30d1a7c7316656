"""Score toxicity with a linear classifier trained by weak supervision.

1. Mine additional lexicons from manual labels, if available, to cover slang and languages missing
   from the fixed lists.
2. Apply all lexicons and patterns to every document as labelling functions (voters), and count
   the vote patterns in Spark.
3. Fit a generative label model to those counts to estimate voter accuracies and correlations.
4. Train a logistic regression on words and stems using the posterior labels of a document sample.
   This also picks up terms that only co-occur with the voters' matches. Every word adds a little
   evidence that the text is non-toxic, so the score depends on the density of abusive terms.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.llm.arrays import list_array, lengths_to_run_ids, run_starts
from marketgauge.llm.label_model import LabelModel, fit_label_model
from marketgauge.llm.labels import sample_labelled_texts, majority_labels
from marketgauge.llm.optimize import fit_logistic, sigmoid
from marketgauge.llm.rows import columns_to_ddl
from marketgauge.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    Vocabulary,
    Voters,
    hash_lexicon,
    terms,
)
from marketgauge.llm.words import PUNCTUATION_TRANSLATION, Words, chunks, make_text_udf
from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.sources.scratch import Workspace

MAX_TRAINING_ROWS = 20_000
# A candidate term must appear in at least this many toxic texts, and they must account for at
# least this fraction of its weighted frequency.
MIN_SUPPORT, MIN_PRECISION = 3, 0.6
# MAX_USE caps a term's weighted frequency within one text. CIVIL_USE is a non-toxic pseudocount
# that smooths precision so that rare terms do not qualify on too little evidence.
MAX_USE, CIVIL_USE = 2.0, 2.0
# Each toxic text contributes terms from only this many of its highest-precision words. Otherwise
# every word in a toxic text with many near-duplicates would be treated as abusive.
NOMINATIONS = 3
# Mined terms are split round-robin across voters, whose agreement indicates their reliability.
MINED_LEXICONS = 4
# Per-term weights are regularized more strongly than the weights shared by a whole lexicon.
TERM_PENALTY, SHARED_PENALTY = 0.5, 0.02
# Scales the length feature to roughly the same magnitude as the other features.
LENGTH_UNIT = 100


class ToxicityModel(NamedTuple):
    """A linear toxicity classifier, with the voter names and label model used to train it."""

    vocabulary: Vocabulary
    weights: np.ndarray
    word_weight: float
    intercept: float
    voters: list[str]
    label_model: LabelModel

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = Words(texts, PUNCTUATION_TRANSLATION)
        text_ids, term_ids = self.vocabulary.find(words)
        term_scores = np.bincount(text_ids, self.weights[term_ids], len(texts))
        raw_scores = term_scores + self.word_weight * words.counts
        return sigmoid(self.intercept + raw_scores * _occurrence_weight(words.counts))


class TermCounts(NamedTuple):
    """Sparse document-term counts sorted by text and term, with each text's length and label."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    *,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a toxicity model on ``docs_df`` and optional manual labels in ``labels_df.toxic``.

    Votes are counted over all documents. Lexicon mining and classifier training use deterministic
    samples of at most ``max_rows`` documents. Null and tied labels are ignored. Documents without
    an id contribute votes but are not sampled. Without training data, the model relies on the
    lexicons alone.
    """
    if labels_df is None:
        labels_df = docs_df.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    with Workspace(docs_df.sparkSession) as workspace:
        manual_labels_df = workspace.stage(
            majority_labels(labels_df, "toxic"), "labels"
        )
        seed_lexicons = {
            name: hash_lexicon(entries) for name, entries in lexicons.items()
        }
        mined_terms = _mine_toxic_terms(
            sample_labelled_texts(docs_df, manual_labels_df, max_rows)
        )
        mined_lexicons = {
            f"mined_{i}": mined_terms[i::MINED_LEXICONS] for i in range(MINED_LEXICONS)
        }
        voters = Voters(seed_lexicons | mined_lexicons, dict(patterns))

        votes_df = workspace.stage(
            join_lookup(_compute_votes(docs_df, voters), manual_labels_df, "doc_id"),
            "votes",
        )
        label_model, posteriors_df = _posterior_labels(votes_df, voters)
        soft_labels_df = join_lookup(
            votes_df, posteriors_df, ["votes", "label"]
        ).select("doc_id", "posterior")
        sample_df = sample_labelled_texts(
            docs_df, soft_labels_df.withColumnRenamed("posterior", "label"), max_rows
        )
        sample_df = workspace.stage(sample_df, "texts")
        seed_terms = hash_lexicon(" ".join(lexicons.values()))
        vocabulary = Vocabulary(seed_terms, mined_terms, _mine_toxic_terms(sample_df))
        coefficients = _fit_classifier(sample_df, vocabulary, seed_terms, mined_terms)
    return ToxicityModel(vocabulary, *coefficients, voters.names, label_model)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the whole text is toxic. Null texts are treated as empty."""
    return make_text_udf(model.probabilities, "double")(text)


def _occurrence_weight(word_counts: np.ndarray) -> np.ndarray:
    """Return the length normalization factor, which downweights occurrences in longer texts."""
    return 10 / np.sqrt(word_counts + 25.0)


def _compute_votes(docs_df: DataFrame, voters: Voters) -> DataFrame:
    """Return each document's ``doc_id`` and bit-packed ``votes``."""

    def apply_voters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            votes = voters.votes(
                chunk["text"], Words(chunk["text"], PUNCTUATION_TRANSLATION)
            )
            packed = [row.tobytes() for row in np.packbits(votes, axis=1)]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "votes": packed})

    return docs_df.select("doc_id", "text").mapInArrow(
        apply_voters, f"{columns_to_ddl(docs_df, 'doc_id')}, votes binary"
    )


def _posterior_labels(
    votes_df: DataFrame, voters: Voters
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and the ``posterior`` per ``votes`` and manual ``label``."""
    # Safe to collect: the number of voters bounds the number of patterns at any corpus size.
    pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    packed = np.frombuffer(b"".join(pattern_counts["votes"].to_pylist()), np.uint8)
    num_voters = len(voters.names)
    votes = np.unpackbits(
        packed.reshape(-1, -(-num_voters // 8)), axis=1, count=num_voters
    ).astype(bool)
    manual_labels = pattern_counts["label"].cast(pa.float64()).to_numpy()
    model = fit_label_model(
        votes, pattern_counts["count"].to_numpy(), voters.polarities, manual_labels
    )
    posteriors = np.where(
        np.isnan(manual_labels), model.posteriors(votes), manual_labels
    )
    table = pattern_counts.select(["votes", "label"]).append_column(
        "posterior", pa.array(posteriors)
    )
    return model, votes_df.sparkSession.createDataFrame(table)


def _mine_toxic_terms(sample_df: DataFrame) -> np.ndarray:
    """Return the terms that predict toxicity in the sample, ordered by descending precision.

    ``label`` ranges from 0 to 1. Identical texts are deduplicated and their labels averaged. At
    most ``NOMINATIONS`` terms per toxic text are collected to the driver.
    """
    deduplicated_df = sample_df.groupBy(F.xxhash64("text").alias("text_hash")).agg(
        F.first("text").alias("text"), F.round(F.avg("label"), 9).alias("label")
    )
    with Workspace(sample_df.sparkSession) as workspace:
        texts_df = workspace.stage(deduplicated_df, "texts")
        candidates_df = broadcast_if_small(
            workspace.stage(_find_candidate_terms(texts_df), "terms")
        )
        matched_df = join_lookup(
            _word_terms(texts_df.filter(F.col("label") > 0.5)),
            candidates_df,
            "term",
            "inner",
        )
        rank = F.struct((-F.col("precision")).alias("order"), "term")
        words_df = matched_df.groupBy("text_hash", "word", "repeats").agg(
            F.min(rank).alias("rank")
        )
        running_total = F.sum("repeats").over(
            Window.partitionBy("text_hash").orderBy("rank", "word")
        )
        ranked_df = words_df.withColumn("before", running_total - F.col("repeats"))
        top_terms_df = (
            ranked_df.filter(F.col("before") < NOMINATIONS).select("rank.*").distinct()
        )
        sorted_terms = top_terms_df.toArrow().sort_by(
            [("order", "ascending"), ("term", "ascending")]
        )
    return sorted_terms["term"].to_numpy().view(np.uint64)


def _find_candidate_terms(sample_df: DataFrame) -> DataFrame:
    """Return each ``term`` that meets the support and ``precision`` thresholds."""

    def compute_term_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size=2**21):
            words = Words(chunk["text"], PUNCTUATION_TRANSLATION)
            labels = chunk["label"].to_numpy()
            length_norms = _occurrence_weight(words.counts)
            word_text_ids = lengths_to_run_ids(words.counts)
            for word_indices, hashes in terms(words):
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                text_ids = word_text_ids[word_indices[order]]
                starts = np.flatnonzero(run_starts(hashes) | run_starts(text_ids))
                run_text_ids = text_ids[starts]
                counts = np.diff(starts, append=len(hashes))
                unique_terms, term_ids = np.unique(hashes[starts], return_inverse=True)
                label = labels[run_text_ids]
                weighted_freq = np.minimum(counts * length_norms[run_text_ids], MAX_USE)
                stats = {
                    "texts": label,
                    "toxic": label * weighted_freq,
                    "all": weighted_freq,
                }
                sums = {
                    name: np.bincount(term_ids, stats[name]).astype(float)
                    for name in stats
                }
                yield pa.record_batch({"term": unique_terms.view(np.int64), **sums})

    schema = "term long, texts double, toxic double, all double"
    precision = F.round(F.sum("toxic") / (F.sum("all") + CIVIL_USE), 6)
    return (
        sample_df.select("text", "label")
        .mapInArrow(compute_term_stats, schema)
        .groupBy("term")
        .agg(F.round(F.sum("texts")).alias("support"), precision.alias("precision"))
        .filter(
            (F.col("support") >= MIN_SUPPORT) & (F.col("precision") >= MIN_PRECISION)
        )
        .select("term", "precision")
    )


def _word_terms(sample_df: DataFrame) -> DataFrame:
    """Explode each text into one row per ``term`` of each distinct ``word``.

    ``text_hash`` identifies the text, and ``repeats`` is the word's count within it.
    """

    def explode_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk["text"], PUNCTUATION_TRANSLATION)
            text_ids = lengths_to_run_ids(words.counts)
            order = np.argsort(words.hashes, kind="stable")
            starts = np.flatnonzero(
                run_starts(words.hashes[order]) | run_starts(text_ids[order])
            )
            counts = np.zeros(len(order), np.int64)
            counts[order[starts]] = np.diff(starts, append=len(order))
            for word_indices, hashes in terms(words):
                is_first = counts[word_indices] > 0
                first_indices = word_indices[is_first]
                yield pa.record_batch(
                    {
                        "text_hash": chunk["text_hash"].take(text_ids[first_indices]),
                        "word": words.hashes[first_indices].view(np.int64),
                        "repeats": counts[first_indices],
                        "term": hashes[is_first].view(np.int64),
                    }
                )

    schema = "text_hash long, word long, repeats long, term long"
    return sample_df.select("text_hash", "text").mapInArrow(explode_terms, schema)


def _term_counts(sample_df: DataFrame, vocabulary: Vocabulary) -> TermCounts:
    """Collect the sparse term counts of a bounded sample to the driver."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk["text"], PUNCTUATION_TRANSLATION)
            text_ids, term_ids = vocabulary.find(words)
            pair_keys, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
            text_ids, term_ids = np.divmod(pair_keys, 2**32)
            sizes = np.bincount(text_ids, minlength=chunk.num_rows)
            list_cols = {
                "terms": list_array(term_ids, sizes),
                "counts": list_array(counts, sizes),
            }
            passthrough_cols = {name: chunk[name] for name in ("doc_id", "label")}
            yield pa.record_batch(
                {**passthrough_cols, "length": words.counts, **list_cols}
            )

    feature_schema = "length long, terms array<long>, counts array<long>"
    features_df = sample_df.mapInArrow(
        vectorize, f"{columns_to_ddl(sample_df, 'doc_id', 'label')}, {feature_schema}"
    )
    table = features_df.toArrow().sort_by("doc_id")
    term_ids, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    return TermCounts(
        texts=lengths_to_run_ids(term_ids.value_lengths().to_numpy()),
        terms=term_ids.flatten().to_numpy(),
        counts=counts.flatten().to_numpy(),
        lengths=table["length"].to_numpy(),
        labels=table["label"].to_numpy(),
    )


def _fit_classifier(
    sample_df: DataFrame,
    vocabulary: Vocabulary,
    seed_terms: np.ndarray,
    mined_terms: np.ndarray,
) -> tuple[np.ndarray, float, float]:
    """Fit the logistic regression and return the term weights, per-word weight and intercept.

    A term's weight is its own coefficient plus one shared by all ``seed_terms`` or all
    ``mined_terms``. Each seed term is added as a synthetic one-word toxic example, so it gets a
    weight even if absent from the sample. These are balanced with empty non-toxic examples.
    """
    observed = _term_counts(sample_df, vocabulary)
    membership = vocabulary.membership(seed_terms, mined_terms)
    seed_ids = np.flatnonzero(membership[:, 0])
    synthetic = np.repeat([1, 0], [len(seed_ids), len(seed_ids) + 1])
    lengths = np.append(observed.lengths, synthetic)
    targets = np.append(observed.labels, synthetic)
    rows = np.append(observed.texts, len(observed.labels) + np.arange(len(seed_ids)))
    term_ids = np.append(observed.terms, seed_ids)
    length_norms = _occurrence_weight(lengths)
    values = np.append(observed.counts, np.ones(len(seed_ids))) * length_norms[rows]

    vocab_size = len(vocabulary)
    all_rows = np.arange(len(targets))
    entry_ids, lexicon_ids = np.nonzero(membership[term_ids])
    features = [
        (rows, term_ids, values),
        (rows[entry_ids], vocab_size + lexicon_ids, values[entry_ids]),
        (all_rows, np.full_like(all_rows, vocab_size + 2), np.ones(len(all_rows))),
        (
            all_rows,
            np.full_like(all_rows, vocab_size + 3),
            lengths * length_norms / LENGTH_UNIT,
        ),
    ]

    def fit(feature_blocks: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        penalties = np.repeat([TERM_PENALTY, SHARED_PENALTY], [vocab_size, 4])
        return fit_logistic(
            *map(np.concatenate, zip(*feature_blocks, strict=True)), targets, penalties
        )

    coefficients = fit(features)
    if coefficients[-1] > 0:
        # Refit without the length feature, since length alone must never make a text toxic.
        coefficients = fit(features[:-1])
    term_weights, lexicon_weights, (intercept, length_weight) = np.split(
        coefficients, [vocab_size, vocab_size + 2]
    )
    return (
        term_weights + membership @ lexicon_weights,
        float(length_weight / LENGTH_UNIT),
        float(intercept),
    )
