from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketgauge.llm.additive_model import fit_additive_model
from marketgauge.llm.labels import sample_labelled_texts, majority_labels
from marketgauge.llm.quality import drop_low_quality, fit_quality_model, quality_score
from marketgauge.llm.text_signals import SIGNALS, compute_signals
from tests.llm.prose import generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_signals_per_text():
    signals = compute_signals(pa.array(["Go go now.\n## 42", None, " ", "go"]))
    assert dict(zip(SIGNALS, signals[0], strict=True)) == pytest.approx(
        {
            "words": 5,
            "mean_word_bytes": 12 / 5,
            "words_per_line": 5 / 2,
            "letter_share": 6 / 12,
            "capital_share": 1 / 12,
            "digit_share": 2 / 12,
            "symbol_share": 2 / 12,
            "punctuation_share": 0,
            "short_word_share": 4 / 5,
            "long_word_share": 0,
            "letterless_word_share": 2 / 5,
            "capitalised_word_share": 1 / 5,
            "sentence_end_share": 1 / 5,
            "stutter_share": 1 / 5,
            "repeated_word_share": 1 / 5,
            "top_word_share": 2 / 5,
            "repeated_trigram_share": 0,
        }
    )
    assert not signals[1:3].any()
    assert (signals[3] == compute_signals(pa.array(["go"]))[0]).all()


def test_learns_pairwise_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.95
    assert (
        held_out_accuracy(fit_additive_model(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_drops_low_quality_documents_and_scores_edge_case_rows(documents, frame, draw):
    rows = [
        (doc_id, generate_prose(draw, draw.randint(8, 200))) for doc_id in range(240)
    ]
    # Corrupt every third document to create synthetic low-quality examples.
    rows = [
        (doc_id, text if doc_id % 3 else text.replace(" ", " ### "))
        for doc_id, text in rows
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (None, 0),
        (151, None),
        (999, 0),
    ]
    docs_df = documents(
        [*rows, rows[200], (None, rows[1][1]), (301, generate_prose(draw, 100_000))]
    )
    model = fit_quality_model(docs_df, frame(labels, LABELS_SCHEMA), max_rows=100)

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    actual = Counter(row.doc_id for row in filtered_df.collect())
    expected = Counter(
        [*(doc_id for doc_id in range(240) if doc_id % 3), 200, None, 301]
    )
    assert actual >= expected and (actual - expected).total() <= 1
    blank_df = documents([(1, None), (2, "")])
    ((score,),) = set(blank_df.select(quality_score(blank_df.text, model)).collect())
    assert 0 <= score <= 1


def test_keeps_all_documents_without_training_labels(documents, frame):
    model = fit_quality_model(documents([]), frame([], LABELS_SCHEMA))
    assert drop_low_quality(documents([(1, "###"), (2, None)]), model).count() == 2
    assert drop_low_quality(documents([]), model).isEmpty()


def test_sample_is_bounded_deterministic_and_excludes_ambiguous_rows(documents, frame):
    docs_df = documents(
        [*((doc_id, "text") for doc_id in range(50)), (0, "other text"), (9, "text")]
    )
    labels_df = frame(
        [*((doc_id, 1) for doc_id in range(50)), (1, 0), (2, 0), (2, 0)], LABELS_SCHEMA
    )
    majority_df = majority_labels(labels_df, "quality")
    full_sample = dict(
        sample_labelled_texts(docs_df, majority_df, 100)
        .select("doc_id", "label")
        .collect()
    )
    assert full_sample == {doc_id: int(doc_id != 2) for doc_id in range(2, 50)}
    repartitioned_dfs = (
        docs_df.filter("doc_id > 0").repartition(num_partitions)
        for num_partitions in (1, 5)
    )
    first_sample, second_sample = (
        set(sample_labelled_texts(df, majority_df, 9).collect())
        for df in repartitioned_dfs
    )
    assert first_sample == second_sample and len(first_sample) == 9
