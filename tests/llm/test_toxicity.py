"""The abusive texts in this file are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from marketgauge.llm.label_model import fit_label_model
from marketgauge.llm.optimize import fit_logistic, sigmoid
from marketgauge.llm.toxicity import fit_toxicity_model, toxicity_score
from marketgauge.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    Vocabulary,
    Voters,
    hash_lexicon,
)
from marketgauge.llm.words import PUNCTUATION_TRANSLATION, Words
from tests.llm.prose import generate_prose

LABELS_SCHEMA = "doc_id long, toxic int"
LISTED = ["idiot", "scum", "pathetic"]
SLANG = ["blorf", "snargle", "quux"]


def generate_text_with_abuse(rng, abusive_words):
    words = generate_prose(rng, rng.randint(20, 150)).split()
    for word in rng.choices(abusive_words, k=3) if abusive_words else []:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_voters_match_their_lexicons_and_patterns():
    voters = Voters(
        {name: hash_lexicon(words) for name, words in LEXICONS.items()}, PATTERNS
    )
    texts = pa.array(
        ["You IDIOT, what scum!", "an idiotproof tool", None, "Just shut up."]
    )
    votes = voters.votes(texts, Words(texts, PUNCTUATION_TRANSLATION))
    assert [np.array(voters.names)[fired].tolist() for fired in votes] == [
        [
            "insults",
            "dehumanising",
            "name_calling",
            "repeated_abuse",
            "dense_abuse",
            "tirade",
        ],
        ["civil"],
        ["civil"],
        ["dismissal"],
    ]


def test_vocabulary_maps_each_word_to_first_matching_term():
    words = Words(
        pa.array(["Snargled snarglers snarl", None, "snarglers"]),
        PUNCTUATION_TRANSLATION,
    )
    full_word = hash_lexicon("snarglers")
    stem = words.stem_hashes(5)[1][:1]
    assert np.array(Vocabulary(full_word, stem, full_word).find(words)).tolist() == [
        [0, 0, 2],
        [1, 0, 0],
    ]
    assert np.array(Vocabulary(stem, full_word).find(words)).tolist() == [
        [0, 0, 2],
        [0, 0, 0],
    ]


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng, num_rows = np.random.default_rng(0), 60_000
    y_true = rng.random(num_rows) < 0.3
    tpr = [0.8, 0.7, 0.6, 0.5, 0.6]
    fpr = [0.05, 0.1, 0.02, 0.1, 0.3]
    votes = rng.random((num_rows, 5)) < np.where(y_true[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 4:] ^ (rng.random((num_rows, 2)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.ones(7, int), np.full(len(counts), np.nan)
    )
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.03
    )
    dependencies = [
        {voter, parent} for voter, parent in enumerate(model.parents.tolist())
    ]
    assert {4, 5} in dependencies and {4, 6} in dependencies
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    baseline_accuracy = max(
        np.mean((votes.sum(axis=1) > threshold) == y_true) for threshold in range(7)
    )
    assert np.mean((model.posteriors(votes) > 0.5) == y_true) > baseline_accuracy + 0.05


def test_logistic_regression_recovers_weights_from_soft_targets():
    matrix = np.random.default_rng(0).normal(size=(500, 3))
    weights = np.array([2, -1, 0.5])
    rows, columns = np.nonzero(matrix)
    targets = sigmoid(matrix @ weights)
    fitted = fit_logistic(
        rows, columns, matrix[rows, columns], targets, np.full(3, 1e-6)
    )
    assert fitted == pytest.approx(weights, abs=0.01)


def test_classifier_trains_on_weak_labels_only(documents, draw):
    rows = [
        (key, generate_text_with_abuse(draw, LISTED if key % 5 == 0 else []))
        for key in range(300)
    ]
    long_benign_text = f"{generate_prose(draw, 100_000)} take out the trash"
    docs = documents(
        [
            *rows,
            rows[0],
            (None, rows[5][1]),
            (301, None),
            (302, ""),
            (303, long_benign_text),
        ]
    )
    actual = docs.select(
        "doc_id", toxicity_score(docs.text, fit_toxicity_model(docs))
    ).collect()
    assert len(actual) == 305
    assert all((score > 0.5) == ((doc_id or 0) % 5 == 0) for doc_id, score in actual)


def test_learns_out_of_lexicon_slang_from_manual_labels(documents, frame, draw):
    rows = [
        (key, generate_text_with_abuse(draw, SLANG if key % 4 == 0 else []))
        for key in range(400)
    ]
    labels = [(key, int(key % 4 == 0)) for key in range(150)] + [
        (None, 1),
        (151, None),
        (0, 1),
    ]
    model = fit_toxicity_model(
        documents(rows), frame(labels, LABELS_SCHEMA), max_rows=200
    )
    unseen = [
        generate_text_with_abuse(draw, abusive_words)
        for abusive_words in [SLANG, []] * 50
    ]
    assert (model.probabilities(pa.array(unseen)) > 0.5).tolist() == [True, False] * 50


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["equal", "nearly_equal"])
def test_long_toxic_duplicates_do_not_evict_slang_from_vocabulary(
    documents, frame, draw, ending
):
    rows = [
        (key, generate_text_with_abuse(draw, SLANG if key % 4 == 0 else []))
        for key in range(160)
    ]
    labels = [(key, int(key % 4 == 0)) for key, _ in rows]
    filler = [
        ["".join(draw.choices("cfhjwxy", k=10)) for _ in range(600)] for _ in range(4)
    ]
    for key in range(160, 1360):
        rows.append((key, " ".join(filler[key % 4] + LISTED * 5) + ending.format(key)))
        labels.append((key, 1))

    model = fit_toxicity_model(documents(rows), frame(labels, LABELS_SCHEMA))
    matched_rows, _ = model.vocabulary.find(
        Words(pa.array(SLANG), PUNCTUATION_TRANSLATION)
    )
    assert matched_rows.tolist() == [0, 1, 2]
    unseen = [
        generate_text_with_abuse(draw, abusive_words)
        for abusive_words in [SLANG, []] * 50
    ]
    assert (model.probabilities(pa.array(unseen)) > 0.5).tolist() == [True, False] * 50
    if not ending:
        benign_words = Words(pa.array(map(" ".join, filler)), PUNCTUATION_TRANSLATION)
        assert model.vocabulary.find(benign_words)[0].size == 0


def test_vocabulary_includes_all_candidate_terms(documents, frame):
    slang = [f"{i:04x}" for i in range(6000)]
    toxic_texts = [
        " ".join(slang[i - offset] for offset in range(3)) for i in range(len(slang))
    ]
    labels = [(key, 1) for key in range(len(toxic_texts))]
    model = fit_toxicity_model(
        documents(list(enumerate(toxic_texts))), frame(labels, LABELS_SCHEMA)
    )
    assert np.isin(hash_lexicon(" ".join(slang)), model.vocabulary.terms).sum() == len(
        slang
    )


def test_stem_present_in_both_classes_is_scored_by_relative_frequency(
    documents, frame, draw
):
    def generate_text(is_toxic, length):
        words = generate_prose(draw, length).split()
        for position in draw.sample(
            range(len(words)), len(words) // (30 if is_toxic else 400)
        ):
            words[position] = f"snarg{words[position].lower()}"
        return " ".join(words)

    labels = [(key, int(key % 4 == 0)) for key in range(300)]
    rows = [
        (key, generate_text(is_toxic, draw.choice([80, 200, 1000])))
        for key, is_toxic in labels
    ]
    model = fit_toxicity_model(documents(rows), frame(labels[:200], LABELS_SCHEMA))
    unseen = [
        generate_text(is_toxic, length)
        for length in (80, 2000, 100_000)
        for is_toxic in (True, False)
    ]
    assert (model.probabilities(pa.array(unseen)) > 0.5).tolist() == [True, False] * 3


def test_text_length_alone_does_not_increase_toxicity(documents, frame, draw):
    labels = [(key, int(key % 4 == 0)) for key in range(80)]
    rows = [
        (key, f"word{key} " * (2000 if is_toxic else 50)) for key, is_toxic in labels
    ]
    model = fit_toxicity_model(documents(rows), frame(labels, LABELS_SCHEMA))
    short_score, long_score = model.probabilities(
        pa.array([generate_prose(draw, 50), generate_prose(draw, 100_000)])
    )
    assert long_score <= short_score < 0.5


def test_model_trained_on_empty_corpus_does_not_flag_benign_text(documents, frame):
    model = fit_toxicity_model(documents([]), frame([], LABELS_SCHEMA))
    assert (model.probabilities(pa.array(["Good morning", None])) < 0.5).all()
    assert documents([]).select(toxicity_score("text", model)).isEmpty()
