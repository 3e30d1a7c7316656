"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A text is a sequence of segments: single tokens outside any entity, and entities of bounded token
length. Candidate entities are scored by span-level features, and adjacent segments by their label
transition. Dynamic programming then selects all boundaries and labels jointly.
"""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from marketgauge.llm.arrays import HashIndex
from marketgauge.llm.optimize import minimize

OUTSIDE = 0
PENALTY = 0.1
# Features absent from all gold entities are kept only if at least this many candidates have them.
MIN_FEATURE_COUNT = 10


class Candidates(NamedTuple):
    """Token spans of candidate entities, with one row of hashed features per span."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class SemiCrf(NamedTuple):
    """Model parameters: ``weights[label - 1, feature]`` and ``transitions[prev_label, label]``."""

    features: HashIndex
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, candidates: Candidates) -> np.ndarray:
        """Score each candidate under each entity label."""
        flat_idx, feature_idx = self.features.find(candidates.features.ravel())
        n_candidates, n_templates = candidates.features.shape
        return _scatter_add(
            self.weights, flat_idx // n_templates, feature_idx, n_candidates
        )

    def decode(self, batches: Iterable[Candidates]) -> list[tuple[int, int, int]]:
        """Return the start, end and label of each entity in the highest-scoring segmentation."""
        scored_batches = (
            (batch.starts, batch.ends, self.scores(batch)) for batch in batches
        )
        return viterbi_decode(scored_batches, self.transitions)


def viterbi_decode(
    scored_batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    transitions: np.ndarray,
) -> list[tuple[int, int, int]]:
    """Run Viterbi decoding over batches of segment starts, ends and scores.

    Outside tokens and transitions between them score 0, and the text is treated as padded with
    outside tokens. Entities that score worse than outside tokens for every pair of neighbouring
    labels are pruned first, so only the few start and end positions that remain are visited.
    """
    max_incoming_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0)
    max_outgoing_gain = (transitions[1:] - transitions[:1]).max(axis=1)
    segments_by_start = defaultdict(list)
    for starts, ends, scores in scored_batches:
        for span, column in np.argwhere(
            scores + max_incoming_gain + max_outgoing_gain > 0
        ).tolist():
            segments_by_start[int(starts[span])].append(
                (int(ends[span]), column + 1, scores[span, column])
            )
            segments_by_start.setdefault(int(ends[span]), [])

    # A path is (score, entities), where entities is a linked list of nested pairs, latest first.
    outside_path = (0.0, ())
    paths_by_end = defaultdict(list)
    for position in sorted(segments_by_start):
        predecessors = [(OUTSIDE, outside_path), *paths_by_end.pop(position, [])]
        for end, label, score in segments_by_start[position]:
            prev_score, backpointer = _best_predecessor(
                label, predecessors, transitions
            )
            paths_by_end[end].append(
                (label, (prev_score + score, ((position, end, label), backpointer)))
            )
        outside_path = _best_predecessor(OUTSIDE, predecessors, transitions)

    entities, path = [], outside_path[1]
    while path:
        entity, path = path
        entities.append(entity)
    return entities[::-1]


def fit_semi_crf(
    candidates: Candidates, labels: np.ndarray, offsets: np.ndarray, n_labels: int
) -> SemiCrf:
    """Fit the model by maximising the likelihood of the gold segmentations of short texts.

    ``labels`` holds each candidate's gold label, or 0 for a non-entity. ``n_labels`` includes
    label 0. The texts are concatenated and start at ``offsets``; each ends in an outside token.
    """
    hashes, counts = np.unique(candidates.features, return_counts=True)
    gold_idx = np.flatnonzero(labels)
    features = HashIndex(
        np.append(hashes[counts >= MIN_FEATURE_COUNT], candidates.features[gold_idx])
    )
    flat_idx, feature_idx = features.find(candidates.features.ravel())
    span_idx = flat_idx // candidates.features.shape[1]

    text_idx = np.searchsorted(offsets, candidates.starts, "right") - 1
    cells = (
        candidates.starts - offsets[text_idx],
        candidates.ends - candidates.starts - 1,
        text_idx,
    )
    lattice = np.zeros(
        (np.diff(offsets).max(), cells[1].max() + 1, len(offsets) - 1, n_labels)
    )
    lattice[:, 0, :, OUTSIDE] = 1
    gold_counts = _count_true_transitions(candidates, labels, n_labels)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        transitions, weights = np.split(parameters, [n_labels**2])
        return weights.reshape(n_labels - 1, -1), transitions.reshape(n_labels, -1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(parameters)
        scores = _scatter_add(weights, span_idx, feature_idx, len(labels))
        lattice[(*cells, slice(1, None))] = np.exp(scores)
        log_partition, marginals, expected_counts = _forward_backward(
            lattice, np.exp(transitions), cells
        )
        gold_score = scores[gold_idx, labels[gold_idx] - 1].sum() + np.sum(
            gold_counts * transitions
        )
        marginals[gold_idx, labels[gold_idx]] -= 1
        transition_grad = expected_counts - gold_counts
        # Transitions to and from OUTSIDE stay at 0, since an entity's own features can model them.
        transition_grad[OUTSIDE] = transition_grad[:, OUTSIDE] = 0
        grad = np.append(
            transition_grad,
            _scatter_add(marginals.T[1:], feature_idx, span_idx, len(features)).T,
        )
        loss = log_partition - gold_score + PENALTY * np.sum(parameters**2) / 2
        return loss, grad + PENALTY * parameters

    n_parameters = n_labels**2 + (n_labels - 1) * len(features)
    # A line search step may overflow, in which case the optimizer reduces the step size.
    with np.errstate(over="ignore", invalid="ignore"):
        return SemiCrf(
            features, *unpack(minimize(objective, n_parameters, tolerance=2e-3))
        )


def _best_predecessor(
    label: int, predecessors: list, transitions: np.ndarray
) -> tuple[float, tuple]:
    paths = (
        (score + transitions[prev_label, label], path)
        for prev_label, (score, path) in predecessors
    )
    return max(paths, key=lambda path: path[0])


def _scatter_add(
    values: np.ndarray, targets: np.ndarray, sources: np.ndarray, size: int
) -> np.ndarray:
    """Sum each row's entries at ``sources`` by ``targets``, returning one column per input row."""
    return np.column_stack(
        [np.bincount(targets, row.take(sources), size) for row in values]
    )


def _count_true_transitions(
    candidates: Candidates, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Count the transitions between each pair of labels in the gold segmentations."""
    gold_idx = np.flatnonzero(labels)
    prev_labels, next_labels = np.zeros((2, candidates.ends.max() + 1), int)
    prev_labels[candidates.ends[gold_idx]] = next_labels[
        candidates.starts[gold_idx]
    ] = labels[gold_idx]
    counts = np.zeros((n_labels, n_labels))
    np.add.at(counts, (prev_labels, next_labels), 1)
    return counts


def _forward_backward(
    lattice: np.ndarray, exp_transitions: np.ndarray, cells: tuple[np.ndarray, ...]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward over all segmentations of ``lattice[start, length - 1, text, label]``.

    Returns the log partition function summed over texts, the marginal probability of each label
    at ``cells``, and the expected transition counts.
    """
    n_tokens, max_length, n_texts, n_labels = lattice.shape
    alpha, beta = np.zeros((2, n_tokens + max_length + 1, n_texts, n_labels))
    alpha[0, :, OUTSIDE] = beta[n_tokens] = 1
    for start in range(n_tokens):
        alpha[start + 1 : start + 1 + max_length] += (
            alpha[start] @ exp_transitions
        ) * lattice[start]
    segment_beta = np.empty((n_tokens, n_texts, n_labels))
    for start in reversed(range(n_tokens)):
        segment_beta[start] = np.sum(
            lattice[start] * beta[start + 1 : start + 1 + max_length], axis=0
        )
        beta[start] = segment_beta[start] @ exp_transitions.T

    normalizers = alpha[n_tokens].sum(axis=1)
    scaled_alpha = alpha[:n_tokens] / normalizers[:, None]
    start, length_idx, text_idx = cells
    marginals = (
        (scaled_alpha @ exp_transitions)[start, text_idx]
        * lattice[cells]
        * beta[start + length_idx + 1, text_idx]
    )
    return (
        np.log(normalizers).sum(),
        marginals,
        exp_transitions * np.einsum("sta,stb->ab", scaled_alpha, segment_beta),
    )
