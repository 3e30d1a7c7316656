"""A generative model that combines noisy labelling functions (LFs) into label probabilities.

Each LF votes or abstains with a probability conditioned on the latent label and on whether its
parent LF voted. These dependencies form a tree of the strongest correlations not explained by the
label (Chow and Liu, 1968), which avoids double-counting correlated LFs. The probabilities and tree
are fitted to the vote pattern counts by expectation-maximisation (EM). Manual labels are not
required (Ratner et al., "Snorkel", VLDB 2018), but are used when available.
"""

from typing import NamedTuple

import numpy as np

from marketgauge.llm.optimize import sigmoid

# Pseudocount added to every count, so that no probability is 0 or 1.
SMOOTHING = 0.25
# EM stops when an iteration improves the mean log-likelihood by less than this.
TOLERANCE = 1e-8


class LabelModel(NamedTuple):
    """A fitted model with vote probabilities ``chances[label, lf, parent_voted]``.

    The root LF has parent -1.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and row of votes."""
        parent_voted = votes[:, self.parents] & (self.parents >= 0)
        vote_probs = self.chances[
            :, np.arange(votes.shape[1]), parent_voted.astype(int)
        ]
        log_likelihood = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(axis=2)
        return log_likelihood + np.log([[1 - self.prior], [self.prior]])

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_neg, log_pos = self.log_joint(votes)
        return sigmoid(log_pos - log_neg)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, polarities: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to rows of boolean ``votes``, weighted by ``counts``.

    ``polarities`` holds the label each LF votes for, and ``labels`` holds each row's manual label
    or NaN. In the result, ``accuracies`` is each LF's accuracy when it does not abstain, and
    ``correlations`` holds the pairwise LF correlations conditioned on the label.
    """
    is_unlabelled = np.isnan(labels)
    posteriors = np.where(
        is_unlabelled, sigmoid(votes @ (6.0 * polarities - 3) - 1), labels
    )
    prev_log_likelihood = -np.inf
    while True:
        model = _estimate_parameters(
            votes, counts * np.array([1 - posteriors, posteriors]), polarities
        )
        log_neg, log_pos = model.log_joint(votes)
        log_labelled = np.where(labels == 1, log_pos, log_neg)
        log_likelihood = counts @ np.where(
            is_unlabelled, np.logaddexp(log_neg, log_pos), log_labelled
        )
        if log_likelihood - prev_log_likelihood <= TOLERANCE * counts.sum():
            return model
        posteriors = np.where(is_unlabelled, sigmoid(log_pos - log_neg), labels)
        prev_log_likelihood = log_likelihood


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Run the M-step, where ``weights[label]`` holds each row's expected count for that label."""
    lf_indices = np.arange(votes.shape[1])
    states = np.stack([~votes, votes], axis=2).astype(float)
    # Co-occurrence counts of label y, LF i in state a and LF j in state b.
    joint_counts = (
        np.einsum("yr,ria,rjb->yijab", weights, states, states, optimize=True)
        + SMOOTHING
    )
    joint_probs = joint_counts / joint_counts.sum(axis=(3, 4), keepdims=True)
    marginal_products = joint_probs.sum(axis=3, keepdims=True) * joint_probs.sum(
        axis=4, keepdims=True
    )
    parents = _maximum_spanning_tree(
        (joint_counts * np.log(joint_probs / marginal_products)).sum(axis=(0, 3, 4))
    )

    edge_counts = joint_counts[:, lf_indices, parents]
    vote_rates = joint_probs[:, :, 0, 1].sum(axis=2)
    vote_probs = edge_counts[:, :, 1] / edge_counts.sum(axis=2)
    vote_probs[:, 0] = vote_rates[:, :1]

    priors = (weights.sum(axis=1) + SMOOTHING) / (weights.sum() + 2 * SMOOTHING)
    vote_counts = weights @ votes + SMOOTHING
    covariances = np.tensordot(priors, (joint_probs - marginal_products)[..., 1, 1], 1)
    std_devs = np.sqrt(priors @ (vote_rates * (1 - vote_rates)))
    return LabelModel(
        prior=priors[1],
        parents=parents,
        chances=vote_probs,
        accuracies=vote_counts[polarities, lf_indices] / vote_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        crossing_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(
            crossing_weights.argmax(), crossing_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
