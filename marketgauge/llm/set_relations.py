"""Task-local step of the Jaccard similarity join: probe a block of sets using a skipping index.

Implements Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", VLDB 2017. Each set
is a sorted array of tokens, rarest first.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np

from marketgauge.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)

Sizes = int | np.ndarray


def min_overlap(size: Sizes, other_size: Sizes, threshold: Fraction) -> Sizes:
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return -(-(size + other_size) * numerator // (numerator + denominator))


def prefix_length(size: Sizes, threshold: Fraction) -> Sizes:
    """Return the prefix length guaranteed to include the first token shared with any match."""
    numerator, denominator = threshold.as_integer_ratio()
    return size * (denominator - numerator) // denominator + 1


class SkippingIndex:
    """Inverted index of non-empty sets, with postings blocked by set size and sorted by position.

    The position filter rejects a set if too few tokens remain after its first shared token. Once an
    entry in a block fails the filter, all later entries fail too and can be skipped.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        set_ids = lengths_to_run_ids(self._sizes)
        positions = concat_ranges(0, self._sizes)
        order = np.lexsort((self._sizes[set_ids] << 32 | positions, tokens))
        self._tokens = tokens[order]
        self._owners = set_ids[order]

        is_block_start = run_starts(self._tokens) | run_starts(
            self._sizes[self._owners]
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_tokens = self._tokens[self._block_starts]
        self._block_sizes = self._sizes[self._owners[self._block_starts]]
        self._block_and_position = (np.cumsum(is_block_start) - 1) << 32 | positions[
            order
        ]

    def matches(self, probes: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield, for each probe, the ids of the indexed sets that meet the similarity threshold.

        If a probe is close to the previous one, overlaps are updated incrementally by reading only
        the posting lists of the added and removed tokens.
        """
        previous = overlaps = None
        for probe in probes:
            if diff := _small_token_diff(previous, probe):
                added, removed = diff
                overlaps = self._overlaps(previous) if overlaps is None else overlaps
                overlaps += self._overlaps(added) - self._overlaps(removed)
                required = min_overlap(len(probe), self._sizes, self._threshold)
                yield np.flatnonzero(overlaps >= required)
            else:
                overlaps = None
                yield self._verified(probe, self.candidates(probe))
            previous = probe

    def candidates(self, probe: np.ndarray) -> np.ndarray:
        """Return the ids of the indexed sets that pass the prefix, size and position filters."""
        prefix = probe[: prefix_length(len(probe), self._threshold)]
        first_blocks, block_counts = _equal_ranges(self._block_tokens, prefix)
        blocks = concat_ranges(first_blocks, block_counts)
        required = min_overlap(len(probe), self._block_sizes[blocks], self._threshold)
        can_match = len(probe) - lengths_to_run_ids(block_counts) >= required
        blocks = blocks[can_match]
        required = required[can_match]
        max_position = self._block_sizes[blocks] - required
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._block_and_position, (blocks << 32) + max_position, "right"
        )
        return np.unique(self._owners[concat_ranges(starts, ends - starts)])

    def _verified(self, probe: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if not candidates.size:
            return candidates
        sizes = self._sizes[candidates]
        shared = _isin_sorted(
            probe, np.concatenate([self._sets[set_id] for set_id in candidates])
        )
        overlaps = np.add.reduceat(
            shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[overlaps >= min_overlap(len(probe), sizes, self._threshold)]

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        postings = concat_ranges(*_equal_ranges(self._tokens, tokens))
        return np.bincount(self._owners[postings], minlength=len(self._sizes))


def link_sets(
    sets: Sequence[np.ndarray],
    doc_counts: np.ndarray,
    num_indexed: int,
    first_probe: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components of similar sets without materializing the matching pairs.

    Indexes the first ``num_indexed`` sets and probes them with every set from ``first_probe`` on.
    Returns, for each set, the lowest set id in its component and the number of documents it is
    directly linked to. ``doc_counts`` is the number of documents that each set represents.
    """
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    matches = SkippingIndex(sets[:num_indexed], threshold).matches(sets[first_probe:])
    for probe_id, matched_ids in enumerate(matches, first_probe):
        matched_ids = matched_ids[matched_ids != probe_id]
        if not matched_ids.size:
            continue
        link_counts[probe_id] += doc_counts[matched_ids].sum()
        if probe_id >= num_indexed:
            link_counts[matched_ids] += doc_counts[probe_id]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matched_ids]] = merge_mask[roots[probe_id]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    return roots, link_counts


def _small_token_diff(
    previous: np.ndarray | None, probe: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the added and removed tokens if they total under half the probe's size, else None."""
    if previous is None:
        return None
    added = probe[~_isin_sorted(previous, probe)]
    diff_size = 2 * len(added) + len(previous) - len(probe)
    return (
        (added, previous[~_isin_sorted(probe, previous)])
        if 2 * diff_size < len(probe)
        else None
    )


def _isin_sorted(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return sorted_tokens.take(sorted_tokens.searchsorted(tokens), mode="clip") == tokens


def _equal_ranges(
    sorted_tokens: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = sorted_tokens.searchsorted(tokens)
    return starts, sorted_tokens.searchsorted(tokens, "right") - starts
