"""NumPy helpers for the work inside a task: ragged arrays, hashing and table lookups."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values. Different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values *= MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each run of these lengths starts when they are laid end to end, then the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """For runs laid end to end, the number of the run that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before."""
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Cut ``values`` into lists of these lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class HashIndex:
    """Finds well-mixed 64-bit hashes among known ones, quickly when most of them are unknown."""

    SHIFT = np.uint64(45)

    def __init__(self, known: np.ndarray) -> None:
        self.keys = np.unique(known)
        self._possible = np.zeros(2 ** (64 - int(self.SHIFT)), bool)
        self._possible[self.keys >> self.SHIFT] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the known hashes in ``hashes``, and their places in ``keys``."""
        places = np.flatnonzero(self._possible[(hashes >> self.SHIFT).view(np.int64)])
        slots = np.minimum(
            np.searchsorted(self.keys, hashes[places]), len(self.keys) - 1
        )
        found = self.keys[slots] == hashes[places]
        return places[found], slots[found]
