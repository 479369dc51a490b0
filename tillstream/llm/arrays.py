"""NumPy helpers for runs, ragged arrays and hashing."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with good bit mixing, taken from the SplitMix64 generator.
HASH_BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flattened array, including the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def hash_to_buckets(values: np.ndarray, buckets: int) -> np.ndarray:
    """Hash 64-bit values to buckets, evenly distributing patterned values such as ids too."""
    return (
        (values.astype(np.uint64) * np.uint64(HASH_BASES[1])) >> np.uint64(32)
    ) % np.uint64(buckets)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened word hashes and per-text offsets."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), lengths_to_offsets(
        [*map(len, hashes)]
    )


def rolling_hashes(
    tokens: np.ndarray, width: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Return the Rabin-Karp hash, modulo 2**64, of every window of `width` tokens.

    Each hash comes from the difference of two prefix sums, so the cost is independent of `width`.
    """
    num_windows = len(tokens) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.cumprod(np.full(len(tokens), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(num_windows, pow(base, -1, 2**64), np.uint64))
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers


def windows_within_bounds(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and parent list index of each window that doesn't cross a list boundary."""
    parent_indices = offsets_to_parent_indices(offsets)
    starts = np.flatnonzero(
        np.arange(len(parent_indices)) + width <= offsets[1:][parent_indices]
    )
    return starts, parent_indices[starts]
