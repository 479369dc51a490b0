"""Build a suffix array over token streams and use it to find long repeated n-grams."""

import numpy as np

from tillstream.llm.arrays import run_starts, windows_within_bounds


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Each pass sorts only the suffixes that are still tied, by the rank of the suffix that follows
    their common prefix.
    """
    num_tokens = len(tokens)
    suffix_array = np.arange(num_tokens)
    unsorted_indices = np.arange(num_tokens)
    # A rank is the 1-based index of the first suffix in a tied group. The end of the stream has rank 0.
    ranks = np.zeros(num_tokens + 1, np.int64)
    sort_keys, prefix_length = tokens, 1
    while len(unsorted_indices):
        sort_order = np.argsort(sort_keys)
        suffix_array[unsorted_indices] = suffixes = suffix_array[unsorted_indices][
            sort_order
        ]
        group_starts = run_starts(sort_keys[sort_order])
        group_sizes = np.diff(group_starts, append=len(unsorted_indices))
        ranks[suffixes] = np.repeat(unsorted_indices[group_starts] + 1, group_sizes)
        unsorted_indices = unsorted_indices[np.repeat(group_sizes > 1, group_sizes)]
        tied_suffixes = suffix_array[unsorted_indices]
        sort_keys = (
            ranks[tied_suffixes] * (num_tokens + 1)
            + ranks[np.minimum(tied_suffixes + prefix_length, num_tokens)]
        )
        prefix_length *= 2
    return suffix_array


def count_streams_per_ngram(
    tokens: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position for each distinct n-gram and the number of streams containing it.

    The streams are concatenated in `tokens` and delimited by `offsets`. Suffixes that begin with
    the same n-gram are adjacent in the suffix array, and longer repeats appear as overlapping n-grams.
    """
    starts, stream_indices = windows_within_bounds(offsets, ngram_size)
    stream_by_position = np.full(len(tokens), -1)
    stream_by_position[starts] = stream_indices
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[stream_by_position[suffixes] >= 0]

    match_indices = np.arange(1, len(suffixes))
    for i in range(ngram_size):
        match_indices = match_indices[
            tokens[suffixes[match_indices] + i]
            == tokens[suffixes[match_indices - 1] + i]
        ]
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[match_indices] = False
    ngram_stream_keys = np.sort(
        (np.cumsum(is_group_start) - 1) * len(offsets) + stream_by_position[suffixes]
    )
    return suffixes[is_group_start], np.bincount(
        ngram_stream_keys[run_starts(ngram_stream_keys)] // len(offsets)
    )
