"""Detect test set contamination in a corpus using approximate word-level matching.

An item that may differ by k edits is split into k + 1 segments, at least one of which must match
exactly. An Aho-Corasick automaton finds the segments, and the edit distance is computed only for
the words around each hit.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm.characters import TextNormalizer
from tillstream.llm.frames import stage, sanitize_text
from tillstream.llm.tasks import (
    iter_bounded_slices,
    cache_per_worker,
    limit_arrow_batch_size,
)

BLOCK_BYTES = 4 * 2**20

_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching.

    Attributes:
        error_rate: maximum edits as a fraction of the item's word count, rounded down.
        min_words: minimum item length. Shorter items are skipped because they match by chance.
    """

    error_rate: float = 0.25
    min_words: int = 8

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must lie in [0, 1), and min_words be at least 1"
            )


DEFAULT_TOLERANCE = MatchTolerance()


def min_substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = (1 << len(pattern)) >> 1
    # Vertical deltas: cells in the current column that are +1 or -1 relative to the cell above.
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal_zero | v_pos)
        h_neg = v_pos & diagonal_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diagonal_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diagonal_zero & full_mask
    return min_distance


def _candidate_regions(
    starts: Iterable[int], length: int, max_edits: int
) -> Iterator[slice]:
    """Yield the word ranges that may contain a match, merging overlapping ranges."""
    first, *rest = sorted(starts)
    last = first
    for start in rest:
        if start - last > length + 2 * max_edits:
            yield slice(max(first - max_edits, 0), last + length + max_edits)
            first = start
        last = start
    yield slice(max(first - max_edits, 0), last + length + max_edits)


class _ItemIndex:
    """Aho-Corasick index over the segments of one block of test items."""

    def __init__(self, tolerance: MatchTolerance, item_ids: list, texts: list[str]):
        self.plain = TextNormalizer()
        self._items: list[tuple[int, list[str], int]] = []
        self._automaton = ahocorasick.Automaton()
        for item_id, words in zip(item_ids, map(str.split, self.plain(texts))):
            if len(words) >= tolerance.min_words:
                self._add(item_id, words, budget=int(tolerance.error_rate * len(words)))
        self._automaton.make_automaton()

    def _add(self, item_id: int, words: list[str], budget: int) -> None:
        offsets = (len(words) * i // (budget + 1) for i in range(budget + 2))
        for start, stop in pairwise(offsets):
            segment = f" {' '.join(words[start:stop])} "
            if segment not in self._automaton:
                self._automaton.add_word(segment, [])
            self._automaton.get(segment).append((len(self._items), stop))
        self._items.append((item_id, words, budget))

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the id and edit distance of each item found in a normalized text."""
        starts_by_item: dict[int, set[int]] = defaultdict(set)
        word_offset, char_offset = 0, 0
        for end, postings in self._automaton.iter(text) if self._items else ():
            word_offset = word_offset + text.count(" ", char_offset, end)
            char_offset = end
            for item_index, segment_end in postings:
                starts_by_item[item_index].add(word_offset - segment_end)
        words = text.split() if starts_by_item else []
        for item_index, starts in starts_by_item.items():
            item_id, pattern, budget = self._items[item_index]
            regions = _candidate_regions(starts, len(pattern), budget)
            distance = min(
                min_substring_edit_distance(pattern, words[region])
                for region in regions
            )
            if distance <= budget:
                yield item_id, distance


def _build_match_columns(
    items: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per block of items, listing the matches in a row's `text`."""
    staged_items = stage(
        items.select("item_id", sanitize_text("text").alias("text")).distinct()
    )
    num_blocks = max(math.ceil(staged_items.size_bytes / block_bytes), 1)
    limit_arrow_batch_size(items.sparkSession)
    for i in range(num_blocks):
        block_df = staged_items.rows.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == i
        )
        columns = block_df.toArrow().to_pydict().values()
        yield _build_match_column(
            cache_per_worker(
                items.sparkSession, partial(_ItemIndex, tolerance), *columns
            )
        )


def _build_match_column(get_index: Callable[[], _ItemIndex]) -> Column:
    def match_items(texts: pa.Array) -> pa.Array:
        batches = (
            get_index().plain(texts[span].to_pylist())
            for span in iter_bounded_slices(texts)
        )
        return pa.array(
            [[*get_index().matches(text)] for batch in batches for text in batch],
            _MATCHES_TYPE,
        )

    return arrow_udf(match_items, from_arrow_type(_MATCHES_TYPE))(sanitize_text("text"))


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `distance` for each test item found in a document.

    `distance` counts word insertions, deletions and substitutions, ignoring case, punctuation and
    whitespace. Items are broadcast in blocks of about `block_bytes`, with one corpus scan per block.

    Null and empty texts never match, and long texts are not truncated. Documents and items with
    duplicate or null ids are all searched, and the minimum distance per id pair is returned. Other
    columns are ignored. Empty input produces an empty result.
    """
    match_cols = _build_match_columns(items, tolerance, block_bytes)
    match_dfs = (
        stage(docs.select("doc_id", inline(match_col))).rows for match_col in match_cols
    )
    grouped_matches = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id")
    return grouped_matches.agg(F.min("distance").alias("distance"))


def drop_contaminated_docs(
    docs: DataFrame,
    items: DataFrame,
    tolerance: MatchTolerance = DEFAULT_TOLERANCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose text has a match according to `find_test_items`, preserving all columns.

    Rows are filtered independently within their partitions, so the corpus is not shuffled.
    """
    for i, match_col in enumerate(_build_match_columns(items, tolerance, block_bytes)):
        docs = (stage(docs).rows if i else docs).where(size(match_col) == 0)
    return docs
