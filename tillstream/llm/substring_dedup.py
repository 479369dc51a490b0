"""Remove passages that already occur in an earlier document, using Rabin-Karp fingerprints."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, struct, when

from tillstream.llm.arrays import (
    HASH_BASES,
    rolling_hashes,
    run_starts,
    hash_to_buckets,
    windows_within_bounds,
    word_hashes,
)
from tillstream.llm.exchange import PACK_SCHEMA, Exchange
from tillstream.llm.frames import prepare_skew_join_side, deduplicate_by_key
from tillstream.llm.occurrences import (
    OCCURRENCE_DTYPE,
    estimate_bucket_count,
    flag_duplicate_occurrences,
    encode_texts_as_bytes,
)

WINDOW_WORDS = 50

_REPEAT_DTYPE = np.dtype([("doc_id", "i8"), ("position", "i4"), ("bucket", "u4")])
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def _fingerprint_windows(
    doc_ids: np.ndarray, texts: list[bytes], width: int, buckets: int
) -> np.ndarray:
    words, offsets = word_hashes(texts)
    starts, doc_indices = windows_within_bounds(offsets, width)
    windows = np.zeros(len(starts), OCCURRENCE_DTYPE)
    windows["fingerprint"] = rolling_hashes(words, width)[starts]
    windows["bucket"] = hash_to_buckets(
        rolling_hashes(words, width, HASH_BASES[2])[starts], buckets
    )
    windows["doc_id"] = doc_ids[doc_indices]
    windows["position"] = starts - offsets[doc_indices]
    return windows


def _merge_windows(chunks: Iterator[np.ndarray], width: int) -> Iterator[Sequence]:
    """Merge each document's overlapping or adjacent windows into intervals."""
    repeats = np.concatenate(list(chunks))
    repeats = repeats.take(np.lexsort((repeats["position"], repeats["doc_id"])))
    doc_ids = repeats["doc_id"]
    positions = repeats["position"]
    is_interval_start = np.append(
        True, (doc_ids[1:] != doc_ids[:-1]) | (np.diff(positions) > width)
    )
    starts = positions[is_interval_start]
    ends = positions[np.roll(is_interval_start, -1)] + width
    doc_starts = run_starts(doc_ids[is_interval_start])
    offsets = np.append(doc_starts, len(starts)).astype(np.int32)
    yield doc_ids[is_interval_start][doc_starts], *(
        pa.ListArray.from_arrays(offsets, x) for x in (starts, ends)
    )


def find_repeated_intervals(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the `starts` and `ends` of the maximal repeated intervals for each `doc_id` that has any.

    Intervals are zero-based, half-open word ranges. They cover every window of `window_words`
    words that also occurs in a document with a smaller id. Words are split on ASCII whitespace
    and compared without normalization. Repeats within a single document are ignored.

    Windows match if two rolling hashes agree. One is a 64-bit fingerprint and the other selects a
    bucket of bounded size, so the false positive probability per window is under 1e-13 at any scale.
    """
    texts = encode_texts_as_bytes(docs)
    num_buckets = estimate_bucket_count(texts)
    doc_exchange = Exchange(_REPEAT_DTYPE, num_buckets)

    def pack_repeats(windows: np.ndarray) -> Sequence:
        repeats = windows.compress(windows["repeated"])[
            list(_REPEAT_DTYPE.names)
        ].astype(_REPEAT_DTYPE)
        repeats["bucket"] = hash_to_buckets(repeats["doc_id"], num_buckets)
        return doc_exchange.pack(repeats)

    extract_occurrences = partial(
        _fingerprint_windows, width=window_words, buckets=num_buckets
    )
    return doc_exchange.reduce(
        flag_duplicate_occurrences(
            texts, extract_occurrences, num_buckets, pack_repeats, PACK_SCHEMA
        ),
        partial(_merge_windows, width=window_words),
        "doc_id bigint, starts array<int>, ends array<int>",
    )


def _remove_word_intervals(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Remove the given word intervals, along with the whitespace that follows each one."""
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    offsets = np.append(
        np.flatnonzero(in_word & ~np.append(False, in_word[:-1])), len(text)
    )
    retained_spans = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    retained_text = b"".join(text[start:stop] for start, stop in retained_spans)
    return retained_text.rstrip() if offsets[ends[-1]] == len(text) else retained_text


def _remove_intervals_batch(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    return pa.array(
        [text and _remove_word_intervals(text, *spans) for text, *spans in rows],
        pa.binary(),
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove the intervals found by `find_repeated_intervals` from each document.

    Returns `doc_id`, the remaining `text`, the number of words removed (`n_removed`) and the
    passthrough columns listed in `carry`. Other columns are dropped.

    The rest of each text is preserved, so null, empty and short texts are returned unchanged. Texts
    of any length are processed in full. Rows with a null id are dropped, and duplicate ids keep the
    maximum text. Empty input produces empty output.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", *carry)
    intervals = prepare_skew_join_side(
        find_repeated_intervals(unique_docs, window_words)
    )
    has_repeats = col("starts").isNotNull()
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a downstream filter.
    remove_intervals_udf = arrow_udf(
        _remove_intervals_batch, "binary"
    ).asNondeterministic()
    retained_text = remove_intervals_udf(
        when(has_repeats, col("text").cast("binary")), "starts", "ends"
    ).cast("string")
    num_removed = expr(
        "aggregate(zip_with(ends, starts, (e, s) -> e - s), 0L, (a, n) -> a + n)"
    )
    return (
        unique_docs.select("doc_id", "text", struct("doc_id", *carry).alias("carried"))
        .join(intervals, "doc_id", "left")
        .select(
            "doc_id",
            coalesce(retained_text, "text").alias("text"),
            when(has_repeats, num_removed).otherwise(0).alias("n_removed"),
            *(col("carried")[name].alias(name) for name in carry),
        )
    )
