"""Detect fingerprints that occur in more than one document of a corpus."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from tillstream.llm.arrays import run_starts, hash_to_buckets
from tillstream.llm.exchange import PACK_SCHEMA, Exchange, bucket_count
from tillstream.llm.frames import deduplicate_by_key
from tillstream.llm.tasks import map_texts

# `shared`: the fingerprint occurs in another document. `repeated`: it occurs in one with a smaller id.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("fingerprint", "u8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("bucket", "u4"),
        ("shared", "?"),
        ("repeated", "?"),
    ]
)
_BYTES_PER_WORD = 6


def encode_texts_as_bytes(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and cast `text` to binary, replacing nulls with empty bytes."""
    texts = deduplicate_by_key(docs, "doc_id", "text")
    return texts.withColumn("text", coalesce("text", lit("")).cast("binary"))


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the number of buckets needed to shuffle one record per word."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return bucket_count(texts.sparkSession, total_bytes / _BYTES_PER_WORD)


def _flag_duplicates(occurrences: np.ndarray) -> np.ndarray:
    """Sort a batch by fingerprint and set `shared` and `repeated` for duplicates within it."""
    if not len(occurrences):
        return occurrences
    occurrences = occurrences.take(np.argsort(occurrences["fingerprint"]))
    starts = run_starts(occurrences["fingerprint"])
    doc_ids = occurrences["doc_id"].copy()
    counts = np.diff(starts, append=len(occurrences))
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids, starts) for ufunc in (np.minimum, np.maximum)
    )
    occurrences["repeated"] = doc_ids > np.repeat(min_ids, counts)
    occurrences["shared"] |= np.repeat(min_ids < max_ids, counts)
    return occurrences


def flag_duplicate_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[np.ndarray, list[bytes]], np.ndarray],
    buckets: int,
    build_output: Callable[[np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Extract occurrences from ids and texts, flag duplicates, and pass each to `build_output` once.

    `extract_occurrences` must assign equal fingerprints to the same bucket. Duplicates are first
    flagged map-side, and only occurrences from the document with the smallest id are shuffled to
    that bucket. The rest already have their final flags and are partitioned by document id. This
    avoids bucket skew even when a passage appears in a third of all documents.
    """
    exchange = Exchange(OCCURRENCE_DTYPE, buckets)

    def map_batch(doc_ids: pa.Array, encoded_texts: pa.Array) -> Sequence:
        occurrences = _flag_duplicates(
            extract_occurrences(doc_ids.to_numpy(), encoded_texts.to_pylist())
        )
        is_repeated = occurrences["repeated"]
        occurrences["bucket"][is_repeated] = hash_to_buckets(
            occurrences["doc_id"][is_repeated], buckets
        )
        occurrences["fingerprint"][is_repeated] = 0
        return exchange.pack(occurrences)

    def reduce_bucket(chunks: Iterator[np.ndarray]) -> Iterator[Sequence]:
        first_occurrences = np.empty(0, OCCURRENCE_DTYPE)
        for chunk in chunks:
            occurrences = _flag_duplicates(
                np.concatenate([first_occurrences, chunk.compress(~chunk["repeated"])])
            )
            yield build_output(
                np.concatenate(
                    [x.compress(x["repeated"]) for x in (chunk, occurrences)]
                )
            )
            first_occurrences = occurrences.compress(~occurrences["repeated"])
        yield build_output(first_occurrences)

    # Bucket assignment depends on which texts share a slice, so task retries need the same row order.
    packed_occurrences = map_texts(
        texts.sortWithinPartitions("doc_id"), map_batch, PACK_SCHEMA
    )
    return exchange.reduce(packed_occurrences, reduce_bucket, schema)
