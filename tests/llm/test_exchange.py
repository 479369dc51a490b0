"""Tests for packed shuffles and the shared handling of null and duplicate ids."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import collect_by_id, make_df
from tillstream.llm import tasks
from tillstream.llm.arrays import HASH_BASES, rolling_hashes
from tillstream.llm.exchange import PACK_SCHEMA, Exchange
from tillstream.llm.frames import deduplicate_by_key
from tillstream.llm.occurrences import (
    OCCURRENCE_DTYPE,
    flag_duplicate_occurrences,
    encode_texts_as_bytes,
)
from tillstream.llm.tasks import map_texts


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    tokens = np.random.default_rng(0).integers(0, 2**64, 40, np.uint64)
    windows = (tokens[start : start + 7].tolist() for start in range(34))
    expected = [
        sum(x * HASH_BASES[0] ** n for n, x in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rolling_hashes(tokens, 7).tolist() == expected


@pytest.mark.parametrize("fan_out", [4096, 4])
def test_single_and_multi_stage_shuffles_deliver_complete_buckets(spark, fan_out):
    exchange = Exchange(np.dtype([("value", "i8"), ("bucket", "u4")]), 50, fan_out)

    def pack_records(ids, _):
        return exchange.pack(
            np.rec.fromarrays([ids, ids.to_numpy() % 50], exchange.dtype)
        )

    def sum_bucket(chunks):
        records = np.concatenate(list(chunks))
        yield np.unique(records["bucket"]).tolist(), [records["value"].sum()]

    packed_df = map_texts(
        spark.range(5000).selectExpr("id", "'' AS text"), pack_records, PACK_SCHEMA
    )
    sums = collect_by_id(
        exchange.reduce(packed_df, sum_bucket, "bucket int, total bigint")
    )
    assert sums == {bucket: (sum(range(bucket, 5000, 50)),) for bucket in range(50)}


def test_fingerprint_shared_by_all_documents_does_not_skew_buckets(spark):
    def find_occurrences(doc_ids, _):
        occurrences = np.zeros(len(doc_ids), OCCURRENCE_DTYPE)
        occurrences["doc_id"], occurrences["fingerprint"] = doc_ids, 7
        return occurrences

    def to_columns(occurrences):
        return [
            occurrences[name].tolist()
            for name in ("doc_id", "bucket", "shared", "repeated")
        ]

    texts = encode_texts_as_bytes(
        spark.range(4000).selectExpr("id AS doc_id", "'' AS text")
    )
    schema = "doc_id bigint, bucket int, shared boolean, repeated boolean"
    rows = flag_duplicate_occurrences(
        texts, find_occurrences, 20, to_columns, schema
    ).collect()
    assert len(rows) == 4000 and all(row.shared for row in rows)
    assert [row.doc_id for row in rows if not row.repeated] == [0]
    assert max(Counter(row.bucket for row in rows).values()) < 300


def test_cache_computes_only_new_or_evicted_keys(monkeypatch):
    monkeypatch.setattr(tasks, "MEMO_BYTES", 40)
    cache = tasks.ArrowCache(pa.string(), pa.int64())
    computed_keys = []

    def compute_code_point(key):
        computed_keys.append(key)
        return ord(key)

    for keys in ("ab", "", "cb", "da", "bc"):
        assert cache.get(
            pa.array([*keys], pa.string()), compute_code_point
        ).to_pylist() == [*map(ord, keys)]
    assert "".join(computed_keys) == "abcdb"


def test_deduplicate_by_key_drops_null_ids_and_keeps_one_row_per_id(spark):
    docs = make_df(
        spark,
        [(None, "a"), (1, "a"), (1, "a"), (2, None), (2, "b"), (2, "a"), (3, None)],
    )
    assert collect_by_id(deduplicate_by_key(docs, "doc_id", "text")) == {
        1: ("a",),
        2: ("b",),
        3: (None,),
    }
