"""Test token counts and SentencePiece ids against the reference tokenizer libraries."""

from itertools import cycle, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import collect_by_id, make_df, read_dataset_rows
from tillstream.llm import queries
from tillstream.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
    read_model,
)
from tillstream.llm.token_counts import PreTokenizer, count_tokens
from tillstream.llm.viterbi import Lattice

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0'sdtx1²!é梦😀́\0",
    "'ll",
    "'re",
    "  ",
    "the",
    "ing",
    "<s>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=6,
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  <|endoftext|> 2\n\n",
    "12 ",
    "ab" * 50_000,
    "word, " * 100_000,
]


@pytest.fixture(scope="module")
def byte_bpe():
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def piece_model():
    return queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module", params=["bpe", "unigram", "no byte pieces"])
def codec_and_library(request, piece_model):
    """Return a codec and reference for the BPE model or a unigram variant with float-exact scores."""
    model = sentencepiece_model_pb2.ModelProto.FromString(read_model(piece_model)[0])
    if request.param != "bpe":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -4 - piece_id * 7919 % 1024 / 128
    if request.param == "no byte pieces":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    model_bytes = model.SerializeToString()
    return PieceCodec(model_bytes, request.param == "bpe"), SentencePieceProcessor(
        model_proto=model_bytes
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_pre_tokenization_matches_reference(texts):
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    pre_tokens, offsets, _ = PreTokenizer([])(texts)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert pre_tokens[start:stop].to_pylist() == [
            text[a:b] for _, (a, b) in pre_tokenize(text)
        ]


@pytest.mark.parametrize("hot_pre_tokens", [0, 1000])
def test_token_counts_match_reference(spark, byte_bpe, hot_pre_tokens):
    reference = Tokenizer.from_file(str(byte_bpe))
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "".join(EDGE_CASE_FRAGMENTS), "<|endoftext|>" * 2], 8
        )
    )
    docs = make_df(spark, [*texts.items(), *texts.items(), (None, "x")])
    assert collect_by_id(count_tokens(docs, byte_bpe, hot_pre_tokens)) == {
        key: (
            len((text or "").encode()),
            len(reference.encode(text or "", add_special_tokens=False)),
        )
        for key, text in texts.items()
    }


def test_token_count_query_matches_reference(spark, generated, byte_bpe):
    reference = Tokenizer.from_file(str(byte_bpe))
    assert collect_by_id(queries.token_counts(spark, generated)) == {
        doc["doc_id"]: (
            len(doc["text"].encode()),
            n := len(reference.encode(doc["text"])),
            n > 512,
        )
        for doc in read_dataset_rows(generated, "documents")
    }


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_df(spark, []), queries.get_tokenizer_path("word_bpe_49k.json")
        )


def best_segmentation_score(text, scores):
    prefixes = (piece for piece in scores if text.startswith(piece))
    return max(
        (scores[x] + best_segmentation_score(text[len(x) :], scores) for x in prefixes),
        default=0,
    )


@given(
    st.text("ab", max_size=14),
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(-9, -1), max_size=8
    ),
)
def test_streaming_viterbi_finds_optimal_segmentation(text, multi_char_scores):
    scores = {"a": -3, "b": -4} | multi_char_scores
    pieces = list(Lattice(scores, merges=False).pieces(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == best_segmentation_score(text, scores)


@pytest.mark.parametrize("merges", [False, True])
def test_emits_pieces_incrementally_for_unbounded_input(merges):
    lattice = Lattice(
        {"a": -5, "b": -5, "c": -5, "ab": -1, "abc": -2, "ca": -3}, merges
    )
    assert list(islice(lattice.pieces(cycle("abc")), 500)) == ["abc"] * 500


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_reference(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(texts)
    assert ids.to_pylist() == [*map(reference.encode, texts)]
    assert codec.decode(ids) == [reference.decode(x) or "" for x in ids.to_pylist()]


def test_edge_case_texts_round_trip(spark, piece_model):
    reference = SentencePieceProcessor(model_file=str(piece_model))
    rows = [*enumerate([*EDGE_CASE_TEXTS, " " * 999]), (None, "x"), (1, "again")]
    encoded = encode_documents(make_df(spark, rows), piece_model)
    assert [row.ids for row in encoded.collect()] == [
        reference.encode(x or "") for _, x in rows
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded.collect()
    )
    assert decode_documents(encoded, piece_model).collect() == [
        (n, x or "") for n, x in rows
    ]


def test_invalid_ids_decode_to_placeholders(spark, piece_model):
    rows = [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [258])]
    decoded = decode_documents(
        make_df(spark, rows, "doc_id bigint, ids array<int>"), piece_model
    )
    assert [row.text.split() for row in decoded.collect()] == [
        [],
        [],
        ["⁇", "⁇"],
        ["�"],
    ]


def test_encoding_query_matches_reference(spark, generated, piece_model):
    reference = SentencePieceProcessor(model_file=str(piece_model))
    assert collect_by_id(queries.piece_encoding(spark, generated)) == {
        doc["doc_id"]: (ids := reference.encode(doc["text"]), len(ids), True)
        for doc in read_dataset_rows(generated, "documents")
    }


def test_empty_input_returns_no_rows(spark, byte_bpe, piece_model):
    assert count_tokens(make_df(spark, []), byte_bpe).collect() == []
    assert encode_documents(make_df(spark, []), piece_model).collect() == []
