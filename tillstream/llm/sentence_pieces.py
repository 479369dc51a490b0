"""Encode and decode documents with a SentencePiece model."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.characters import CodePointArray, CodePointMapper
from tillstream.llm.frames import sanitize_text
from tillstream.llm.tasks import (
    ArrowCache,
    map_texts,
    cache_per_worker,
    limit_arrow_batch_size,
)
from tillstream.llm.viterbi import Lattice

_SPACE_MARK = "▁"


class PieceCodec:
    """Batch encoder and decoder that uses SentencePiece for the vocabulary and normalization."""

    def __init__(self, model_proto: bytes, merges: bool):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        special_checks = processor.is_byte, processor.is_control, processor.is_unknown
        vocabulary = {
            processor.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._lattice = Lattice(
            {piece: processor.get_score(i) for piece, i in vocabulary.items()}, merges
        )
        self._ids = vocabulary
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._segment_ids = ArrowCache(pa.string(), pa.list_(pa.int32()))

        bigrams = {pair for piece in vocabulary for pair in pairwise(piece)}
        alphabet = {
            char: i
            for i, char in enumerate({char for pair in bigrams for char in pair}, 1)
        }
        self._letters = CodePointMapper(lambda character: alphabet.get(character, 0))
        self._spanned = np.zeros((len(alphabet) + 1,) * 2, bool)
        for left, right in bigrams:
            self._spanned[alphabet[left], alphabet[right]] = True

        self._surfaces = pa.array([*map(self._surface, ids)], pa.large_binary())
        self._prefix = " " * processor.normalize("a").startswith(_SPACE_MARK)

    def _surface(self, piece_id: int) -> bytes:
        piece = self._library.id_to_piece(piece_id)
        if self._library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        text = piece if piece in self._ids else self._library.decode([piece_id])
        return text.replace(_SPACE_MARK, " ").encode()

    def _encode_segment(self, segment: str) -> list[int]:
        """Encode a segment as token ids, using byte fallback for unknown characters."""
        ids = []
        for piece in self._lattice.pieces(segment):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += (self._byte_ids[byte] for byte in piece.encode())
        return ids

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids.

        All lattice paths converge between two characters that no piece spans. Texts are split at
        these boundaries so that recently seen segments can be served from the cache.
        """
        characters = CodePointArray([*map(self._library.normalize, texts)])
        char_indices = self._letters(characters.codes)
        is_start = characters.text_starts()
        is_start[1:] |= ~self._spanned[char_indices[:-1], char_indices[1:]]
        segments, offsets = characters.cut(is_start)

        encoded_dictionary = self._segment_ids.get(
            segments.dictionary, self._encode_segment
        )
        encoded = encoded_dictionary.take(segments.indices)
        ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[offsets]

        # Without byte fallback, consecutive unknown characters collapse into one unknown token.
        unk_indices = np.flatnonzero(ids == self._library.unk_id())
        drop_indices = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        offsets = (offsets - np.searchsorted(drop_indices, offsets)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, drop_indices))

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        texts = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self._prefix) for text in texts
        ]


def read_model(model_file: str | Path) -> tuple[bytes, bool]:
    """Read a model file and return the `PieceCodec` constructor arguments.

    Raises `ValueError` for models whose tokenization the lattice can't reproduce.
    """
    model_proto = Path(model_file).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_proto)
    trainer = model.trainer_spec
    is_supported_type = trainer.model_type in (trainer.UNIGRAM, trainer.BPE)
    if not is_supported_type or trainer.treat_whitespace_as_suffix:
        raise ValueError(
            "only unigram and BPE models that mark the start of words are supported"
        )
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return model_proto, trainer.model_type == trainer.BPE


def _broadcast_codec(
    spark: SparkSession, model_file: str | Path
) -> Callable[[], PieceCodec]:
    return cache_per_worker(spark, PieceCodec, *read_model(model_file))


def encode_documents(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize each row's text, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    No BOS or EOS tokens are added. `round_trip` is true if the ids decode to the original text.
    It is false when the model alters the text, for example one containing a literal U+2581.

    Null texts are treated as empty and produce no tokens. Texts are never truncated. There is one
    output row per input row, including rows with null or duplicate ids, so empty input produces
    empty output. Other columns are ignored.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)

    def encode_batch(doc_ids: pa.Array, text_batch: pa.Array) -> Sequence:
        texts = text_batch.to_pylist()
        ids = get_codec().encode(texts)
        return (
            doc_ids,
            ids,
            ids.value_lengths(),
            [*map(str.__eq__, texts, get_codec().decode(ids))],
        )

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    schema = "doc_id bigint, ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(texts, encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null or empty list decodes to an empty string. Null or out-of-vocabulary ids decode as the
    unknown token, and invalid UTF-8 bytes decode as replacement characters.
    """
    get_codec = _broadcast_codec(encoded_docs.sparkSession, model_file)
    limit_arrow_batch_size(encoded_docs.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(get_codec().decode(batch["ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    typed_docs = encoded_docs.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return typed_docs.mapInArrow(decode_batches, "doc_id bigint, text string")
