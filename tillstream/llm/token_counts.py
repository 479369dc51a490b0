"""Count byte-level BPE tokens without encoding the full corpus.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. A corpus has
far fewer distinct pre-tokens than words, so each is encoded once and the resulting token counts
are summed per document.
"""

import json
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, lit, log2, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from tillstream.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tillstream.llm.characters import SPACE, CodePointArray, CodePointMapper
from tillstream.llm.frames import deduplicate_by_key, stage, sanitize_text
from tillstream.llm.tasks import map_texts, cache_per_worker

HOT_PRE_TOKENS = 2**17

_MAX_HOT_TOKEN_BYTES = 64
_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def _get_special_tokens(definition: str) -> list[str]:
    """Return the special tokens, longest first. Raises `ValueError` for unsupported tokenizers."""
    config = json.loads(definition)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "only tokenizers with the plain byte-level split are supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


class PreTokenizer:
    """Vectorized byte-level pre-tokenizer for batches of texts."""

    def __init__(self, special_tokens: Sequence[str]):
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kinds = CodePointMapper(self._kind)

    def _kind(self, character: str) -> int:
        """Classify a character by probing `tokenizers`, whose Unicode tables differ from Python's."""
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._split(example + character)) == 1:
                return char_class
        return _BLANK

    def _starts(self, characters: CodePointArray) -> np.ndarray:
        char_classes = self._kinds(characters.codes)
        is_text_start = characters.text_starts()
        is_start = np.append(is_text_start, True)
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_text_start[1:]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (characters.codes[:-1] == SPACE))
        for start, stop in (
            match.span() for match in _CONTRACTION.finditer(characters.joined)
        ):
            if is_start[start] and not is_text_start[start + 1 : stop].any():
                is_start[start + 1], is_start[stop] = False, True
        return is_start[:-1]

    def __call__(
        self, texts: Sequence[str]
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the flattened pre-tokens, per-text offsets and per-text special token counts."""
        segments = [self._special.split(text) for text in texts]
        segment_offsets = lengths_to_offsets([*map(len, segments)])
        characters = CodePointArray(list(chain.from_iterable(segments)))
        pre_tokens, offsets = characters.cut(self._starts(characters))
        return pre_tokens, offsets[segment_offsets], np.diff(segment_offsets) - 1


def _make_piece_counter(definition: str) -> Callable[[str], int]:
    model = Tokenizer.from_str(definition).model
    to_byte_level = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str
    return lambda pre_token: len(model.tokenize(to_byte_level(pre_token)[0][0]))


def _build_vocabulary(
    texts: DataFrame, get_pre_tokenizer: Callable, definition: str
) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and BPE token count (`pieces`)."""
    get_piece_counter = cache_per_worker(
        texts.sparkSession, _make_piece_counter, definition
    )

    def count_pre_tokens(text_batch: pa.Array) -> Sequence:
        pre_tokens = get_pre_tokenizer()(text_batch.to_pylist())[0]
        return pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())

    def count_pieces(frequencies: pa.Array, pre_tokens: pa.Array) -> Sequence:
        return (
            pre_tokens,
            frequencies,
            [*map(get_piece_counter(), pre_tokens.to_pylist())],
        )

    pre_token_counts = (
        map_texts(
            texts.select("text"), count_pre_tokens, "pre_token string, frequency bigint"
        )
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .select("frequency", "pre_token")
    )
    return map_texts(
        pre_token_counts, count_pieces, "pre_token string, frequency bigint, pieces int"
    )


def _collect_hot_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short pre-tokens with their piece counts.

    The frequency cutoff is chosen from a log-scale histogram.
    """
    short_pre_tokens = vocabulary.filter(
        octet_length("pre_token") <= _MAX_HOT_TOKEN_BYTES
    )
    frequency_bin = floor(4 * log2("frequency"))
    histogram = sorted(
        short_pre_tokens.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = np.cumsum([count for _, count in histogram])
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), count in zip(histogram, cumulative_counts)
            if count > limit
        ),
        0,
    )
    return (
        short_pre_tokens.filter(frequency_bin > cutoff_bin)
        .select("pre_token", "pieces")
        .toArrow()
    )


def _compute_partial_counts(
    texts: DataFrame, get_pre_tokenizer: Callable, hot_lookup: pa.Table
) -> DataFrame:
    """Return partial counts per document: a subtotal row (null `pre_token`) for special tokens and
    pre-tokens in `hot_lookup`, plus one row per remaining pre-token with its `frequency`.
    """
    get_hot_lookup = cache_per_worker(
        texts.sparkSession, lambda table: table.combine_chunks(), hot_lookup
    )

    def count_batch(doc_ids: pa.Array, text_batch: pa.Array) -> Sequence:
        pre_tokens, offsets, special_counts = get_pre_tokenizer()(
            text_batch.to_pylist()
        )
        dictionary = pre_tokens.dictionary
        doc_token_keys = (
            offsets_to_parent_indices(offsets) * len(dictionary)
            + pre_tokens.indices.to_numpy()
        )
        doc_token_keys, frequencies = np.unique(doc_token_keys, return_counts=True)
        doc_indices, token_indices = np.divmod(doc_token_keys, len(dictionary))
        hot_piece_counts = get_hot_lookup()["pieces"].take(
            pc.index_in(dictionary, get_hot_lookup()["pre_token"])
        )
        piece_counts = hot_piece_counts.fill_null(0).to_numpy()[token_indices]
        subtotals = special_counts + np.bincount(
            doc_indices, frequencies * piece_counts, len(text_batch)
        ).astype(np.int64)
        is_unmatched = piece_counts == 0
        return (
            pa.concat_arrays([doc_ids, doc_ids.take(doc_indices[is_unmatched])]),
            pa.concat_arrays(
                [
                    pa.nulls(len(text_batch), pa.string()),
                    dictionary.take(token_indices[is_unmatched]),
                ]
            ),
            np.append(subtotals, frequencies[is_unmatched]),
            np.append(
                pc.binary_length(text_batch).to_numpy(),
                np.zeros(is_unmatched.sum(), np.int64),
            ),
        )

    schema = "doc_id bigint, pre_token string, frequency bigint, n_bytes bigint"
    return map_texts(texts, count_batch, schema)


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, hot_pre_tokens: int = HOT_PRE_TOKENS
) -> DataFrame:
    """Return `n_bytes` and `n_tokens` for each `doc_id`, using a `tokenizers` JSON file.

    No BOS or EOS tokens are added, and a special token inside a text counts as one token. Up to
    `hot_pre_tokens` frequent pre-tokens are resolved with a broadcast lookup, which keeps hot keys
    out of the shuffle join used for the rest. This setting doesn't affect the result.

    Null or empty texts have counts of 0, and texts are never truncated. Rows with a null id are
    dropped, and duplicate ids keep the maximum text. Other columns are ignored. Empty input
    produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    get_pre_tokenizer = cache_per_worker(
        docs.sparkSession, PreTokenizer, _get_special_tokens(definition)
    )
    texts = deduplicate_by_key(docs, "doc_id", "text").withColumn(
        "text", sanitize_text("text")
    )
    vocabulary = stage(_build_vocabulary(texts, get_pre_tokenizer, definition)).rows
    # Salt the subtotal rows' null keys to avoid skew. Digits followed by a space never match a pre-token.
    join_key = coalesce("pre_token", concat(col("doc_id").cast("string"), lit(" ")))
    return (
        _compute_partial_counts(
            texts,
            get_pre_tokenizer,
            _collect_hot_pre_tokens(vocabulary, hot_pre_tokens),
        )
        .withColumn("pre_token", join_key)
        .join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(col("frequency") * coalesce("pieces", lit(1))).alias("n_tokens"),
        )
    )
