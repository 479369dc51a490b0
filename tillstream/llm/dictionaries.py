"""Train toxic and non-toxic zstandard dictionaries, and score windows by compression gain.

Toxic content is typically a few words in otherwise clean text, so long windows dilute the signal.
Each window is therefore a single word, and the toxic dictionary is trained on the words that
distinguish toxic documents.
"""

import math
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillstream.llm.arrays import run_starts
from tillstream.llm.characters import TextNormalizer
from tillstream.llm.tasks import ArrowCache

STRETCH_WORDS = 512
THRESHOLDS = np.arange(1, 11)

_WINDOW_BYTES = 32
_TOXIC_DICTIONARY_BYTES = 2**15
_ORDINARY_DICTIONARY_BYTES = 2**13
_STEM_LENGTHS = (3, 4, 5, 7)
# Minimum lift of a stem in toxic documents, and minimum surprisal of its count.
_MIN_LIFT, _MIN_SURPRISE = 10, 6


def _add_word_boundaries(words: bytes) -> bytes:
    """Insert word boundary markers so that whole words match better than partial words."""
    return words.replace(b" ", b"> <")


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=5,
        search_log=7,
        hash_log=17,
        chain_log=16,
    )
    # Load the dictionary as raw content. Its entropy tables would add noise on such short inputs.
    zstd_dict = zstandard.ZstdCompressionDict(
        _add_word_boundaries(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress


class CompressionGainScorer:
    """Scores windows by the bytes the toxic dictionary saves relative to the non-toxic one."""

    def __init__(self, toxic: bytes, non_toxic: bytes):
        self.plain = TextNormalizer()
        self._toxic = _make_compressor(toxic)
        self._ordinary = _make_compressor(non_toxic)
        self._gains = ArrowCache(pa.binary(), pa.int8())

    def gain(self, word: bytes) -> int:
        """Return a word's compression gain. Long words use the maximum over overlapping windows."""
        if len(word) > _WINDOW_BYTES:
            starts = range(0, len(word) - _WINDOW_BYTES // 2, _WINDOW_BYTES // 2)
            return max(
                self.gain(word[start : start + _WINDOW_BYTES]) for start in starts
            )
        # Without padding, zstandard would store such a short window uncompressed.
        window = _add_word_boundaries(b"\0 " + word + b" ") + bytes(24)
        return len(self._ordinary(window)) - len(self._toxic(window)) if word else 0

    def profiles(self, normalized_texts: Sequence[str]) -> np.ndarray:
        """Return each text's word count, followed by one hit count per threshold.

        The hit count is the maximum number of distinct words reaching the threshold in any chunk of
        `STRETCH_WORDS` words, so the rest of a long text doesn't dilute a toxic passage.
        """
        word_lists = pc.split_pattern(pa.array(normalized_texts, pa.binary()), " ")
        words = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        gains = self._gains.get(words.dictionary, self.gain).to_numpy()
        word_ids = words.indices.to_numpy()
        positions = np.flatnonzero(gains[word_ids] >= THRESHOLDS[0])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        chunk_ids = positions - (positions - offsets[text_indices]) % STRETCH_WORDS
        first_indices = np.unique(
            chunk_ids * len(gains) + word_ids[positions], return_index=True
        )[1]
        hit_mask = gains[word_ids[positions[first_indices]], None] >= THRESHOLDS
        starts = run_starts(chunk_ids[first_indices])
        hits = np.zeros((len(word_lists), len(THRESHOLDS)), np.int64)
        np.maximum.at(
            hits,
            text_indices[first_indices[starts]],
            np.add.reduceat(hit_mask.astype(int), starts),
        )
        return np.column_stack([np.diff(offsets) - 2, hits])


def _extract_stems(text: str) -> Iterator[str]:
    """Return the stems of each distinct word: its prefixes and the word plus a trailing space."""
    words = {f"{word} " for word in text.split()}
    return chain(
        words, *([word[:n] for word in words if len(word) > n] for n in _STEM_LENGTHS)
    )


def build_stem_index(texts: list[str], toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Build an inverted index from stems that recur in toxic texts to text indices.

    A text is listed once for each of its distinct words with that stem.
    """
    counts = Counter(
        chain.from_iterable(
            set(_extract_stems(text)) for text in compress(texts, toxic)
        )
    )
    stem_index = {stem: array("i") for stem, count in counts.items() if count >= 3}
    for i, text in enumerate(texts):
        for stem in filter(stem_index.__contains__, _extract_stems(text)):
            stem_index[stem].append(i)
    return {stem: np.array(postings) for stem, postings in stem_index.items()}


def _select_discriminative_stems(
    stem_index: dict, toxic: np.ndarray, non_toxic: np.ndarray
) -> set[str]:
    """Greedily select stems that are rare in non-toxic texts and add coverage of toxic texts.

    The coverage requirement excludes benign words from toxic texts with many near-duplicates.
    """
    odds = (toxic.sum() + 1) / (non_toxic.sum() + 1)
    min_count = _MIN_SURPRISE / math.log1p(1 / odds)
    candidates = []
    for stem, postings in stem_index.items():
        if len(postings) >= min_count:
            toxic_count, non_toxic_count = (
                np.count_nonzero(mask[postings]) for mask in (toxic, non_toxic)
            )
            if (score := toxic_count - _MIN_LIFT * odds * non_toxic_count) >= min_count:
                candidates.append((-score, -len(stem), stem))
    residual_weights = toxic.astype(float)
    selected = set()
    for *_, stem in sorted(candidates):
        postings = np.unique(stem_index[stem])
        is_new = not any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        )
        if is_new and residual_weights[postings].sum() >= max(1.5, len(postings) / 16):
            selected.add(stem)
            residual_weights[postings] /= 2
    return selected


def _train_dictionary(samples: list[str], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated samples if there are too few."""
    encoded = [sample.encode() for sample in samples if sample.strip()]
    try:
        return zstandard.train_dictionary(
            size, encoded, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(encoded).ljust(8)[:size]


def train_dictionaries(
    texts: list[str], stem_index: dict, toxic: np.ndarray, non_toxic: np.ndarray
) -> tuple[bytes, bytes]:
    """Train the toxic and non-toxic dictionaries on the normalized texts selected by each mask."""
    toxic_stems = _select_discriminative_stems(stem_index, toxic, non_toxic)
    prefixes = tuple(sorted(toxic_stems))
    toxic_samples = []
    for text in compress(texts, toxic):
        words = (f"{word} " for word in dict.fromkeys(text.split()))
        toxic_samples.append(
            " " + "".join(word for word in words if word.startswith(prefixes))
        )
    toxic_dict = _train_dictionary(toxic_samples, _TOXIC_DICTIONARY_BYTES)
    non_toxic_dict = _train_dictionary(
        [*compress(texts, non_toxic)], _ORDINARY_DICTIONARY_BYTES
    )

    # Add false positives (benign words that resemble toxic ones) to the non-toxic dictionary.
    # Prepending preserves existing match offsets. The second pass corrects for side effects.
    vocabulary = set(chain.from_iterable(map(str.split, compress(texts, non_toxic))))
    benign_words = sorted(
        word.encode() for word in vocabulary if not f"{word} ".startswith(prefixes)
    )
    for _ in range(2):
        gains = np.fromiter(
            map(CompressionGainScorer(toxic_dict, non_toxic_dict).gain, benign_words),
            np.int8,
        )
        non_toxic_dict = b" ".join(
            [b"", *compress(benign_words, gains > 1), non_toxic_dict]
        )
        benign_words = [*compress(benign_words, gains >= 0)]
    return toxic_dict, non_toxic_dict
