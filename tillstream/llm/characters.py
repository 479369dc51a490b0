"""Vectorized code point classification and segmentation for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import lengths_to_offsets

SPACE = ord(" ")


class CodePointArray:
    """Concatenated texts, stored as code points (`codes`) and per-text offsets (`bounds`)."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "".join(texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.bounds = lengths_to_offsets([*map(len, texts)])

    def text_starts(self) -> np.ndarray:
        """Return a boolean mask marking the first character of each text."""
        start_mask = np.zeros(len(self.codes) + 1, bool)
        start_mask[self.bounds] = True
        return start_mask[:-1]

    def cut(self, start_mask: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split at `start_mask` and return the dictionary-encoded segments and per-text offsets."""
        encoded = self.joined.encode()
        byte_mask = np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80
        byte_mask[byte_mask.copy()] = start_mask
        starts = np.flatnonzero(start_mask)
        offsets = np.append(np.flatnonzero(byte_mask), len(encoded)).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, encoded))
        )
        return segments.dictionary_encode(), np.searchsorted(starts, self.bounds)


class CodePointMapper:
    """Maps code points through a function, caching the result for each distinct character."""

    def __init__(self, map_fn: Callable[[str], int]):
        self._rule = map_fn
        self._values = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        values = self._values[codes]
        uncached = np.unique(codes[values < 0])
        if not len(uncached):
            return values
        self._values[uncached] = [self._rule(chr(code)) for code in uncached]
        return self._values[codes]


def _normalize_character(character: str) -> int:
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


class TextNormalizer:
    """Normalizes texts to case-folded words without punctuation, e.g. " is it 2 o clock "."""

    def __init__(self):
        self._table = CodePointMapper(_normalize_character)

    def __call__(self, texts: Sequence[str]) -> list[str]:
        characters = CodePointArray([f" {text} " for text in texts])
        codes = self._table(characters.codes)
        keep_mask = characters.text_starts()
        keep_mask[1:] |= (codes[1:] != SPACE) | (codes[:-1] != SPACE)
        joined = str(codes[keep_mask], "utf-32-le")
        num_dropped = np.searchsorted(np.flatnonzero(~keep_mask), characters.bounds)
        offsets = (characters.bounds - num_dropped).tolist()
        return [joined[start:stop] for start, stop in pairwise(offsets)]
