"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary has one survivor path, represented by its last piece, whose length serves
as the backpointer. In a unigram model the survivor is the highest-scoring path. In a BPE model it
is the unique path in which no two adjacent pieces would be merged differently, which matches the
BPE tokenization (Berglund and van der Merwe, 2023).
"""

import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence

# Penalty for unknown characters, relative to the lowest piece score, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_CACHED_PAIRS = 2**18


def _path(last_pieces: list[str], boundary: int) -> list[str]:
    """Backtrack from `boundary` and return the pieces on its path in text order."""
    pieces = []
    while boundary:
        pieces.append(last_pieces[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]


def _find_convergence_point(last_pieces: list[str], num_active: int) -> int:
    """Return the latest boundary shared by the paths to the last `num_active` boundaries."""
    frontier = set(range(len(last_pieces) - num_active, len(last_pieces)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(last_pieces[latest]))
    return frontier.pop()


class Lattice:
    """Segments text by piece scores: log probabilities, or BPE priorities if `merges` is true."""

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores = scores
        self._longest = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._merges = merges
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tried = 0
        prefixes = {piece[:stop] for piece in scores for stop in range(len(piece) + 1)}
        self._endings = {prefix: self._pieces_ending(prefix) for prefix in prefixes}

    def _pieces_ending(self, text: str) -> tuple[str, ...]:
        suffixes = (sys.intern(text[start:]) for start in range(len(text)))
        return tuple(
            piece for piece in suffixes if piece in self._scores or len(piece) == 1
        )

    def _likeliest(
        self, candidates: Sequence[str], _: list[str], path_scores: deque[float]
    ) -> str:
        scores = [
            path_scores[-len(x)] + self._scores.get(x, self._unknown_score)
            for x in candidates
        ]
        path_scores.append(max(scores))
        return candidates[scores.index(path_scores[-1])]

    def _unmergeable(
        self, candidates: Sequence[str], last_pieces: list[str], _: deque[float]
    ) -> str:
        for piece in candidates:
            if len(piece) == 1:
                break
            previous_piece = last_pieces[-len(piece)]
            is_compatible = self._may_follow[piece].get(previous_piece)
            if (
                is_compatible
                or is_compatible is None
                and self._try_pair(previous_piece, piece)
            ):
                break
        return piece

    def _try_pair(self, left: str, right: str) -> bool:
        self._pairs_tried += 1
        if self._pairs_tried % _CACHED_PAIRS == 0:
            self._may_follow.clear()
        is_compatible = self._may_follow[right][left] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE to `left + right` yields the same two pieces."""
        symbols = list(left + right)
        while True:
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            merge_candidates = [
                (-self._scores[x], pos) for pos, x in pairs if x in self._scores
            ]
            if not merge_candidates:
                return symbols[-1] == right
            pos = min(merge_candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece of the best segmentation once later input can no longer change it.

        Out-of-vocabulary characters are emitted individually. Text and scores are buffered up to
        the maximum piece length, and backpointers are kept until all survivor paths converge.
        """
        suffix_pieces = self._endings
        select_piece = self._unmergeable if self._merges else self._likeliest
        window = ""
        path_scores = deque([0.0], self._longest)
        last_pieces = [""]
        next_check = self._longest
        for character in characters:
            window += character
            while window not in suffix_pieces:
                window = window[1:]
            last_pieces.append(
                select_piece(
                    suffix_pieces[window] or (character,), last_pieces, path_scores
                )
            )
            if len(last_pieces) > next_check:
                convergence_point = _find_convergence_point(
                    last_pieces, len(window) + 1
                )
                yield from _path(last_pieces, convergence_point)
                del last_pieces[:convergence_point]
                # Back off convergence checks while paths diverge to keep the runtime linear.
                next_check = 2 * len(last_pieces) + self._longest
        yield from _path(last_pieces, len(last_pieces) - 1)
