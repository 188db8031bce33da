"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary has one backpointer: the last piece of the best path that ends there. A
later piece can only start in the window of boundaries within the maximum piece length of the
current position. Once the paths from all of those converge on one boundary, nothing before it can
change, so those pieces are emitted and discarded. Memory is proportional to the distance to the
last convergence point, which is a few pieces on typical text, rather than to the text length.

The best path is defined by the model type:

* Unigram: the highest sum of piece scores.
* BPE: a sequence is a valid BPE tokenization if and only if every adjacent pair, re-encoded on its
  own, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
  2023). Such transitions have zero cost and all others are disallowed, which leaves one path.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

_CACHE_SIZE = 1 << 18
_UNKNOWN_PENALTY = 10.0
_NEG_INF = float("-inf")

# Lattice entry for a boundary: the last piece of the best path to it, and that path's score.
Step = tuple[str, float]


class StreamingViterbi:
    """Segments a character stream into pieces. Characters no piece covers are emitted as is."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._advance = lru_cache(_CACHE_SIZE)(self._matches)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best segmentation, emitting each piece as soon as it is final."""
        advance = self._advance
        best_step = self._best_step
        lattice: list[Step] = [("", 0.0)]
        window, next_check = "", self._longest
        for character in characters:
            window, candidates = advance(window + character)
            lattice.append(best_step(lattice, candidates))
            if len(lattice) > next_check:
                convergence_point = _find_convergence_point(lattice, len(window))
                yield from _backtrack(lattice, convergence_point)
                del lattice[:convergence_point]
                # Back off exponentially while paths do not converge, e.g. in a run of one letter.
                next_check = len(lattice) + max(len(lattice), self._longest)
        yield from _backtrack(lattice, len(lattice) - 1)

    def _matches(self, window: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that a piece could extend, and the pieces that end here."""
        suffixes = [window[start:] for start in range(len(window))]
        partial_match = next(
            (suffix for suffix in suffixes if suffix in self._prefixes), ""
        )
        return partial_match, (
            *(suffix for suffix in suffixes[:-1] if suffix in self._scores),
            suffixes[-1],
        )

    def _best_step(self, lattice: list[Step], candidates: tuple[str, ...]) -> Step:
        """Return the next boundary's backpointer, given the pieces ending there, longest first."""
        raise NotImplementedError


class UnigramViterbi(StreamingViterbi):
    """Maximises the sum of piece scores, breaking ties in favour of the longer last piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def _best_step(self, lattice: list[Step], candidates: tuple[str, ...]) -> Step:
        best = ("", _NEG_INF)
        for piece in candidates:
            score = lattice[-len(piece)][1] + self._scores.get(piece, self._unknown)
            if score > best[1]:
                best = (piece, score)
        return best


class BpeViterbi(StreamingViterbi):
    """Finds the segmentation given by applying BPE merges by descending score, leftmost first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._may_follow = lru_cache(_CACHE_SIZE)(self._survive_merging)

    def _best_step(self, lattice: list[Step], candidates: tuple[str, ...]) -> Step:
        # Exactly one candidate is valid, so the last one does not need checking.
        for piece in candidates[:-1]:
            if self._may_follow(lattice[-len(piece)][0], piece):
                return piece, 0.0
        return candidates[-1], 0.0

    def _survive_merging(self, left: str, right: str) -> bool:
        get_score = self._scores.get
        parts = list(left + right)
        merge_scores = [
            get_score(a + b, _NEG_INF) for a, b in zip(parts, parts[1:], strict=False)
        ]
        boundary = len(left) - 1
        while merge_scores and (best_score := max(merge_scores)) > _NEG_INF:
            pos = merge_scores.index(best_score)
            if pos == boundary:
                return False
            boundary -= pos < boundary
            parts[pos] += parts.pop(pos + 1)
            del merge_scores[pos]
            if pos > 0:
                merge_scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], _NEG_INF)
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(parts[pos] + parts[pos + 1], _NEG_INF)
        return len(parts) == 1 + bool(left)


def _find_convergence_point(lattice: list[Step], lookback: int) -> int:
    """Return the last boundary shared by all best paths ending within ``lookback`` of the end."""
    frontier = set(range(max(len(lattice) - 1 - lookback, 0), len(lattice)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(lattice[latest][0]))
    return frontier.pop()


def _backtrack(lattice: list[Step], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(piece := lattice[boundary][0])
        boundary -= len(piece)
    return path[::-1]
