"""Count WordPiece tokens in linear time, without materializing the tokens."""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lossbook.llm.frames import whole_text, with_struct_fields
from lossbook.llm.piece_model import NORMAL, SPACE_MARK, PieceModel
from lossbook.llm.words import WordCache, Words, to_struct_array
from lossbook.llm.workers import apply_to_texts

_WORD_PART_PATTERN = regex.compile(r"[\p{P}!-/:-@\[-`{-~]|[^\p{P}!-/:-@\[-`{-~\s]+")
_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, -1


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary, split into word-initial pieces and continuation pieces."""

    opening: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_tokens(cls, tokens: Iterable[str], prefix: str = "##") -> "WordPieces":
        """Build a vocabulary from tokens whose continuation pieces start with ``prefix``."""
        tokens = set(tokens)
        prefixed = {
            token for token in tokens if token.startswith(prefix) and token != prefix
        }
        return cls(
            frozenset(tokens - prefixed),
            frozenset(t.removeprefix(prefix) for t in prefixed),
        )

    @classmethod
    def from_text_file(cls, path: str) -> "WordPieces":
        """Load a ``vocab.txt`` file with one token per line."""
        return cls.from_tokens(Path(path).read_text(encoding="utf-8").split("\n"))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "WordPieces":
        """Load the pieces of a SentencePiece model. Single characters are valid at any position."""
        pieces = PieceModel.load(path).ids(NORMAL)
        continuing = {piece for piece in pieces if not piece.startswith(SPACE_MARK)}
        opening = {piece[1:] for piece in pieces.keys() - continuing}
        characters = {piece for piece in continuing if len(piece) == 1}
        return cls(frozenset(opening | characters), frozenset(continuing))


class LongestMatchAutomaton:
    """Counts the pieces of greedy longest-match-first segmentation in one pass over a word.

    Implements the trie of Song et al., "Fast WordPiece Tokenization" (2021). When a character has
    no edge, the failure link points to the node for the suffix that remains after popping the
    longest matching pieces. Only the number of popped pieces is stored.
    """

    def __init__(self, vocabulary: WordPieces) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminals = {
            self._insert(_WORD_START, piece) for piece in vocabulary.opening if piece
        }
        terminals |= {
            self._insert(_INSIDE_WORD, piece)
            for piece in vocabulary.continuing
            if piece
        }
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminals
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        edges, node, total = self._edges, _WORD_START, 0
        for character in word:
            next_node = edges[node].get(character)
            if next_node is None:
                next_node, popped = self._fall_back(node, character)
                if next_node == _DEAD_END:
                    return 0
                total += popped
            node = next_node
        while node > _INSIDE_WORD:
            node, total = self._failure[node], total + self._popped[node]
        return 0 if node == _DEAD_END else total

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until the character matches; return the next node and pop count."""
        popped = 0
        while True:
            node, popped = self._failure[node], popped + self._popped[node]
            if node == _DEAD_END:
                return _DEAD_END, 0
            if character in self._edges[node]:
                return self._edges[node][character], popped


def count_tokens(
    documents: DataFrame, vocabulary: WordPieces, split_punctuation: bool = False
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    Words are split on ASCII whitespace and matched with no normalization or length limit. A word
    that cannot be segmented counts as one unknown token. Null and empty texts get zero counts.
    Rows are processed independently, existing columns with the output names are overwritten,
    and empty input gives an empty result.

    Args:
        split_punctuation: Treat each punctuation mark as a separate word, as BERT does.
    """
    schema = "n_words long, n_tokens long, n_unknown long"
    counter = _TokenCounter(vocabulary, split_punctuation)
    counts = apply_to_texts(documents.sparkSession, counter, whole_text(), schema)
    return with_struct_fields(documents, counts)


@dataclass(frozen=True)
class _TokenCounter:
    vocabulary: WordPieces
    split_punctuation: bool

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts)
        counts = self._counts(words.distinct)
        pieces, unknown = (
            words.sum_by_text(field.to_numpy()) for field in counts.flatten()
        )
        return to_struct_array(
            n_words=words.counts, n_tokens=pieces + unknown, n_unknown=unknown
        )

    @cached_property
    def _automaton(self) -> LongestMatchAutomaton:
        return LongestMatchAutomaton(self.vocabulary)

    @cached_property
    def _counts(self) -> WordCache:
        return WordCache(self._count_words)

    def _count_words(self, words: list[str]) -> pa.StructArray:
        split = (
            _WORD_PART_PATTERN.findall
            if self.split_punctuation
            else lambda word: [word]
        )
        parts = Words.of(pa.array(map(split, words), pa.list_(pa.string())))
        pieces = np.fromiter(
            map(self._automaton.count, parts.distinct.to_pylist()), np.int64
        )
        unknown = (pieces == 0).astype(np.int64)
        return to_struct_array(
            pieces=parts.sum_by_text(pieces), unknown=parts.sum_by_text(unknown)
        )
