"""SentencePiece encoding (via streaming Viterbi search) and decoding."""

import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from lossbook.llm import piece_model as kinds
from lossbook.llm.frames import whole_text, with_struct_fields
from lossbook.llm.piece_model import SPACE_MARK, Piece, PieceModel
from lossbook.llm.viterbi import BpeViterbi, UnigramViterbi
from lossbook.llm.words import (
    WordCache,
    Words,
    to_int_lists,
    lengths_to_offsets,
    to_struct_array,
)
from lossbook.llm.workers import apply_to_texts, prepare_workers

UNKNOWN_TEXT = " ⁇ "

# Score that a unigram model assigns to a user-defined piece for each byte after the first.
_USER_SYMBOL_BONUS = 0.1
_DECODE_BATCH_ROWS = 1024


def encode_pieces(
    documents: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Tokenize each text, adding its piece ``ids`` and ``n_tokens``, without BOS or EOS tokens.

    The IDs match the sentencepiece library's output for unigram and BPE models, with or without
    user-defined pieces. The only exception is when two unigram paths tie at single precision: the
    library may then choose the other path, depending on rounding in its cumulative score.

    Each row is encoded independently and in full, without a shuffle. Null or empty text produces
    no IDs. Existing columns with the same names are overwritten, and empty input gives an empty
    result.

    Args:
        model_file: Path to a SentencePiece model on the machine that submits the job.
        verify: Also add ``round_trip``, true if decoding the IDs reproduces the text. It is false
            if the model's normalization changes the text or the text contains the U+2581 marker.
    """
    encode_fn = partial(_encode_batch, PieceCodec(PieceModel.load(model_file)), verify)
    output_schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    encoded = apply_to_texts(
        documents.sparkSession, encode_fn, whole_text(), output_schema
    )
    return with_struct_fields(documents, encoded)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, overwriting any existing one.

    A null or empty list decodes to an empty string, and control IDs are skipped. Unknown, null and
    out-of-vocabulary IDs decode to ``UNKNOWN_TEXT``. Invalid UTF-8 bytes are replaced with
    U+FFFD.

    Each row is decoded independently and in full, regardless of length and without a shuffle.
    Duplicate rows and other columns are preserved, and empty input gives an empty result.
    """
    prepare_workers(df.sparkSession)
    broadcast_codec = df.sparkSession.sparkContext.broadcast(
        PieceCodec(PieceModel.load(model_file))
    )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                yield broadcast_codec.value.decode(
                    ids[start : start + _DECODE_BATCH_ROWS]
                )

    return df.withColumn("text", decode_udf(col("ids").cast("array<long>")))


class PieceCodec:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily on the worker."""

    def __init__(self, model: PieceModel) -> None:
        if model.algorithm not in (kinds.UNIGRAM, kinds.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if model.algorithm == kinds.BPE and model.ids(kinds.UNUSED):
            raise ValueError("BPE models with unused pieces are not supported")
        self._model = model
        self._has_bytes = bool(model.ids(kinds.BYTE))
        (self._unknown_id,) = model.ids(kinds.UNKNOWN).values()
        self._keeps_words_apart = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) or " " in piece
            for piece in model.ids(*kinds.TEXT_PIECE_TYPES)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = map(self._normaliser.normalize, texts.to_pylist())
        if self._keeps_words_apart:
            # No piece spans a word boundary, so each distinct word only needs to be segmented once.
            delimited_texts = pa.array(
                map(_insert_word_boundaries, normalised), pa.string()
            )
            words = Words.of(pc.split_pattern(delimited_texts, " "))
            ids = words.concat_by_text(self._word_ids(words.distinct))
        else:
            ids = self._search_each(list(normalised))
        return ids if self._has_bytes else _collapse_runs(ids, self._unknown_id)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        vocab_size = len(self._model.pieces)
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._unknown_id
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if self._model.adds_leading_space:
            first_positions = _next_unskipped_positions(
                offsets[:-1], np.flatnonzero(self._is_control[flat_ids])
            )
            flat_ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        piece_bytes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._surfaces.take(flat_ids)
        )
        joined = pc.binary_join(piece_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.content)

    @cached_property
    def _search(self) -> Callable[[str], Iterator[str]]:
        normal_pieces = (
            piece for piece in self._model.pieces if piece.kind == kinds.NORMAL
        )
        scores = {piece.text: piece.score for piece in normal_pieces}
        symbols = sorted(self._model.ids(kinds.USER_DEFINED), key=len, reverse=True)
        if self._model.algorithm == kinds.UNIGRAM:
            symbol_scores = {
                symbol: _USER_SYMBOL_BONUS * (len(symbol.encode()) - 1)
                for symbol in symbols
            }
            return UnigramViterbi(scores | symbol_scores).pieces
        search = BpeViterbi(scores).pieces
        if not symbols:
            return search
        return partial(
            _split_on_user_symbols,
            re.compile(f"({'|'.join(map(re.escape, symbols))})"),
            search,
        )

    @cached_property
    def _piece_ids(self) -> "_PieceIds":
        return _PieceIds(self._model, self._unknown_id)

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._search_each)

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array([piece.kind == kinds.CONTROL for piece in self._model.pieces])

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes indexed by ID, with start-of-text variants at ``id + vocab_size``."""
        pieces = self._model.pieces
        surfaces = [
            _piece_to_bytes(piece, is_first)
            for is_first in (False, True)
            for piece in pieces
        ]
        return pa.array(surfaces, pa.binary())

    def _search_each(self, texts: list[str]) -> pa.ListArray:
        segment = self._search
        piece_to_ids = self._piece_ids.__getitem__
        ids, offsets = [], [0]
        for text in texts:
            ids += chain.from_iterable(map(piece_to_ids, segment(text)))
            offsets.append(len(ids))
        return to_int_lists(np.diff(offsets), ids)


class _PieceIds(dict):
    """Maps pieces to IDs. Out-of-vocabulary characters use byte fallback or the unknown ID."""

    def __init__(self, model: PieceModel, unknown_id: int) -> None:
        super().__init__(
            {
                piece: (piece_id,)
                for piece, piece_id in model.ids(*kinds.TEXT_PIECE_TYPES).items()
            }
        )
        self._bytes = model.ids(kinds.BYTE)
        self._unknown_id = unknown_id

    def __missing__(self, character: str) -> list[int]:
        if not self._bytes:
            return [self._unknown_id]
        return [self._bytes[f"<0x{byte:02X}>"] for byte in character.encode()]


def _encode_batch(codec: PieceCodec, verify: bool, texts: pa.Array) -> pa.StructArray:
    ids = codec.encode(texts)
    verification_fields = (
        {"round_trip": pc.equal(codec.decode(ids), texts)} if verify else {}
    )
    return to_struct_array(
        ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), **verification_fields
    )


def _split_on_user_symbols(
    symbols: re.Pattern, search: Callable[[str], Iterator[str]], text: str
) -> Iterator[str]:
    """Yield user-defined pieces intact, as BPE never merges them, and segment the text in between."""
    for index, part in enumerate(symbols.split(text)):
        yield from (part,) if index % 2 else search(part)


def _insert_word_boundaries(normalised: str) -> str:
    """Insert a space before each run of ``SPACE_MARK`` characters."""
    return normalised.replace(SPACE_MARK, f" {SPACE_MARK}").replace(
        f"{SPACE_MARK} ", SPACE_MARK
    )


def _piece_to_bytes(piece: Piece, is_first: bool) -> bytes:
    if piece.kind == kinds.BYTE:
        return bytes.fromhex(piece.text[3:5])
    if piece.kind in kinds.TEXT_PIECE_TYPES:
        text = piece.text.removeprefix(SPACE_MARK) if is_first else piece.text
        return text.replace(SPACE_MARK, " ").encode()
    return UNKNOWN_TEXT.encode() if piece.kind == kinds.UNKNOWN else b""


def _next_unskipped_positions(starts: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """Return the first position at or after each start that is not in the sorted ``skipped`` array."""
    n_unskipped_before_start = starts - np.searchsorted(skipped, starts)
    n_unskipped_before_skip = skipped - np.arange(len(skipped))
    return n_unskipped_before_start + np.searchsorted(
        n_unskipped_before_skip, n_unskipped_before_start, side="right"
    )


def _collapse_runs(lists: pa.ListArray, value: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``value`` within each list into one."""
    flat_values = lists.flatten().to_numpy()
    parent_indices = lists.value_parent_indices().to_numpy()
    is_repeat = (
        (flat_values[1:] == value)
        & (flat_values[:-1] == value)
        & (parent_indices[1:] == parent_indices[:-1])
    )
    drop_indices = np.flatnonzero(is_repeat) + 1
    lengths = np.bincount(np.delete(parent_indices, drop_indices), minlength=len(lists))
    return to_int_lists(lengths, np.delete(flat_values, drop_indices))
