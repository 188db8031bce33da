import random
import struct
from itertools import cycle, islice, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lossbook.llm import piece_model, queries
from lossbook.llm.piece_model import PieceModel
from lossbook.llm.pieces import UNKNOWN_TEXT, PieceCodec, decode_pieces, encode_pieces
from lossbook.llm.viterbi import BpeViterbi, UnigramViterbi

SYMBOLS = ["<br>", "<b", "<br><br>", "(é*)", "ababa", "▁<c>"]


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_random_model(path, algorithm: int, seed: int, extra_pieces=()) -> str:
    """Write a random SentencePiece model over a small alphabet, with tied scores that sum exactly."""
    rng = random.Random(seed)
    candidates = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product("abc▁", repeat=length)
    ]
    normal_pieces = [
        *"abc▁",
        *(piece for piece in candidates if rng.random() < 1.2 / len(piece)),
    ]
    pieces = [
        ("<unk>", 0, piece_model.UNKNOWN),
        ("<s>", 0, piece_model.CONTROL),
        *extra_pieces,
    ]
    pieces += [
        (piece, -rng.randrange(1, 60) / 4, piece_model.NORMAL)
        for piece in normal_pieces
    ]
    piece_fields = (
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for text, score, piece_type in pieces
    )
    identity_normalizer_spec = field(3, field(1, b"identity") + bytes([32, 0]))
    path.write_bytes(
        b"".join(piece_fields)
        + field(2, bytes([24, algorithm]))
        + identity_normalizer_spec
    )
    return str(path)


@pytest.fixture(scope="module")
def library(piece_model_file):
    return SentencePieceProcessor(model_file=piece_model_file)


@pytest.fixture(scope="module")
def codec(piece_model_file):
    return PieceCodec(PieceModel.load(piece_model_file))


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("seed", range(8))
def test_encode_and_decode_match_sentencepiece_on_random_models(
    tmp_path, algorithm, seed
):
    model_path = write_random_model(tmp_path / "model", algorithm, seed)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aaabbc ?", k=rng.randrange(200))) for _ in range(200)]
    texts += ["a" * 999, "ab" * 500, "??", " "]
    codec = PieceCodec(PieceModel.load(model_path))
    processor = SentencePieceProcessor(model_file=model_path)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == list(map(processor.decode, ids.to_pylist()))


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n-=.etaoinshé▁", max_size=80), max_size=5))
def test_token_ids_match_sentencepiece_on_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("search", [UnigramViterbi, BpeViterbi])
def test_emits_pieces_incrementally_from_unbounded_stream(search):
    consumed = []
    stream = (consumed.append(char) or char for char in cycle("abcab"))
    pieces = search({"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "abc": -2}).pieces(
        stream
    )
    emitted = "".join(islice(pieces, 5000))
    assert emitted == "".join(consumed[: len(emitted)])
    assert len(consumed) - len(emitted) < 12


def test_edge_case_documents_round_trip(odd_documents, piece_model_file, library):
    encoded_df = encode_pieces(odd_documents, piece_model_file, verify=True)
    rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), piece_model_file
    ).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert (row.text, row.round_trip, row.score) == (
            row.original or "",
            True,
            "own score",
        )
        assert (row.ids, row.n_tokens) == (library.encode(row.text), len(row.ids))


def test_decodes_null_special_and_out_of_range_ids(spark, piece_model_file, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1],
        [1, word_id, word_id, 2],
        [invalid_byte_id],
        [None, -1, 32_000, 0],
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    texts = [
        row.text
        for row in decode_pieces(ids_df.coalesce(1), piece_model_file).collect()
    ]
    assert texts == ["", "", "", "the the", "�", UNKNOWN_TEXT * 4]


def test_empty_input_returns_empty_output(no_documents, piece_model_file):
    assert decode_pieces(
        encode_pieces(no_documents, piece_model_file), piece_model_file
    ).isEmpty()


def make_symbol_test_case(path, algorithm: int, seed: int):
    """Return a codec, reference processor and sample texts for a model with user-defined ``SYMBOLS``."""
    extra_pieces = [(symbol, 0, piece_model.USER_DEFINED) for symbol in SYMBOLS]
    model_path = write_random_model(path, algorithm, seed, extra_pieces)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices([*"aabc <", "<c>", *SYMBOLS[:5]], k=8)) for _ in range(300)
    ]
    return (
        PieceCodec(PieceModel.load(model_path)),
        SentencePieceProcessor(model_file=model_path),
        texts,
    )


@pytest.mark.parametrize("seed", range(4))
def test_bpe_with_user_defined_pieces_matches_sentencepiece(tmp_path, seed):
    codec, processor, texts = make_symbol_test_case(
        tmp_path / "model", piece_model.BPE, seed
    )
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == list(map(processor.decode, ids.to_pylist()))


@pytest.mark.parametrize("seed", range(4))
def test_unigram_with_user_defined_pieces_matches_sentencepiece_up_to_ties(
    tmp_path, seed
):
    codec, processor, texts = make_symbol_test_case(
        tmp_path / "model", piece_model.UNIGRAM, seed
    )
    symbol_scores = {
        processor.piece_to_id(symbol): 0.1 * (len(symbol.encode()) - 1)
        for symbol in SYMBOLS
    }

    def score_paths(paths):
        return [
            sum(symbol_scores.get(id_, processor.get_score(id_)) for id_ in path)
            for path in paths
        ]

    ids = codec.encode(pa.array(texts))
    expected = processor.encode(texts)
    assert score_paths(ids.to_pylist()) == pytest.approx(
        score_paths(expected), abs=1e-9
    )
    assert codec.decode(ids).to_pylist() == list(map(processor.decode, expected))


def test_rejects_bpe_model_with_unused_pieces(tmp_path):
    extra_pieces = [("<br>", 0, piece_model.UNUSED)]
    with pytest.raises(ValueError, match="unused"):
        PieceCodec(
            PieceModel.load(
                write_random_model(tmp_path / "model", piece_model.BPE, 0, extra_pieces)
            )
        )


def test_corpus_token_ids_match_sentencepiece(spark, tiny_dir, library):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id")
    encoded = queries.piece_ids(spark, tiny_dir).toArrow().sort_by("doc_id").to_pydict()
    assert encoded["ids"] == library.encode(table["text"].to_pylist())
    assert all(encoded["round_trip"])
