import io
import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossbook.llm import queries
from lossbook.llm.elias_fano import EliasFano
from lossbook.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import edge_case_rows

WORD_TOKENIZER_PATH = queries.tokenizer_path(queries.WORD_TOKENIZER)


class TestEliasFano:
    @settings(database=None, deadline=None)
    @given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), max_size=700))
    def test_select_returns_all_values_after_round_trip(self, values):
        values.sort()
        restored = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
        assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]

    def test_encoded_offsets_are_near_minimum_size(self):
        offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
        encoded = EliasFano.encode(offsets)
        assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(1000) + 2.2
        assert np.array_equal(encoded.select(np.arange(len(offsets))), offsets)

    def test_rejects_unsorted_input_and_out_of_range_index(self):
        with pytest.raises(ValueError, match="ascending"):
            EliasFano.encode([2, 1])
        with pytest.raises(IndexError):
            EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize(
    ("file", "end_id", "id_type"),
    [(queries.WORD_TOKENIZER, 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_edge_cases_round_trip_in_order(
    spark, odd_documents, tmp_path, file, end_id, id_type
):
    output_dir = tmp_path / "token files"
    tokenizer_file = queries.tokenizer_path(file)
    manifest = write_token_files(
        odd_documents, str(output_dir), tokenizer_file, end_id, 300
    )
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    encode = Tokenizer.from_file(tokenizer_file).encode
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *encode(text or "", add_special_tokens=False).ids, end_id)
        for doc_id, text, *_ in edge_case_rows()
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]

    shard_paths = sorted(output_dir.glob("*.ids"))
    assert len(shard_paths) == manifest.count() > 2
    concatenated = np.concatenate([np.fromfile(path, id_type) for path in shard_paths])
    assert concatenated.tolist() == [token_id for row in rows for token_id in row.ids]
    last_shard = TokenShard(output_dir.as_uri(), shard_paths[-1].stem)
    assert last_shard[len(last_shard) - 1].tolist() == rows[-1].ids


def test_empty_input_commits_output_that_cannot_be_overwritten(
    spark, no_documents, tmp_path
):
    assert write_token_files(
        no_documents, str(tmp_path), WORD_TOKENIZER_PATH, 1
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, str(tmp_path), WORD_TOKENIZER_PATH, 1)


def test_offsets_and_checksums_match_tokenizer_on_corpus(spark, small_dir):
    table = (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    encodings = tokenizer.encode_batch(table["text"], add_special_tokens=False)
    ids = [np.array([*encoding.ids, queries.END_ID], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        table["doc_id"], offsets, map(len, ids), map(zlib.crc32, ids), strict=False
    )
    assert sorted(
        map(tuple, queries.token_file_offsets(spark, small_dir).collect())
    ) == [*expected]
