import numpy as np
import pytest

from lossbook.llm import block_max
from lossbook.llm.block_max import BlockMaxIndex, Rows, BlockMaxSearcher
from lossbook.llm.words import lengths_to_offsets


def build_index(counts: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(counts)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(counts)))
    return BlockMaxIndex.of(Rows(offsets, terms, counts[rows, terms]), counts.shape[1])


@pytest.mark.parametrize("block_rows", [1, 4, 64])
@pytest.mark.parametrize("first_postings", [1, 64, 1 << 20])
@pytest.mark.parametrize("spread", [0, 6, 30])
def test_search_matches_brute_force_with_ties_and_excluded_rows(
    monkeypatch, block_rows, first_postings, spread
):
    monkeypatch.setattr(block_max, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(block_max, "_FIRST_POSTINGS", first_postings)
    monkeypatch.setattr(block_max, "_CHUNK_ENTRIES", 500)
    rng = np.random.default_rng(spread)
    counts = rng.integers(1, 4, (700, 90)) * (
        rng.random((700, 90)) < 1 / np.arange(1.5, 91)
    )
    counts[570:590], counts[[0, 599]], counts[560, 0] = counts[569], 0, 70_000
    index = build_index(counts[:600])

    for excluded_rows in ([], np.arange(0, 600, 3)):
        scales = 10.0 ** (-spread * rng.random(90))
        norms = index.norms(scales)
        norms[excluded_rows] = 0
        searcher = BlockMaxSearcher(index, norms)
        vectors = (1 + np.log(counts.clip(1))) * (counts > 0) * scales
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-99)
        for query in vectors[550:]:
            cosines = vectors[:600] @ query
            terms = np.flatnonzero(query)
            cosines[excluded_rows] = 0
            ranked = np.argsort(-cosines.round(9), kind="stable")
            expected = ranked[cosines[ranked] > 0][:7]
            rows, similarities = searcher.nearest(terms, query[terms], scales[terms], 7)
            top_indices = np.lexsort((rows, -similarities))[:7]
            assert rows[top_indices].tolist() == expected.tolist()
            assert similarities[top_indices] == pytest.approx(
                cosines[expected], abs=1e-9
            )


def test_block_maxima_prune_blocks_that_query_norm_bound_cannot(monkeypatch):
    monkeypatch.setattr(block_max, "_FIRST_POSTINGS", 64)
    # Every row contains the second term once; the third term's count grows with the row index.
    counts = np.column_stack(
        [np.arange(6400) < 2, np.ones(6400), 1 + np.arange(6400)]
    ).astype(int)
    index, scales = build_index(counts), np.ones(3)
    searcher = BlockMaxSearcher(index, index.norms(scales))
    rows, similarities = searcher.nearest(
        np.arange(2), np.array([0.6, 0.8]), scales[:2], 2
    )
    assert rows[np.argsort(-similarities)[:2]].tolist() == [0, 1]
    assert (searcher.blocks_opened, searcher.blocks_closed) == (1, 99)
