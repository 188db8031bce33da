import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from lossbook.llm import impact_search, queries
from lossbook.llm.impact_index import ImpactIndex
from lossbook.llm.impact_search import quantise, top_k
from lossbook.llm.statements import NEAREST_VECTORS_SQL
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_table, session_conf

VECTOR_GENERATORS = {
    "dense": lambda rng: rng.normal(0, 32, (3000, 64)),
    "sparse": lambda rng: rng.pareto(1.5, (900, 200))
    * 9
    * (rng.random((900, 200)) < 0.05),
    "tied": lambda rng: rng.integers(-1, 2, (400, 3)),
    "copies": lambda rng: rng.normal(0, 32, (20, 8))[rng.geometric(0.34, 600) % 20],
    "huge": lambda rng: rng.normal(0, 1e8, (300, 8)),
    "zero": lambda rng: np.zeros((9, 4)),
    "few": lambda rng: rng.normal(0, 32, (5, 4)),
}


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = vectors @ vectors[query_id]
    ranked_ids = [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ]
    return [(vec_id, scores[vec_id]) for vec_id in ranked_ids[:k]]


def exact_top_k(vectors: dict, query_id: int, k: int) -> list[tuple[int, int]]:
    """Return the top ``k`` IDs and their scores, computed with arbitrary-precision integers."""
    scores = {
        vec_id: sum(
            int(a) * int(b) for a, b in zip(vector, vectors[query_id], strict=True)
        )
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )
    return with_own_columns(df, "vector")


def with_own_columns(df, *extra_names):
    names = ("id", "values", "hash", "shard", "band", "rank", "excess", *extra_names)
    return df.withColumns(dict.fromkeys(names, lit("own")))


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_index_matches_brute_force(shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(0)).astype(np.int64)
    ids = np.arange(len(vectors))
    results = list(ImpactIndex(ids, vectors).search(ids[:60], vectors[:60], 5))
    assert len(results) == len(ids[:60])
    for query_id, hit_ids, scores in results:
        assert [*zip(hit_ids, scores, strict=True)] == brute_force_top_k(
            vectors, query_id, 5
        )


@pytest.mark.parametrize("digits", [(9, 12), (0, 30), (0, 300)])
def test_index_is_exact_for_vectors_of_any_magnitude(digits):
    rng = np.random.default_rng(0)
    vectors = np.floor(
        rng.normal(0, 1, (400, 6)) * 10.0 ** rng.integers(*digits, (400, 1))
    )
    # These vectors differ from each other by far less than the precision lost in scaling.
    vectors[:30] = vectors[0]
    vectors[:30, 0] = rng.integers(0, 9, 30)
    ids = np.arange(400)
    vectors_by_id = dict(enumerate(vectors))
    results = list(ImpactIndex(ids, vectors).search(ids[:60], vectors[:60], 5))
    assert len(results) == 60
    for query_id, hit_ids, scores in results:
        assert [*zip(hit_ids, scores, strict=True)] == exact_top_k(
            vectors_by_id, query_id, 5
        )


def test_searches_large_magnitude_vectors_and_raises_only_if_returned_score_overflows(
    spark,
):
    large_vectors = {0: [1.0, 0.0], 1: [0.5, 0.0], 2: [1e7, 0.0], 50: [0.0, 1e7]}
    cancelling_vectors = {
        0: [1.0, 1.0],
        1: [1e30, -1e30],
        2: [-1e30, 0.0],
        3: [2.0, 0.0],
    }

    def run_top_k(vectors, k):
        vectors_df = with_own_columns(
            quantise(make_embeddings_df(spark, vectors.items()))
        )
        return sorted(
            map(
                tuple,
                top_k(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k).collect(),
            )
        )

    scaled = {
        vec_id: [256 * x for x in vector] for vec_id, vector in large_vectors.items()
    }
    expected = [
        (q, r, *hit)
        for q in (0, 50)
        for r, hit in enumerate(exact_top_k(scaled, q, 5), 1)
    ]
    assert len(expected) == 6 and run_top_k(large_vectors, 5) == expected
    assert run_top_k(cancelling_vectors, 2) == [(0, 1, 3, 2 * 256 * 256), (0, 2, 1, 0)]
    with pytest.raises(
        SparkRuntimeException, match="score of 0 and 2 does not fit a long"
    ):
        run_top_k(cancelling_vectors, 3)


def test_early_termination_skips_postings():
    vectors = VECTOR_GENERATORS["dense"](np.random.default_rng(0)).astype(np.int64)
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    list(index.search(np.arange(50), vectors[:50], 5))
    assert index.postings_read < 0.8 * 50 * np.count_nonzero(vectors)
    impacts = [abs(segment.impact) for tier in index.tiers for segment in tier.segments]
    assert impacts == sorted(impacts, reverse=True)


def test_top_k_matches_brute_force_across_shards_bands_and_batches(spark):
    vectors = VECTOR_GENERATORS["copies"](np.random.default_rng(1)).astype(np.int64)
    vectors_df = quantise(
        make_embeddings_df(spark, enumerate(vectors.tolist())), scale=1
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    with session_conf(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 500}):
        actual = top_k(
            vectors_df, queries_df, 3, shard_components=900, band_components=400
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, *hit)
        for query_id in range(0, len(vectors), 7)
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 3), start=1)
    ]


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
    ]
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [1.0, 1.0])]
    vectors_df = quantise(make_embeddings_df(spark, rows))
    actual = (
        top_k(vectors_df, vectors_df.filter("vec_id in (0, 5)"))
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256 * 257),
    ]
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()


def test_nearest_vectors_match_reference_sql(spark, large_dir):
    with duckdb.connect() as conn:
        conn.sql(f"create view embeddings as from '{large_dir}/embeddings.parquet'")
        expected = pa.table(conn.sql(NEAREST_VECTORS_SQL))
    assert_same_table(queries.nearest_vectors(spark, large_dir).toArrow(), expected)


def test_shard_indexed_in_chunks_returns_only_top_k(monkeypatch):
    monkeypatch.setattr(impact_search, "_INDEX_COMPONENTS", 100)
    vectors = np.random.default_rng(0).integers(-2, 3, (203, 4))
    ids = np.arange(203)
    shard = pa.table({"id": ids, "values": vectors.tolist(), "hash": -ids})
    expected = [
        {
            "query_id": query_id,
            "query_hash": -query_id,
            "vec_id": vec_id,
            "score": scores[vec_id],
            "excess": 0,
        }
        for query_id, scores in enumerate(vectors[:20] @ vectors.T)
        for vec_id in [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:3]
    ]
    assert impact_search._search(3, shard, shard[:20]).to_pylist() == expected
