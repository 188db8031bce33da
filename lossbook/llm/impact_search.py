"""Exact top-k search by inner product, over impact-ordered shards of an integer vector table."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lossbook.llm.impact_index import ImpactIndex, has_large_norm
from lossbook.llm.workers import prepare_workers

# A score that overflows a long is stored as 0 with ``excess`` 1 or -1, ranking it first or last.
_HIT_COLUMNS = ("query_id", "query_hash", "vec_id", "score", "excess")
_MAX_ACCUMULATORS = 1 << 20
# A shard is indexed sequentially in chunks of about this many vector components.
_INDEX_COMPONENTS = 1 << 19
# Approximate memory overhead per row, measured in vector components.
_ROW_OVERHEAD_COMPONENTS = 8


def quantise(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Components are doubles, which represent these integers exactly at any magnitude. Rows are
    dropped if the id or the vector is null, or if any ``scale * x`` is null or not finite.
    """

    def floor_as_double(x: Column) -> Column:
        return when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)

    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: F.abs(x) < math.inf)
    valid_df = embeddings_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("long"), transform(scaled, floor_as_double).alias("vector")
    )


def top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    shard_components: int = 1 << 22,
    band_components: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with the same id as the query are excluded, and ties are broken by the smaller id. A query
    with fewer than ``k`` candidates returns all of them, so an empty table gives no rows. Duplicate
    rows count once. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.

    Vectors of any magnitude are supported, and their products are exact. The search fails only if
    a returned score would overflow a long, in which case the error names the two vectors.

    Rows are hash-partitioned into shards and queries into bands, so identical vectors do not cause
    skew. A task searches one shard for one band and emits only its top k. Each side is replicated
    once per partition of the other, so once every task has a shard, the shard size grows instead
    of the shard count, up to the size of a band.

    Args:
        vectors_df, queries_df: Outputs of ``quantise``.
        shard_components, band_components: Approximate maximum number of vector components that one
            search holds from each side. They do not affect the result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    spark = vectors_df.sparkSession
    prepare_workers(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_components = _count_components(vectors_df)
    n_shards = math.ceil(
        max(
            n_components / shard_components,
            min(n_components / _INDEX_COMPONENTS, n_partitions),
        )
    )
    n_bands = math.ceil(_count_components(queries_df) / band_components)
    vectors_df = _assign_partitions(vectors_df, "shard", n_shards)
    queries_df = _assign_partitions(queries_df, "band", n_bands)
    n_tasks = min(4 * n_shards * n_bands, n_partitions)

    def replicate_and_group(df: DataFrame, partition_col: str, n_replicas: int):
        replicated_df = df.withColumn(
            partition_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated_df.repartition(n_tasks, "shard", "band").groupBy(
            "shard", "band"
        )

    cogrouped = replicate_and_group(vectors_df, "band", n_bands).cogroup(
        replicate_and_group(queries_df, "shard", n_shards)
    )
    hits_df = cogrouped.applyInArrow(
        partial(_search, k), ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    query_window = Window.partitionBy("query_id", "query_hash")
    rank = row_number().over(
        query_window.orderBy(desc("excess"), desc("score"), "vec_id")
    )
    error_message = format_string(
        "the score of %d and %d does not fit a long", "query_id", "vec_id"
    )
    score = when(col("excess") == 0, col("score")).otherwise(raise_error(error_message))
    top_hits_df = hits_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_hits_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _count_components(df: DataFrame) -> int:
    return df.agg(F.sum(size("vector") + _ROW_OVERHEAD_COMPONENTS)).first()[0] or 1


def _assign_partitions(df: DataFrame, name: str, n_partitions: int) -> DataFrame:
    """Deduplicate the rows and add their hash partition id as column ``name``."""
    # Alias the columns to avoid ambiguous references when both sides come from the same table.
    distinct_df = df.select(
        col("vec_id").alias("id"), col("vector").alias("values")
    ).distinct()
    hashed_df = distinct_df.withColumn("hash", xxhash64("id", "values"))
    return hashed_df.withColumn(name, pmod("hash", lit(n_partitions)).cast("int"))


def _search(k: int, shard: pa.Table, band: pa.Table) -> pa.Table:
    top_hits = np.zeros((len(_HIT_COLUMNS), 0), np.int64)
    if len(shard) and len(band):
        shard = shard.sort_by("id")
        n_dims = max(
            pc.max(pc.list_value_length(table["values"])).as_py()
            for table in (shard, band)
        )
        queries = _to_matrix(band, n_dims)
        chunk_size = math.ceil(
            len(shard) / max(round(len(shard) * n_dims / _INDEX_COMPONENTS), 1)
        )
        for start in range(0, len(shard), chunk_size):
            chunk = shard[start : start + chunk_size]
            ids = chunk["id"].to_numpy()
            vectors = _to_matrix(chunk, n_dims)
            for norm_group in _split_by_norm(vectors):
                index = ImpactIndex(ids[norm_group], vectors[norm_group])
                top_hits = _select_top_hits(
                    np.concatenate(
                        [top_hits, *_search_index(index, band, queries, k)], axis=1
                    ),
                    k,
                )
    return pa.table(list(top_hits), _HIT_COLUMNS)


def _search_index(
    index: ImpactIndex, band: pa.Table, queries: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top k in one index, as an array with one row per ``_HIT_COLUMNS`` entry."""
    ids = band["id"].to_numpy()
    hashes = band["hash"].to_numpy()
    batch_size = max(_MAX_ACCUMULATORS // len(index.ids), 1)
    for norm_group in _split_by_norm(queries):
        for batch in np.split(
            norm_group, range(batch_size, len(norm_group), batch_size)
        ):
            for query_idx, vec_ids, scores in index.search(
                ids[batch], queries[batch], k
            ):
                row_idx = batch[query_idx]
                overflow_sign = 1 * (scores >= 2**63) - (scores < -(2**63))
                int64_scores = np.where(overflow_sign == 0, scores, 0).astype(np.int64)
                yield np.stack(
                    np.broadcast_arrays(
                        ids[row_idx],
                        hashes[row_idx],
                        vec_ids,
                        int64_scores,
                        overflow_sign,
                    )
                )


def _split_by_norm(vectors: np.ndarray) -> list[np.ndarray]:
    """Group row indices to isolate large-norm vectors, which would coarsen every row's impacts."""
    is_large = has_large_norm(vectors)
    return [np.flatnonzero(is_large == flag) for flag in np.unique(is_large)]


def _select_top_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits for each query."""
    query_ids, query_hashes, vec_ids, scores, overflow_sign = hits
    hits = hits[
        :, np.lexsort((vec_ids, ~scores, -overflow_sign, query_hashes, query_ids))
    ]
    is_outside_top_k = np.zeros(hits.shape[1], bool)
    is_outside_top_k[k:] = (hits[:2, k:] == hits[:2, :-k]).all(axis=0)
    return hits.compress(~is_outside_top_k, axis=1)


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    vectors = table["values"].combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), n_dims), components.dtype)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix
