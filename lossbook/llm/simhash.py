"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Unlike banding on random bits, a covering family of masks finds every pair within the Hamming
radius (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). Only fingerprints are
shuffled, and they are deduplicated first, so a group of exact duplicates costs a single row.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lossbook.llm.frames import whole_text, join_group_values
from lossbook.llm.words import lengths_to_offsets
from lossbook.llm.workers import apply_to_texts, prepare_workers
from lossbook.operators.graphs import connected_components
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import find_hot_keys_if_large, lookup
from lossbook.storage import checkpoint, scratch_space

HASH_SEED = 42
MAX_RADIUS = 6

_SHINGLE_BATCH_SIZE = 1 << 16


def assign_simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. The
    component id is the smallest ``doc_id`` in the row's connected component, including its own.

    Null or blank text has fingerprint zero and is matched like any other text. Duplicate rows
    each produce an output row. Rows with a null id are matched too, but a component's id is null
    only if all of its ids are null. Other columns are ignored, and empty input gives empty output.

    Args:
        bucket_limit: See ``build_spanning_edges``. Does not affect the result.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _select_representatives(fingerprints, max_distance, bucket_limit)
    joined_df = join_group_values(fingerprints, col("fingerprint"), representatives)
    component_id = coalesce("leader.doc_id", "identity.doc_id").alias("component_id")
    return joined_df.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Keep one row, with all its columns, per ``assign_simhash_components`` component.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of
    the text, then by the remaining columns cast to string.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = _select_representatives(fingerprints, max_distance, bucket_limit)
    members_df = join_group_values(
        fingerprints, col("fingerprint"), representatives
    ).filter("leader is not null")
    duplicate_keys = checkpoint(
        members_df.groupBy(col("identity").alias("key"))
        .agg(
            count("*").alias("n_rows"),
            expr("bool_or(identity = leader)").alias("leads"),
        )
        .filter("not leads or n_rows > 1")
    )
    keyed_df = documents.select(
        struct("*").alias("document"), _row_identity().alias("identity")
    )
    flagged_df = join_group_values(keyed_df, col("identity"), duplicate_keys)
    deduplicated_df = flagged_df.filter("leads is null").select("document")
    if not duplicate_keys.filter("leads").isEmpty():
        first_document = min_by("document", col("document").cast("string")).alias(
            "document"
        )
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("leads")
            .groupBy("identity")
            .agg(first_document)
            .select("document")
        )
    return deduplicated_df.select("document.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text. A bit is set if over half of the shingle hashes set it.

    Shingles are word n-grams, ASCII-lowercased, joined with spaces and hashed with XXH64.
    Repeated shingles count each time. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, n_shingles)
        shifted_words = (words[start + shift : stop + shift] for shift in range(width))
        shingles = map(b" ".join, zip(*shifted_words, strict=True))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", stop - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


@cache
def covering_masks(fixed: int, radius: int) -> tuple[int, ...]:
    """Return masks extending ``fixed`` such that any ``radius`` free bits are all unset in one.

    Each free bit is assigned a non-zero code of ``radius + 1`` bits, and mask ``v`` includes the
    bits whose code has an odd dot product with ``v``. For any ``radius`` codes, some non-zero
    ``v`` is orthogonal to all of them. Masks are unsigned.
    """
    codes = range(1, 2 << radius)
    free_bits = [bit for bit in range(64) if not fixed >> bit & 1]
    bit_codes = [(bit, codes[i % len(codes)]) for i, bit in enumerate(free_bits)]
    return tuple(
        fixed | sum(1 << bit for bit, code in bit_codes if (code & v).bit_count() % 2)
        for v in codes
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_limit: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same components as the near-duplicate graph.

    Fingerprints that are equal under a mask share a bucket. Each bucket emits a spanning forest
    of its near-duplicate pairs rather than every pair. A bucket larger than ``bucket_limit`` is
    not collected. Instead, it is split with covering masks over its remaining bits until it fits
    or too few bits remain for it to be large. The output may contain duplicates, since several
    buckets can emit the same edge.

    Args:
        fingerprints: Materialised DataFrame with a ``fingerprint`` column of distinct values.
    """
    if not 0 <= max_distance <= MAX_RADIUS:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_RADIUS}, got {max_distance}"
        )
    prepare_workers(fingerprints.sparkSession)
    refine_buckets = partial(_refine_buckets, radius=max_distance)
    build_forests = partial(_build_spanning_forests, radius=max_distance)
    bucket_key = struct(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits")
    )
    can_split = 64 - bit_count("key.mask") > max_distance

    def build_bucket_edges(masked_df: DataFrame) -> DataFrame:
        buckets = masked_df.groupBy(bucket_key).agg(
            collect_set("fingerprint").alias("members")
        )
        candidate_buckets = buckets.select("members").filter(size("members") > 1)
        return candidate_buckets.mapInArrow(build_forests, "one long, other long")

    masks = np.array(covering_masks(0, max_distance), np.uint64).view(np.int64).tolist()
    exploded_mask = explode(lit(masks).cast("array<long>")).alias("mask")
    masked_df, edge_dfs = fingerprints.select("fingerprint", exploded_mask), []
    while True:
        bucket_sizes = masked_df.groupBy(bucket_key.alias("key")).agg(
            count("*").alias("n_rows")
        )
        oversized_buckets = checkpoint(
            bucket_sizes.filter((col("n_rows") > bucket_limit) & can_split)
        )
        if oversized_buckets.isEmpty():
            return union_by_name([*edge_dfs, build_bucket_edges(masked_df)])
        flagged_df = join_group_values(
            masked_df, bucket_key, oversized_buckets.withColumn("full", lit(True))
        )
        edge_dfs.append(build_bucket_edges(flagged_df.filter("full is null")))
        pending_df = checkpoint(flagged_df.filter("full").drop("full").distinct())
        masked_df = pending_df.mapInArrow(refine_buckets, "fingerprint long, mask long")


def _row_identity() -> Column:
    """Return a struct that identifies a row and sorts preferred rows first."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")
    kernel = partial(_fingerprint_batch, shingle_words)
    fingerprint_col = apply_to_texts(
        documents.sparkSession, kernel, whole_text(), "long"
    )
    return checkpoint(
        documents.select(
            _row_identity().alias("identity"), fingerprint_col.alias("fingerprint")
        )
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [fingerprint(text, shingle_words) for text in encoded_texts], pa.int64()
    )


def _select_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Map each fingerprint to its component's representative row, omitting single-row components."""
    with scratch_space(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = scratch.hold(
            fingerprints.groupBy("fingerprint").agg(
                F.min("identity").alias("first"), count("*").alias("n_rows")
            )
        )
        components = connected_components(
            build_spanning_edges(distinct_fingerprints, max_distance, bucket_limit)
        )
        roots = components.select(col("root").alias("node"), "root").distinct()
        nodes = components.unionByName(roots).withColumnRenamed("node", "fingerprint")
        members_df = scratch.hold(
            lookup(distinct_fingerprints, nodes, ["fingerprint"])
            .filter("root is not null or n_rows > 1")
            .withColumn("root", coalesce("root", "fingerprint"))
        )
        representatives = members_df.groupBy("root").agg(F.min("first").alias("leader"))
        joined_df = lookup(
            members_df,
            representatives,
            ["root"],
            hot=find_hot_keys_if_large(members_df, ["root"]),
        )
        return checkpoint(
            joined_df.select(col("fingerprint").alias("key"), "n_rows", "leader")
        )


def _refine_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once for every mask that refines its current mask."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy().view(np.uint64)
        for fixed in np.unique(masks):
            members = fingerprints[masks == fixed]
            for mask in _splitting_masks(int(fixed), radius):
                repeated_mask = np.full(len(members), mask, np.uint64).view(np.int64)
                yield pa.record_batch({"fingerprint": members, "mask": repeated_mask})


def _splitting_masks(fixed: int, radius: int) -> set[int]:
    """Return covering masks that each add at least one bit. Requires over ``radius`` free bits.

    If there are too few free bits for the codes, they are partitioned into ``radius + 1`` disjoint
    groups instead, which also gives a covering family.
    """
    masks = set(covering_masks(fixed, radius))
    if fixed not in masks:
        return masks
    free_bit_masks = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    return {
        fixed | sum(free_bit_masks[group :: radius + 1]) for group in range(radius + 1)
    }


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each bucket member to the smallest one reachable within that bucket."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sources, targets = [], []
        for start, stop in pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            unvisited = np.sort(fingerprints[start:stop])
            while len(unvisited) > 1:
                component = [unvisited[0]]
                unvisited = unvisited[1:]
                for member in component:
                    within_radius = (
                        np.bitwise_count((unvisited ^ member).view(np.uint64)) <= radius
                    )
                    component += list(unvisited[within_radius])
                    unvisited = unvisited[~within_radius]
                sources += component[1:]
                targets += component[:1] * (len(component) - 1)
        yield pa.record_batch(
            {"one": np.array(sources, "i8"), "other": np.array(targets, "i8")}
        )
