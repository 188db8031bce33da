import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from lossbook.llm import frames, queries
from lossbook.llm.simhash import (
    build_spanning_edges,
    covering_masks,
    drop_near_duplicates,
    assign_simhash_components,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import make_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        frames.WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes, strict=True)
    )
    return int("0" + "".join(majority_bits), 2)


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_radius(fingerprints, radius: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (id_ for id_, other_fp in docs_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits_within_radius(radius):
    masks = covering_masks(0, radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert min(mask.bit_count() for mask in masks) >= 32
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert not all(mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(0, 2048), (2, 2048), (2, 2), (3, 40)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, radius, bucket_limit):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    for bit_positions in ([*range(64)], [0, 7, 14, 21, 28, 35, 42, 49, 56, 63]):
        fp = rng.getrandbits(64)
        for _ in range(150):
            fp ^= sum(
                1 << bit
                for bit in rng.sample(bit_positions, rng.randint(1, radius + 1))
            )
            fingerprints.add(fp - 2**63)
    fingerprints_df = make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = build_spanning_edges(fingerprints_df, radius, bucket_limit).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_edge_case_components_match_reference(odd_documents):
    actual = assign_simhash_components(odd_documents).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == reference_duplicate_groups(edge_case_rows())


def test_corpus_components_match_reference(spark, small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    actual = queries.simhash_components(spark, small_dir).collect()
    expected = reference_duplicate_groups(
        zip(documents["doc_id"], documents["text"], strict=True)
    )
    assert sorted(actual) == sorted(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )


def test_incremental_edits_are_grouped_transitively_beyond_radius(spark):
    words = generate_text(0, 2500).split()
    rows = [(100 - step, " ".join(words[: 2500 - step])) for step in range(100)]
    actual = assign_simhash_components(create_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == reference_duplicate_groups(rows)
    component_fingerprints = {
        row.fingerprint for row in actual if row.component_id == 1
    }
    assert len(find_pairs_within_radius(component_fingerprints, 2)) < len(
        find_pairs_within_radius(component_fingerprints, 64)
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_full_row_per_component(
    odd_documents, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    blank_rows = [row for row in edge_case_rows() if not (row[1] or "").strip()]
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        {*edge_case_rows()} - {*blank_rows[1:]}
    )


def test_deduplicates_corpus_skewed_to_one_text(spark):
    original = generate_text(0, 3000)
    duplicates = [
        (n, original.upper() if n % 2 else f"{original} {n % 7}")
        for n in range(100, 200)
    ]
    documents_df = create_documents_df(
        spark, [*duplicates, *((n, generate_text(n)) for n in range(200, 400))]
    )
    rows = drop_near_duplicates(documents_df).select("doc_id").collect()
    assert sorted(row.doc_id for row in rows) == [100, *range(200, 400)]


def test_empty_input_returns_no_components(no_documents):
    assert assign_simhash_components(no_documents).isEmpty()
