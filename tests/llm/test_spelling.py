"""Tests for spelling variant grouping. The test words are fictitious and intentionally misspelled."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from lossbook.llm import spelling
from lossbook.llm.spelling import ReducedAlphabet, group_spellings, count_words
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import make_df

WORD_COUNTS_SCHEMA = "word string, n long"


def generate_single_edits(word, letters):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {head + tail[1:] for head, tail in splits}
    edits |= {
        head + c + tail[skip:]
        for head, tail in splits
        for c in letters
        for skip in (0, 1)
    }
    return edits - {word}


def brute_force_groups(counts):
    """Compute the expected groups by enumerating each word's single edits over the full alphabet."""
    letters = set("".join(counts))
    corrections = {}
    neighbour_counts = {}
    for word, n in counts.items():
        neighbours = generate_single_edits(word, letters) & counts.keys()
        best = min(
            neighbours,
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        corrections[word], neighbour_counts[word] = (
            best if best and counts[best] >= 5 * n else None
        ), len(neighbours)

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            word,
            corrections[word],
            find_root(word),
            n,
            neighbour_counts[word],
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    )


def collect_spelling_groups(counts_df, **options):
    return sorted(map(tuple, group_spellings(counts_df, **options).collect()))


@pytest.mark.parametrize("size", [1, 2, 6])
def test_neighbourhood_contains_each_key_within_one_edit_exactly_once(size):
    alphabet = ReducedAlphabet(size)
    letters = [*map(chr, range(97, 400)), "😀"]
    for word in ("", "a", "aab", "wüg😀gle"):
        word_keys, neighbour_keys = alphabet.neighbourhoods(
            pa.array(["before", word])[1:]
        )
        expected = alphabet.keys(
            pa.array([word, *generate_single_edits(word, letters)])
        ).to_pylist()
        assert set(word_keys) == {expected[0]}
        assert sorted(neighbour_keys) == sorted(set(expected))


@pytest.mark.parametrize("short_bytes", [0, 100])
def test_edit_distance_check_is_consistent_for_short_and_long_words(
    spark, monkeypatch, short_bytes
):
    monkeypatch.setattr(spelling, "_SHORT_WORD_BYTES", short_bytes)
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("aé😀", repeat=length)
    ]
    pairs_df = make_df(spark, "one string, other string", [*product(words, repeat=2)])
    matched_pairs = pairs_df.filter(
        spelling._is_one_edit_apart(pairs_df.one, pairs_df.other)
    ).collect()
    assert {*matched_pairs} == {
        (a, b) for a in words for b in generate_single_edits(a, "aé😀") if b in words
    }


def test_resolves_corrections_to_root_and_breaks_ties_by_code_point(spark):
    long_word = "wug" * 7000
    counts = {
        "wuggles": 125,
        "Wuggle": 25,
        "wugglé": 5,
        "wuglge": 5,
        "wugle": 9,
        "wugglex": 4,
    }
    counts |= {"blickÿ": 30, "blickz": 30, "blickÀ": 6, long_word: 25, long_word[1:]: 5}
    rows = [
        (1, f"{word}, 1{word}-" * (n // 2) + word * (n % 2))
        for word, n in counts.items()
    ]
    assert collect_spelling_groups(count_words(create_documents_df(spark, rows))) == [
        ("blickz", None, "blickz", 30, 2, None),
        ("blickÀ", "blickz", "blickz", 6, 2, 30),
        ("blickÿ", None, "blickÿ", 30, 2, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
        ("wuggle", "wuggles", "wuggles", 25, 2, 125),
        ("wuggles", None, "wuggles", 125, 1, None),
        ("wugglé", "wuggle", "wuggles", 5, 1, 25),
        ("wuglge", None, "wuglge", 5, 0, None),
        (long_word, None, long_word, 25, 1, None),
    ]


def test_splits_oversized_buckets_without_losing_pairs(spark, monkeypatch):
    rng = random.Random(0)
    max_bucket_sizes = []
    original_compared = spelling._compared
    words = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abé漢😀ÿ", repeat=length)
    ]
    counts = {word: int(rng.paretovariate(0.4)) for word in rng.sample(words, 700)}

    def spy_compared(buckets, alphabet):
        max_bucket_sizes.append(buckets.selectExpr("max(size(members))").first()[0])
        return original_compared(buckets, alphabet)

    monkeypatch.setattr(spelling, "_compared", spy_compared)
    actual = collect_spelling_groups(
        make_df(spark, WORD_COUNTS_SCHEMA, [*counts.items()]), symbols=3, bucket_limit=8
    )
    assert actual == brute_force_groups(counts)
    assert len(max_bucket_sizes) > 1 and all(
        size <= 8 << level for level, size in enumerate(max_bucket_sizes)
    )


def test_counts_whole_words_in_edge_case_documents(odd_documents):
    words = (
        word
        for row in edge_case_rows()
        for word in re.findall("[A-Za-zÀ-ÿ]+", row[1] or "")
    )
    expected = Counter(
        word.encode().lower().decode() for word in words if len(word) >= 6
    )
    assert dict(count_words(odd_documents, min_count=1).collect()) == expected


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(no_documents):
    assert collect_spelling_groups(count_words(no_documents)) == []
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(count_words(no_documents), min_ratio=1)
