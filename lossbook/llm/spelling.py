"""Group rare spellings with a frequent word at edit distance 1.

Enumerating a word's one-edit neighbours over the full alphabet is too expensive, so letters are
hashed to a reduced alphabet, which never increases edit distance. The full neighbourhood of each
reduced word is joined to the reduced vocabulary, and candidate pairs are verified on the original
words (Boytsov, "Indexing Methods for Approximate Dictionary Searching", 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    isnull,
    levenshtein,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    substr,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from lossbook.llm.frames import bind_once, whole_text
from lossbook.llm.words import lengths_to_offsets, ranges, to_utf8_buffer
from lossbook.llm.workers import apply_to_texts, iter_equal_runs
from lossbook.operators.graphs import compute_chain_positions
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import lookup
from lossbook.operators.skew import find_hot_keys_from_counts
from lossbook.storage import ScratchFolder, checkpoint, scratch_space

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Base of the polynomial hash of reduced words. It is odd, so it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Approximate number of neighbours generated per chunk.
_NEIGHBOURS_PER_CHUNK = 1 << 20
# Spark's levenshtein takes quadratic time, so longer words use a first-mismatch check instead.
_SHORT_WORD_BYTES = 200


@dataclass(frozen=True)
class ReducedAlphabet:
    """Hashes letters to the symbols 1 to ``size``, and words to a 64-bit key of their symbols.

    A neighbour's key is derived from the word's key in constant time, regardless of word length.
    Hash collisions only add candidate pairs, which are all verified.
    """

    size: int

    def keys(self, words: pa.Array) -> pa.Array:
        _, offsets, _, prefixes = self._spelled(words)
        return pa.array(prefixes[offsets[1:] - 1].view(np.int64))

    def neighbourhoods(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pair each word's key with the key of every distinct reduced word within one edit."""
        symbols, offsets, powers, prefixes = self._spelled(words)
        keys = prefixes[offsets[1:] - 1].repeat(np.diff(offsets))
        is_letter = symbols > 0
        suffixes = keys - prefixes
        previous = np.roll(symbols, 1)
        # To avoid duplicates, insert or delete only at the start of a run of equal symbols.
        deleted = prefixes + (suffixes - symbols * powers) * np.uint64(
            _HASH_BASE_INVERSE
        )
        variants = [(~is_letter, keys), (is_letter & (symbols != previous), deleted)]
        zeroed = keys - symbols * powers
        shifted = prefixes + suffixes * np.uint64(_HASH_BASE)
        for symbol in np.arange(1, self.size + 1, dtype=np.uint64):
            variants.append((is_letter & (symbols != symbol), zeroed + symbol * powers))
            variants.append((previous != symbol, shifted + symbol * powers))
        word_keys = np.concatenate([keys[mask] for mask, _ in variants])
        near_keys = np.concatenate([values[mask] for mask, values in variants])
        return word_keys.view(np.int64), near_keys.view(np.int64)

    def _spelled(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Encode words as a flat array of symbols, with a 0 terminator after each word.

        Returns the symbols, the word offsets and, for each symbol, the power of the hash base at
        its position and the hash of the prefix before it.
        """
        code_points = np.frombuffer(
            to_utf8_buffer(words)[0].decode().encode("utf-32-le"), "<u4"
        )
        hashes = (code_points + np.uint64(self.size << 32)) * np.uint64(_HASH_BASE)
        hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_BASE) >> 32
        lengths = pc.utf8_length(words).to_numpy()
        symbols = np.insert(hashes % self.size + 1, lengths.cumsum(), 0)
        offsets = lengths_to_offsets(lengths + 1)
        positions = ranges(0 * lengths, lengths + 1)
        powers = np.full(positions.max(initial=0) + 1, _HASH_BASE, np.uint64).cumprod()[
            positions
        ]
        prefix_sums = (symbols * powers).cumsum() - symbols * powers
        return (
            symbols,
            offsets,
            powers,
            prefix_sums - prefix_sums[offsets[:-1]].repeat(lengths + 1),
        )


def count_words(
    documents: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    letter: str = LATIN_LETTER,
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    A word is a maximal run of the pattern ``letter`` in the full text, with A-Z lowercased. Null
    and empty texts have no words, duplicate rows are all counted, and other columns are ignored.
    """
    runs = regexp_extract_all(
        whole_text(), lit(f"{letter}{{{max(min_length, 1)},}}+"), 0
    )
    word = translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    counts_df = (
        documents.select(explode(runs).alias("run")).groupBy(word).agg(count("*"))
    )
    return counts_df.toDF("word", "n").filter(col("n") >= min_count)


def group_spellings(
    counts_df: DataFrame, min_ratio: int = 5, symbols: int = 6, bucket_limit: int = 64
) -> DataFrame:
    """Map each word from ``count_words`` to its preferred spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours
    if they differ by one inserted, deleted or substituted code point; ``n_near`` is the number of
    neighbours. ``form`` is the most frequent neighbour, with ties broken by code-point order, if it
    is at least ``min_ratio`` times as frequent as the word; otherwise ``form`` and ``form_n`` are
    null. ``root`` is the end of the chain of forms, or the word itself if it has no form. Empty
    input gives an empty result.

    Args:
        symbols, bucket_limit: See ``find_near_words``. They have no effect on the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"min_ratio must be above 1, so that no forms go round; got {min_ratio}"
        )
    with scratch_space(counts_df.sparkSession) as scratch:
        words_df = scratch.hold(counts_df.select("word", "n"))
        sort_key = struct((-col("other_n")).alias("rarity"), "other")
        best_neighbour_df = (
            find_near_words(words_df, scratch, symbols, bucket_limit)
            .groupBy("word")
            .agg(count("*").alias("n_near"), F.min(sort_key).alias("best"))
        )
        has_form = -col("best.rarity") >= min_ratio * col("n")
        forms_df = checkpoint(
            words_df.join(best_neighbour_df, "word", "left").select(
                "word",
                when(has_form, col("best.other")).alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(has_form, -col("best.rarity")).alias("form_n"),
            )
        )
    edges_df = forms_df.select("word", "form").dropna().toDF("node", "previous")
    roots_df = compute_chain_positions(edges_df).select(
        col("node").alias("word"), "root"
    )
    return forms_df.join(roots_df, "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_words(
    words_df: DataFrame, scratch: ScratchFolder, symbols: int, bucket_limit: int
) -> DataFrame:
    """Pair each ``word`` with every ``other`` word at edit distance 1 and its count ``other_n``.

    Words with the same reduced form share a bucket. Neighbourhoods are generated once per bucket,
    so the frequency of a join key is bounded by the neighbourhood size. Buckets with more than
    ``bucket_limit`` words are deferred: their words and those of neighbouring buckets are rehashed
    with twice as many symbols until no bucket is oversized, so no pair is missed.

    Args:
        words_df: A materialized table of distinct, non-null ``word`` and ``n``.
        symbols: The size of the initial reduced alphabet.
    """
    if min(symbols, bucket_limit) < 1:
        raise ValueError("symbols and bucket_limit must be positive")
    match_dfs = []
    while True:
        alphabet = ReducedAlphabet(symbols << len(match_dfs))
        key = apply_to_texts(words_df.sparkSession, alphabet.keys, col("word"), "long")
        keyed_df = scratch.hold(words_df.select("word", "n", key.alias("key")))
        # Double the limit too, so the loop terminates even if some keys collide in every alphabet.
        buckets = _build_buckets(keyed_df, bucket_limit << len(match_dfs), scratch)
        pairs_df = scratch.hold(_compared(buckets, alphabet))
        match_dfs.append(pairs_df.filter("not is_crowded"))
        retry_df = (
            pairs_df.filter("is_crowded")
            .select(explode("keys").alias("key"))
            .distinct()
        )
        if retry_df.isEmpty():
            break
        words_df = keyed_df.join(retry_df, "key", "left_semi")

    def build_pair(one: str, other: str) -> Column:
        return struct(
            col(f"{one}.word").alias("word"),
            col(f"{other}.word").alias("other"),
            col(f"{other}.n").alias("other_n"),
        )

    both_directions = array(build_pair("ours", "theirs"), build_pair("theirs", "ours"))
    return (
        union_by_name(match_dfs)
        .select(inline(both_directions))
        .repartition("word")
        .distinct()
    )


def _build_buckets(
    keyed_df: DataFrame, limit: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each ``key`` with a representative ``word`` and ``members`` (empty if oversized)."""
    sizes = scratch.hold(keyed_df.groupBy("key").count().filter(col("count") > limit))
    flagged_df = lookup(
        keyed_df, sizes, ["key"], hot=find_hot_keys_from_counts(sizes, ["key"], "count")
    )
    member = when(isnull("count"), struct("word", "n"))
    return scratch.hold(
        flagged_df.groupBy("key").agg(
            F.min("word").alias("word"), collect_list(member).alias("members")
        )
    )


def _compared(buckets: DataFrame, alphabet: ReducedAlphabet) -> DataFrame:
    """Return verified pairs (``ours``, ``theirs``), or ``keys`` if either bucket is oversized."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].cast(pa.string())
            cost = (
                lengths_to_offsets(pc.binary_length(words).to_numpy())[:-1]
                * 2
                * alphabet.size
            )
            for start, stop in iter_equal_runs(cost // _NEIGHBOURS_PER_CHUNK):
                keys, near = alphabet.neighbourhoods(words[start:stop])
                # Edit distance is symmetric, so probe each pair of buckets in one direction only.
                yield pa.record_batch(
                    {"key": keys[keys <= near], "near": near[keys <= near]}
                )

    def select_members(key_col: str, members_col: str) -> DataFrame:
        return (
            buckets.select("key", "members")
            .toDF(key_col, members_col)
            .hint("shuffle_hash")
        )

    # The vocabulary is much smaller than its neighbourhoods, so repartition before expanding it.
    n_partitions = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = buckets.repartition(n_partitions, "key").select("word")
    candidates_df = (
        repartitioned_df.mapInArrow(generate_probes, "key long, near long")
        .join(select_members("near", "theirs"), "near")
        .join(select_members("key", "ours"), "key")
    )
    is_oversized = isnull("ours") | isnull("theirs")
    return (
        candidates_df.withColumn("ours", explode_outer("ours"))
        .withColumn("theirs", explode_outer("theirs"))
        .filter(is_oversized | _is_one_edit_apart(col("ours.word"), col("theirs.word")))
        .select(
            "ours",
            "theirs",
            is_oversized.alias("is_crowded"),
            when(is_oversized, array("key", "near")).alias("keys"),
        )
    )


def _is_one_edit_apart(one: Column, other: Column) -> Column:
    def suffixes_match(pos: Column) -> Column:
        rest = substr(one, pos + 1)
        other_rest = substr(other, pos + 1)
        return rest.isin(other_rest, substr(other, pos)) | (
            substr(one, pos) == other_rest
        )

    char_matches = zip_with(
        split(one, ""), split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    is_short = octet_length(one) <= _SHORT_WORD_BYTES
    return (one != other) & when(is_short, levenshtein(one, other, 1) == 1).otherwise(
        bind_once(array_position(char_matches, False), suffixes_match)
    )
