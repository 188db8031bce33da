"""Detect and remove passages from benchmark questions and answers in a training corpus.

The benchmark and the corpus are normalised the same way: A-Z is lowercased and only words are kept.
A word is a run of digits, letters and non-ASCII characters. Matching therefore ignores ASCII case,
punctuation and whitespace.

Every word n-gram of a benchmark item is a pattern in an Aho-Corasick automaton. The automaton scans
each text once, and its matches are mapped back to offsets in the original text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from lossbook.llm.aho_corasick import Automaton
from lossbook.llm.frames import whole_text, with_struct_fields
from lossbook.llm.shards import Arrays, ShardStore, assign_shards
from lossbook.llm.words import (
    Words,
    group_into_lists,
    lengths_to_offsets,
    find_vocabulary_indices,
    ranges,
    to_struct_array,
    to_utf8_buffer,
)
from lossbook.llm.workers import apply_to_texts, prepare_workers
from lossbook.storage import ScratchFolder

_WORD_SEPARATOR = b" "
_NORMALISATION_TABLE = b"".join(
    bytes([byte]).lower() if byte > 0x7F or bytes([byte]).isalnum() else _WORD_SEPARATOR
    for byte in range(256)
)
_CONTAMINATION_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Normalised:
    """Normalised words of a batch of texts, with byte offsets ``starts`` and ``stops`` in ``content``.

    Attributes:
        origins: The byte offset of each text in the UTF-8 buffer ``content``.
    """

    words: Words
    starts: np.ndarray
    stops: np.ndarray
    content: bytes
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Normalised":
        content, text_offsets = to_utf8_buffer(texts)
        normalised_bytes = content.translate(_NORMALISATION_TABLE)
        is_word = np.frombuffer(normalised_bytes, np.uint8) != ord(_WORD_SEPARATOR)
        continues_word = np.zeros(len(normalised_bytes) + 1, bool)
        continues_word[1:-1] = is_word[1:] & is_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word & ~continues_word[:-1])
        stops = np.flatnonzero(is_word & ~continues_word[1:]) + 1
        buffers = lengths_to_offsets(stops - starts).astype(
            np.int32
        ), normalised_bytes.translate(None, _WORD_SEPARATOR)
        tokens = pa.StringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
        tokens = tokens.dictionary_encode()
        words = Words(
            tokens.dictionary,
            tokens.indices.to_numpy(),
            starts.searchsorted(text_offsets),
        )
        return cls(words, starts, stops, content, text_offsets)

    def offsets(self, texts: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``content`` to code point offsets within their texts."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) >> 6 == 0b10
        )
        text_offsets = self.origins[texts]
        return (
            byte_offsets
            - text_offsets
            - (
                continuation_bytes.searchsorted(byte_offsets)
                - continuation_bytes.searchsorted(text_offsets)
            )
        )


class BenchmarkShard:
    """One shard of the benchmark index: its automaton, vocabulary and pattern-to-item mapping."""

    def __init__(self, arrays: Arrays) -> None:
        self._automaton = Automaton(
            *(arrays[field.name] for field in fields(Automaton))
        )
        self._vocabulary = arrays["vocabulary"]
        self._item_ids = arrays["item_ids"]
        self._ends = arrays["ends"]
        self._items = arrays["items"]

    def match(self, words: Words) -> tuple[np.ndarray, pa.Table]:
        """Return the length of the longest match ending at each word, and each text's matched items."""
        text_indices = words.owners
        n_states = len(self._automaton.edges)
        # Insert a 0 separator after each text so that matches cannot cross text boundaries.
        positions = np.arange(len(text_indices)) + text_indices
        symbols = np.zeros(len(text_indices) + len(words.bounds), np.int32)
        symbols[positions] = (
            find_vocabulary_indices(self._vocabulary, words.distinct) + 1
        )[words.codes]
        end_states = self._automaton.scan(symbols)[positions]

        matched_texts, longest_matches = np.divmod(
            np.unique(
                text_indices[end_states > 0] * n_states + end_states[end_states > 0]
            ),
            n_states,
        )
        text_item_pairs = np.zeros(0, np.int64)
        for match_indices, states in self._automaton.nested(longest_matches):
            starts, stops = (
                self._ends.searchsorted(states, side) for side in ("left", "right")
            )
            new_pairs = (
                matched_texts[match_indices].repeat(stops - starts) << 32
                | self._items[ranges(starts, stops - starts)]
            )
            text_item_pairs = np.union1d(text_item_pairs, new_pairs)
        matched_items = pa.table(
            {
                "text": text_item_pairs >> 32,
                "item": self._item_ids.take(text_item_pairs & 0xFFFFFFFF),
            }
        )
        return self._automaton.depths[end_states], matched_items


def index_benchmark(
    benchmark: DataFrame,
    columns: Sequence[str] = ("text",),
    window: int = 10,
    shard_bytes: int = 4 << 20,
) -> ShardStore[BenchmarkShard]:
    """Build a benchmark's automaton and store it in a session-scoped scratch directory.

    A text with fewer than ``window`` words produces a single pattern, and a text that is null or
    has no words produces none. An item may span several rows or be duplicated. Items with a null
    ``item_id`` are matched but not listed in the results. An empty benchmark matches nothing, and
    other columns are ignored.

    Args:
        columns: The text columns of an item, such as question and answer. N-grams never span columns.
        shard_bytes: The text size above which the automaton is built and stored in multiple shards,
            to limit task memory. The corpus is still read once, and the result is the same.
    """
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    prepare_workers(benchmark.sparkSession)
    texts = explode(array(*map(whole_text, columns))).alias("text")
    items_df = benchmark.select(col("item_id").cast("string"), texts).distinct()
    sharded_df, n_shards = assign_shards(items_df, shard_bytes)
    shard_store = ShardStore(
        ScratchFolder(benchmark.sparkSession).qualified(), n_shards, BenchmarkShard
    )

    def write_shard(shard: pa.Table) -> pa.Table:
        shard_store.write(shard["shard"][0].as_py(), _build_automaton(shard, window))
        return shard.select(["shard"])[:1]

    sharded_df.groupBy("shard").applyInArrow(write_shard, "shard long").count()
    return shard_store


def find_contamination(
    documents_df: DataFrame, benchmark: ShardStore[BenchmarkShard], excise: bool = False
) -> DataFrame:
    """Match each full text against an ``index_benchmark`` index and add contamination columns.

    * ``n_words`` and ``n_hit``: the total word count and the number of words in a matched n-gram;
    * ``items``: the distinct IDs of the matched benchmark items, sorted as strings;
    * ``spans``: the ``start`` and exclusive ``stop`` of each run of matched words, as 0-based code
      point offsets into the original text;
    * ``contaminated``: whether any word matched.

    A null or empty text has no words. Rows are scanned independently, without a shuffle, so
    duplicate rows get identical results. Existing columns with these names are overwritten, and
    empty input gives empty output.

    Args:
        excise: Also add ``clean_text``, the original text with only the matched spans removed.
    """
    result_schema = _CONTAMINATION_SCHEMA + (", clean_text string" if excise else "")
    scan_fn = partial(_scan_batch, benchmark, excise)
    result_struct = apply_to_texts(
        documents_df.sparkSession, scan_fn, whole_text(), result_schema
    )
    return with_struct_fields(documents_df, result_struct).withColumn(
        "contaminated", col("n_hit") > 0
    )


def _build_automaton(items: pa.Table, window: int) -> Arrays:
    words = Normalised.of(items["text"].cast(pa.string()).combine_chunks()).words
    ngram_lengths = np.minimum(words.counts, window)
    ngram_counts = (words.counts - ngram_lengths + 1) * (ngram_lengths > 0)
    starts = ranges(words.bounds[:-1], ngram_counts)
    item_indices = np.arange(len(items)).repeat(ngram_counts)
    automaton, end_states = Automaton.of(
        words.codes + 1, starts, ngram_lengths[item_indices]
    )
    end_states, item_indices = np.divmod(
        np.unique(end_states * len(items) + item_indices), len(items)
    )
    item_ids = items["item_id"].cast(pa.string()).combine_chunks()
    lookup_arrays = {
        "vocabulary": words.distinct,
        "item_ids": item_ids,
        "ends": end_states,
        "items": item_indices,
    }
    return vars(automaton) | lookup_arrays


def _scan_batch(
    benchmark: ShardStore[BenchmarkShard], excise: bool, texts: pa.Array
) -> pa.StructArray:
    normalised = Normalised.of(texts)
    words = normalised.words
    match_lengths = np.zeros(len(words.codes), np.int64)
    item_tables = [pa.schema({"text": pa.int64(), "item": pa.string()}).empty_table()]
    for shard in benchmark:
        shard_lengths, shard_items = shard.match(words)
        np.maximum(match_lengths, shard_lengths, out=match_lengths)
        item_tables.append(shard_items.drop_null())
    matched_items = (
        pa.concat_tables(item_tables).group_by(["text", "item"], False).aggregate([])
    )
    matched_items = matched_items.sort_by(
        [("text", "ascending"), ("item", "ascending")]
    )

    text_indices, first_words, last_words = _merge_match_windows(words, match_lengths)
    spans = to_struct_array(
        start=normalised.offsets(text_indices, normalised.starts[first_words]),
        stop=normalised.offsets(text_indices, normalised.stops[last_words]),
    )
    item_ids = matched_items["item"].combine_chunks()
    result_fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(
            text_indices, last_words - first_words + 1, len(texts)
        ).astype(np.int64),
        "items": group_into_lists(
            len(texts), matched_items["text"].to_numpy(), item_ids
        ),
        "spans": group_into_lists(len(texts), text_indices, spans),
    }
    if excise:
        result_fields["clean_text"] = _remove_spans(texts, result_fields["spans"])
    return to_struct_array(**result_fields)


def _merge_match_windows(
    words: Words, match_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches; return each span's text, first and last word indices."""
    last_words = np.flatnonzero(match_lengths)
    first_words = np.minimum.accumulate(
        (last_words - match_lengths[last_words] + 1)[::-1]
    )[::-1]
    text_indices = words.bounds.searchsorted(last_words, "right") - 1
    is_boundary = np.ones(len(last_words) + 1, bool)
    is_boundary[1:-1] = (first_words[1:] > last_words[:-1] + 1) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_boundary[1:]],
        first_words[is_boundary[:-1]],
        last_words[is_boundary[1:]],
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    def clean_text(text: str, text_spans: list[dict]) -> str:
        boundaries = [0, *chain.from_iterable(map(dict.values, text_spans)), len(text)]
        return "".join(
            text[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
        )

    has_spans = pc.greater(spans.value_lengths(), 0)
    cleaned_texts = map(
        clean_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, pa.string()))
