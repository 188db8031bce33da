"""Tests for benchmark decontamination. All questions, answers and documents are synthetic."""

import re
from itertools import groupby

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm import aho_corasick, decontamination, queries
from lossbook.llm.decontamination import (
    BenchmarkShard,
    find_contamination,
    index_benchmark,
)
from lossbook.llm.statements import BENCHMARK_OVERLAPS_SQL
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, make_df

ITEMS_SCHEMA = "item_id string, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "items", "spans", "clean_text")
TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aaAb  ,\0Éé😀", " a ", " b "]), max_size=30
).map("".join)


def tokenize_with_spans(text):
    return [
        (match[0].encode().lower(), *match.span())
        for match in re.finditer("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def brute_force_overlaps(text, items, window):
    """Compute the expected overlaps by checking each item's n-grams at every word position."""
    tokens = tokenize_with_spans(text)
    hit_positions = set()
    matched_ids = set()
    words = [word for word, _, _ in tokens]
    for item_id, item_text in items:
        item_words = [word for word, _, _ in tokenize_with_spans(item_text)]
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    runs = [
        [*run]
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [{"start": tokens[run[0]][1], "stop": tokens[run[-1]][2]} for run in runs]
    clean_text = text or ""
    for span in reversed(spans):
        clean_text = clean_text[: span["start"]] + clean_text[span["stop"] :]
    values = (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        spans,
        clean_text,
    )
    return dict(zip(RESULT_COLUMNS, values, strict=True))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=12),
    st.lists(TEXT_STRATEGY, min_size=1),
    st.integers(1, 4),
)
def test_automaton_matches_brute_force(items, texts, window):
    items = [(str(i % 11), item) for i, item in enumerate(items)]
    table = pa.table(list(zip(*items, strict=True)), ["item_id", "text"])
    shard = BenchmarkShard(decontamination._build_automaton(table, window))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(aho_corasick, "_LANE", 5)
        actual = decontamination._scan_batch([shard], True, pa.array(["a", *texts])[1:])
    assert actual.to_pylist() == [
        brute_force_overlaps(text, items, window) for text in texts
    ]


def test_removes_reformatted_question_and_answer_from_original_text(spark):
    item = (7, "Which wug sleeps under the old café at noon?", "The blue one.")
    benchmark_df = make_df(spark, "item_id int, question string, answer string", [item])
    text = "Größe 😀: WHICH wug -- sleeps\nunder the OLD café? No; the blue *one*! The blue wug."
    index = index_benchmark(benchmark_df, ["question", "answer"], window=5)
    (row,) = find_contamination(
        create_documents_df(spark, [(1, text)]), index, excise=True
    ).collect()
    passages = [text[start:stop] for start, stop in row.spans]
    assert passages == ["WHICH wug -- sleeps\nunder the OLD café", "the blue *one"]
    assert (row.n_hit, row["items"], row.contaminated) == (10, ["7"], True)
    assert row.clean_text == "Größe 😀: ? No; *! The blue wug."


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_edge_cases_match_brute_force_with_one_or_many_shards(
    spark, odd_documents, shard_bytes, capsys
):
    suffix = generate_text(1, 70_000)[-300:]
    items = [
        ("10", suffix),
        ("9", suffix),
        ("9", suffix),
        ("9", "two words"),
        ("x", None),
    ]
    items += [("", "..."), (None, "ONE"), ("long", generate_text(3)), ("a", "a" * 5000)]
    benchmark_df = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items))
    index = index_benchmark(benchmark_df, shard_bytes=shard_bytes)
    result_df = find_contamination(odd_documents, index, excise=True)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (index.count > 1) == (shard_bytes == 300)
    rows = [row.asDict(True) for row in result_df.collect()]
    assert len(rows) == odd_documents.count()
    assert ["10", "9"] in [row["items"] for row in rows]
    for row in rows:
        assert {name: row[name] for name in RESULT_COLUMNS} == brute_force_overlaps(
            row["text"], items, 10
        )
        assert (row["contaminated"], row["label"]) == (row["n_hit"] > 0, "own label")


def test_empty_inputs_return_no_matches_and_zero_window_is_rejected(
    spark, no_documents
):
    empty_index = index_benchmark(make_df(spark, ITEMS_SCHEMA, []))
    (row,) = find_contamination(
        create_documents_df(spark, [(1, "a b")]), empty_index
    ).collect()
    assert (row.n_words, row.n_hit, row["items"], row.spans) == (2, 0, [], [])
    assert find_contamination(no_documents, empty_index).isEmpty()
    with pytest.raises(ValueError, match="window"):
        index_benchmark(make_df(spark, ITEMS_SCHEMA, []), window=0)


def test_benchmark_overlaps_match_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.sql(f"create view {table} as from '{small_dir}/{table}.parquet'")
        expected = pa.table(conn.sql(BENCHMARK_OVERLAPS_SQL))
    assert 0 < sum(expected["contaminated"].to_pylist()) < len(expected) / 2
    assert_same_table(queries.benchmark_overlaps(spark, small_dir).toArrow(), expected)
