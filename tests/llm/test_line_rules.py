import random
import re
from collections import Counter

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from lossbook.llm import queries
from lossbook.llm.frames import WORD_PATTERN
from lossbook.llm.line_rules import METRIC_COLUMNS, clean_lines
from lossbook.llm.statements import TEXT_MEASURES_SQL
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_table


def reference_text_metrics(text: str) -> list[int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated_positions),
    ]


def make_sentence(n_words: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n_words)) + "."


def collect_cleaned_documents(spark, texts):
    return (
        clean_lines(create_documents_df(spark, [*enumerate(texts)]))
        .orderBy("doc_id")
        .collect()
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(
    spark, odd_documents
):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b\t", "#\r\n", "\n"]
    repetitive_rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    documents_df = odd_documents.unionByName(
        create_documents_df(spark, repetitive_rows), allowMissingColumns=True
    )
    rows = clean_lines(documents_df).collect()
    assert len(rows) == documents_df.count()
    for row in rows:
        assert [row[name] for name in METRIC_COLUMNS] == reference_text_metrics(
            row.text or ""
        )
        assert not (row.kept and row.base_failed)


def test_removed_lines_are_attributed_to_first_failed_rule(spark):
    # Build a synthetic web page.
    body = [
        make_sentence(70),
        "",
        "“Quoted, and well ended!”",
        f"{make_sentence(30, 70)} a trailing remark",
    ]
    navigation = ["Home | News | Our privacy policy", "  Back to top. "]
    boilerplate = ["This site uses COOKIES."]
    punctuation = ["A heading", "WIN!! NOW!! for free."]
    page = "\n".join([*navigation, *body[:2], *boilerplate, *body[2:], *punctuation])
    (row,) = collect_cleaned_documents(spark, [page])
    assert row.clean_text == "\n".join(body)
    assert (row.n_navigation, row.n_boilerplate, row.n_punctuation) == (2, 1, 2)
    assert row.kept and row.lost_share == pytest.approx(20 / 127)


def test_keeps_documents_exactly_at_threshold(spark):
    def make_text_with_invalid_line(n_removed_words):
        return f"{make_sentence(100 - n_removed_words)}\n{make_sentence(n_removed_words, 100)[:-1]}"

    def make_repetitive_text(n_words):
        return f"{make_sentence(15)} {make_sentence(15)} {make_sentence(n_words - 30, 100)}"

    texts = [
        make_sentence(20),
        make_sentence(19),
        make_text_with_invalid_line(40),
        make_text_with_invalid_line(41),
        make_repetitive_text(100),
        make_repetitive_text(99),
    ]
    rows = collect_cleaned_documents(spark, texts)
    assert [row.kept for row in rows] == [True, False] * 3
    assert [row.base_failed for row in rows] == [False, True, False, False, False, True]


def test_filter_evaluates_rules_once_without_python_udf_or_shuffle(
    no_documents, capsys
):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    filtered_df = clean_lines(no_documents).where("kept and lost_share < 0.1")
    assert not re.search("Python|Arrow|Exchange", get_plan(filtered_df))
    assert get_plan(filtered_df).count("split(") == 1
    assert filtered_df.isEmpty()


def test_corpus_results_match_reference_sql_and_labels(spark, small_dir):
    actual = queries.line_cleaning(spark, small_dir).toArrow()
    with duckdb.connect() as conn:
        conn.sql(f"create view documents as from '{small_dir}/documents.parquet'")
        expected = pa.table(conn.sql(TEXT_MEASURES_SQL))
    assert_same_table(actual.select(expected.column_names), expected)

    labelled_pdf = actual.to_pandas().merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert (
        labelled_pdf.kept[
            (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
        ].mean()
        > 0.99
    )
    assert not labelled_pdf.kept[labelled_pdf.quality == 0].any()


def test_removes_navigation_and_boilerplate_in_all_four_languages(spark):
    boilerplate = [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits RÉSERVÉS.",
    ]
    boilerplate += ["Todos los derechos reservados."]
    navigation = ["Next page.", "Nächste Seite.", "S'inscrire!", "Leer más..."]
    text = "\n".join([*navigation, generate_text(1), *boilerplate])
    (row,) = clean_lines(create_documents_df(spark, [(1, text)])).collect()
    assert (row.n_navigation, row.n_boilerplate, row.clean_text) == (
        4,
        4,
        generate_text(1),
    )
