import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lossbook.llm import queries
from lossbook.llm.mixing import (
    Marginal,
    sample_mixture,
    build_mix_report,
    rake,
    word_count,
)
from lossbook.storage import checkpoint
from tests.llm.corpus import create_documents_df
from tests.support import texts

TARGET_WEIGHTS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 0.25, "1": 0.25, "2": 0.5},
}
MARGINALS = [Marginal(name, weights) for name, weights in TARGET_WEIGHTS.items()]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed to one source, with language and token count correlated with source."""
    return checkpoint(
        spark.range(60_000).selectExpr(
            "id doc_id",
            "'' text",
            "case when id % 10 < 7 then 'web' when id % 10 < 9 then 'books' end source",
            "if(pmod(hash(id), 10) < if(source = 'web', 8, 4), 'en', 'de') lang",
            "id % 3 topic",
            "if(source = 'web', 50, 100) + id % 7 tokens",
        )
    )


def compute_shares(pdf, dimension: str, token_counts) -> dict:
    totals = token_counts.groupby(pdf[dimension].astype("string").fillna("null")).sum()
    return (totals / totals.sum()).to_dict()


def test_expected_and_sampled_tokens_match_all_marginals(corpus):
    result_pdf = sample_mixture(corpus, MARGINALS, "tokens", budget=0.55).toPandas()
    assert (
        result_pdf.probability.between(0, 1).all()
        and (result_pdf.probability == 1).any()
    )
    expected_tokens = result_pdf.tokens * result_pdf.probability
    assert expected_tokens.sum() == pytest.approx(0.55 * result_pdf.tokens.sum(), 1e-3)
    for dimension, weights in TARGET_WEIGHTS.items():
        target = {level or "null": share for level, share in weights.items()}
        assert compute_shares(result_pdf, dimension, expected_tokens) == pytest.approx(
            target, 2e-3
        )
        assert compute_shares(
            result_pdf, dimension, result_pdf.tokens * result_pdf.kept
        ) == pytest.approx(target, abs=0.01)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def summarise_sample(df, seed):
        sample_df = sample_mixture(df, MARGINALS[:1], "tokens", seed=seed).where("kept")
        return sample_df.agg(count("*"), F.sum("doc_id")).first()

    assert (
        summarise_sample(corpus.repartition(5), 0)
        == summarise_sample(corpus, 0)
        != summarise_sample(corpus, 1)
    )


def test_join_based_raking_matches_single_task_raking(corpus):
    def compute_rates(one_task_cells):
        options = {"budget": 0.2, "max_sweeps": 4, "one_task_cells": one_task_cells}
        cells_df = rake(corpus, MARGINALS[:2], "tokens", **options)
        return {tuple(row.key): row.probability for row in cells_df.collect()}

    assert compute_rates(0) == pytest.approx(compute_rates(100))


def test_fully_samples_undersized_level_and_excludes_unlisted_level(corpus):
    marginal = Marginal("source", {"web": 1, "books": 3, "absent": 5})
    cells = {
        row.key[0]: row
        for row in rake(corpus, [marginal], lit(None), budget=0.4).collect()
    }
    rates = {level: cell.probability for level, cell in cells.items()}
    assert rates == pytest.approx({"web": 0.1 / 0.7, "books": 1, None: 0})


def test_report_shows_infeasible_target(corpus):
    marginals = [Marginal("source", {"web": 1, "books": 3})]
    size = lit(1)
    mixed_df = sample_mixture(corpus, marginals, size, budget=0.4)
    report_marginals = [*marginals, Marginal("topic")]
    report = {
        row[:2]: row[2:]
        for row in build_mix_report(mixed_df, report_marginals, size).collect()
    }
    assert len(report) == 6
    assert report[0, "web"] == pytest.approx((0.7, 0.25, 1 / 3, 1 / 3), abs=0.01)
    assert report[0, "books"] == pytest.approx((0.2, 0.75, 2 / 3, 2 / 3), abs=0.01)
    assert report[0, None] == pytest.approx((0.1, 0, 0, 0))
    assert report[1, "2"] == pytest.approx([1 / 3] * 4, abs=0.01)
    assert build_mix_report(mixed_df.limit(0), report_marginals, size).isEmpty()


def test_warns_when_raking_does_not_converge(corpus):
    with pytest.warns(UserWarning, match="not settled after 4 sweeps"):
        rake(corpus, MARGINALS[:2], "tokens", tolerance=1e-12, max_sweeps=4)


def test_exponent_smooths_target_shares(corpus):
    cells = rake(
        corpus, [Marginal("source", exponent=0.5)], lit(1), budget=0.1
    ).collect()
    expected_tokens = {row.key[0]: row.tokens * row.probability for row in cells}
    assert expected_tokens["web"] / expected_tokens[None] == pytest.approx(7**0.5)


def test_samples_edge_case_documents_without_python_udf(
    odd_documents, no_documents, capsys
):
    mixed_df = queries.mix_to_targets(odd_documents)
    mixed_df.explain()
    assert not re.search("Python|Arrow|hashpartitioning", capsys.readouterr().out)
    rows = mixed_df.collect()
    assert len(rows) == odd_documents.count()
    assert all(0 <= row.probability <= 1 and row.weight == "own weight" for row in rows)
    assert len({(row.doc_id, row.text, row.kept) for row in rows}) == len(rows) - 2
    assert queries.mix_to_targets(no_documents).isEmpty()


def test_word_count(spark):
    rows = [*enumerate(["The BANK's tax code.", "Code, law.", "lawn\tbanks", "", None])]
    counts_df = create_documents_df(spark, rows).withColumn("n", word_count())
    assert [n for _, n in texts(counts_df, "doc_id", "n")] == ["5", "3", "3", "1", "1"]


def reference_raking_probabilities(pdf) -> np.ndarray:
    """Compute each row's sampling probability by iterative proportional fitting."""
    tokens = pdf.n_tokens.to_numpy(float)
    weights = np.full(len(pdf), queries.MIX_BUDGET_FRACTION)
    level_codes = [
        pdf[m.level].factorize(use_na_sentinel=False)[0] for m in queries.MIX_TARGETS
    ]
    for _ in range(200):
        for marginal, codes in zip(queries.MIX_TARGETS, level_codes, strict=True):
            level_weights = np.bincount(codes, tokens) ** marginal.exponent
            target_tokens = (
                queries.MIX_BUDGET_FRACTION
                * tokens.sum()
                * level_weights
                / level_weights.sum()
            )
            weights *= (
                target_tokens / np.bincount(codes, tokens * weights.clip(max=1))
            )[codes]
    return weights.clip(max=1)


def test_corpus_sampling_rates_match_reference_raking(spark, small_dir, monkeypatch):
    captured_dfs = []
    original_mix_to_targets = queries.mix_to_targets

    def spy_mix_to_targets(documents):
        captured_dfs.append(original_mix_to_targets(documents))
        return captured_dfs[0]

    monkeypatch.setattr(queries, "mix_to_targets", spy_mix_to_targets)
    sample_pdf = queries.raked_sample(spark, small_dir).toPandas()
    mixed_pdf = captured_dfs[0].toPandas()
    assert mixed_pdf.n_tokens.tolist() == [
        len(text.encode().split()) + 1 for text in mixed_pdf.text
    ]
    assert max(compute_shares(mixed_pdf, "topic", mixed_pdf.n_tokens).values()) < 0.4
    expected_rates = dict(
        zip(mixed_pdf.doc_id, reference_raking_probabilities(mixed_pdf), strict=True)
    )
    assert sorted(sample_pdf.doc_id) == sorted(mixed_pdf.doc_id[mixed_pdf.kept])
    assert sample_pdf.probability.tolist() == pytest.approx(
        sample_pdf.doc_id.map(expected_rates).tolist(), abs=2e-3
    )


def test_uses_provided_topic_column(corpus):
    result_pdf = queries.mix_to_targets(
        corpus.withColumnRenamed("topic", "desk"), "desk"
    ).toPandas()
    assert result_pdf.topic.equals(result_pdf.desk)
    assert (
        np.abs(
            result_pdf.probability - reference_raking_probabilities(result_pdf)
        ).max()
        < 1e-3
    )


def test_rejects_invalid_parameters(no_documents):
    with pytest.raises(ValueError, match="negative"):
        Marginal("source", {"web": -1})
    with pytest.raises(ValueError, match="budget"):
        rake(no_documents, MARGINALS, "tokens", budget=1.5)
