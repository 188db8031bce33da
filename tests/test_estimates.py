"""Tests for results with no exact SQL spec, checked against brute force or error bounds."""

import numpy as np
import pandas as pd
import pytest

from lossbook import Book
from lossbook.analytics import outliers, pricing, queries
from tests.records import CUSTOMER, claim, payment, policy
from tests.support import assert_same_rows, make_feeds, run_spec_as_pandas, texts

# Cumulative claims triangle from Taylor and Ashe (1983), the worked example in Mack (1993).
TAYLOR_ASHE = [
    [
        357848,
        1124788,
        1735330,
        2218270,
        2745596,
        3319994,
        3466336,
        3606286,
        3833515,
        3901463,
    ],
    [352118, 1236139, 2170033, 3353322, 3799067, 4120063, 4647867, 4914039, 5339085],
    [290507, 1292306, 2218525, 3235179, 3985995, 4132918, 4628910, 4909315],
    [310608, 1418858, 2195047, 3757447, 4029929, 4381982, 4588268],
    [443160, 1136350, 2128333, 2897821, 3402672, 3873311],
    [396132, 1333217, 2180715, 2985752, 3691712],
    [440832, 1288463, 2419861, 3483130],
    [359480, 1421128, 2864498],
    [376686, 1363294],
    [344014],
]


def test_severity_quantiles_are_within_rank_error(spark, data_dir):
    claims = run_spec_as_pandas("line_claims", data_dir).dropna(
        subset=["loss_date", "incurred_loss"]
    )
    groups = claims.groupby(
        ["product_line_code", pd.to_datetime(claims.loss_date).dt.year]
    )
    estimates = queries.approx_severity_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        losses = groups.get_group(
            (row.product_line_code, row.accident_year)
        ).incurred_loss
        assert (row.claim_count, float(row.max_loss)) == (len(losses), losses.max())
        for p, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (losses == float(estimate)).any()
            assert (losses <= float(estimate)).sum() >= (p - 0.002) * len(losses) - 1
            assert (losses < float(estimate)).sum() <= (p + 0.002) * len(losses) + 1


def test_approx_insured_customers_is_within_five_percent(spark, data_dir):
    line_codes = run_spec_as_pandas("stg_product_lines", data_dir).product_line_code
    facts = run_spec_as_pandas("fct_premium_earned", data_dir)
    facts = facts[(facts.earned_premium > 0) & facts.product_line_code.isin(line_codes)]
    month = facts.calendar_month.astype(str)
    grouping_sets = [
        facts.assign(line=line, period=period)
        for line in (facts.product_line_code, "(all)")
        for period in (month.str[:7], month.str[:4], "(all)")
    ]
    groups = pd.concat(grouping_sets).groupby(["line", "period"])
    estimates = queries.approx_insured_customers(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.product_line_code, row.period))
        assert row.policy_months == len(group)
        assert float(row.earned_premium) == pytest.approx(
            group.earned_premium.sum(), abs=0.001
        )
        assert row.approx_customers == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=2
        )
        assert row.approx_policies == pytest.approx(
            group.policy_id.nunique(), rel=0.05, abs=2
        )


def test_relativities_balance_fitted_and_actual_losses_per_level(spark, data_dir):
    cells = run_spec_as_pandas("loss_ratio_by_segment", data_dir)
    cells = cells[
        (cells.age_band == "(all)")
        & cells.product_line_code.isin(
            run_spec_as_pandas("stg_product_lines", data_dir).product_line_code
        )
        & cells.sales_channel.isin(["AGENT", "DIRECT", "BROKER"])
        & (cells.state_code.str.len() == 2)
        & (cells.earned_premium > 0)
    ]
    levels = (
        queries.rating_relativities(spark, data_dir)
        .toPandas()
        .set_index(["factor", "level"])
    )
    cell_relativities = {
        f: cells[f].map(levels.relativity[f]) for f in pricing.RATING_FACTORS
    }
    fitted = cells.earned_premium * np.prod(list(cell_relativities.values()), axis=0)
    for (factor, level), row in levels.iterrows():
        actual = cells.incurred_loss.clip(lower=0)[cells[factor] == level].sum()
        assert float(row.incurred_loss) == pytest.approx(actual)
        assert fitted[cells[factor] == level].sum() == pytest.approx(actual)
    for factor in ("sales_channel", "state_code"):
        assert np.average(
            cell_relativities[factor], weights=cells.earned_premium
        ) == pytest.approx(1)


def test_loss_ratio_intervals_match_reference_bootstrap(spark, small_dir):
    book = Book.open(spark, small_dir).checkpoint(
        "premium_earned_monthly", "claims_enriched"
    )
    experience = pricing.aggregate_policy_experience(
        book.premium_earned_monthly, book.claims_enriched, *book.settings.report_period
    )
    intervals = queries.loss_ratio_intervals(spark, small_dir)
    repartitioned = pricing.loss_ratio_intervals(
        experience.repartition(5), book.stg_product_lines
    )
    assert_same_rows(intervals, repartitioned)

    by_line = (
        experience.where("earned_premium > 0").toPandas().groupby("product_line_code")
    )
    rng = np.random.default_rng(0)
    for row in intervals.collect():
        policies = by_line.get_group(row.product_line_code)
        loss, earned = (
            policies[c].to_numpy(float) for c in ("incurred_loss", "earned_premium")
        )
        assert row.policy_count == len(policies)
        assert row.loss_ratio == pytest.approx(loss.sum() / earned.sum())
        assert row.ratio_low <= row.ratio_high
        if len(policies) >= 200:
            indices = rng.integers(len(policies), size=(10_000, len(policies)))
            low, high = np.quantile(
                loss[indices].sum(1) / earned[indices].sum(1), [0.05, 0.95]
            )
            expected = pytest.approx([low, high], abs=(high - low) / 10)
            assert [row.ratio_low, row.ratio_high] == expected


class TestOutliers:
    def test_injected_outliers_rank_first_with_expected_reason(self, spark):
        normal_claims = [
            claim(f"L{n}", case_reserve_cents=100_000 + 1_000 * n) for n in range(40)
        ]
        injected_claims = [
            claim("huge", case_reserve_cents=900_000_000, cause_of_loss="RARE"),
            claim("drip", case_reserve_cents=60_000),
            claim("slow", case_reserve_cents=120_000, reported_date="2025-12-01"),
            claim("blank", case_reserve_cents=None, loss_date=None),
        ]
        feeds = make_feeds(
            spark,
            customers=[CUSTOMER],
            policies=[policy()],
            claims=normal_claims + injected_claims,
            claim_payments=[payment(f"T{n}", claim_id="drip") for n in range(60)],
        )
        book = Book(feeds)
        signals = outliers.compute_claim_signals(
            book.claims_enriched,
            book.claim_headers,
            book.policy_timeline,
            book.stg_customers,
        )
        scores = outliers.claim_outlier_scores(signals)
        ranking = texts(scores, "rank_in_line", "claim_id", "main_reason")
        assert ranking[:3] == [
            ("1", "huge", "large_loss"),
            ("2", "drip", "many_payments"),
            ("3", "slow", "late_report"),
        ]
        assert [reason for _, claim_id, reason in ranking if claim_id == "blank"] == [
            None
        ]

    def test_every_valid_claim_is_ranked_once(self, spark, awkward_dir):
        scores = queries.claim_outlier_scores(spark, awkward_dir).toPandas()
        valid_claims = run_spec_as_pandas("claims_enriched", awkward_dir)
        assert sorted(scores.claim_id) == sorted(valid_claims.claim_id)
        ranked = scores.sort_values("rank_in_line")
        for _, line_scores in ranked.groupby("product_line_code", dropna=False):
            assert list(line_scores.rank_in_line) == list(
                range(1, len(line_scores) + 1)
            )
            assert line_scores.outlier_score.is_monotonic_decreasing
