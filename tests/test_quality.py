"""Verify that each type of data quality check fails invalid rows and passes valid ones."""

from datetime import datetime

import pytest

from lossbook.quality import checks, monitoring, rules
from lossbook.quality.suites import ALL_CHECKS
from tests.records import claim, payment, policy
from tests.support import make_feeds, make_df, texts

# Each case is (check, expected violation count, ids of the failing rows, one digit per id).
CHECK_CASES = [
    (checks.NotNull("child", "code"), 2, "56"),
    (checks.Unique("child", "code"), 1, "234"),
    (checks.Unique("child", "id"), 0, ""),
    (checks.UniqueCombination("child", "code+amount"), 2, "2356"),
    (checks.AcceptedValues("child", "code", ("a",)), 1, "234"),
    (
        checks.Relationship("child", "code", "parent", "name", severity=checks.WARN),
        3,
        "234",
    ),
    (checks.NonNegative("child", "amount"), 2, "23"),
    (checks.NonNegative("child", "id", where="id > 2"), 0, ""),
    (checks.InRange("child", "amount", low=-1, high=0), 1, "4"),
    (checks.InRange("child", "id"), 0, ""),
    (checks.Expression("child", "amount", "amount > 0", where="id != 2"), 2, "13"),
]


@pytest.fixture(scope="module")
def relations(spark):
    rows = [
        (1, "a", 0),
        (2, "b", -1),
        (3, "b", -1),
        (4, "b", 9),
        (5, None, None),
        (6, None, None),
    ]
    return {
        "child": make_df(spark, "id int, code string, amount int", rows),
        "parent": make_df(spark, "name string", [("a",), ("a",), ("z",), (None,)]),
    }


@pytest.mark.parametrize(("check", "_", "ids"), CHECK_CASES)
def test_check_returns_violating_rows(relations, check, _, ids):
    violations_df = check.violations(relations)
    assert violations_df.columns == relations["child"].columns
    assert texts(violations_df, "id") == [(row_id,) for row_id in ids]


def test_report_has_violation_count_and_status_per_check(relations):
    report_df = checks.run_checks([check for check, _, _ in CHECK_CASES], relations)
    assert {tuple(row) for row in report_df.collect()} == {
        ("child", check.subject, check.test, count, check.severity if count else "PASS")
        for check, count, _ in CHECK_CASES
    }
    assert checks.has_errors(report_df)
    assert not checks.has_errors(report_df.filter("test = 'relationship'"))


def test_composite_keys_do_not_collide_when_concatenated(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "a"), ("a", None), ("", "a")]
    rows += [("a,=b", ""), ("a", "b,=")]
    check = checks.UniqueCombination("t", "x+y")
    tables = {"t": make_df(spark, "x string, y string", rows)}
    assert texts(checks.run_checks([check], tables), "violations") == [("0",)]


def test_warehouse_has_139_distinct_checks():
    assert (
        len({(check.relation, check.subject, check.test) for check in ALL_CHECKS})
        == 139
    )


def test_detects_scd2_gaps_overlaps_and_wrong_current_version_count(spark):
    versions_df = make_df(
        spark,
        "policy_id string, version_number int, effective_from date, effective_to date,"
        " is_current boolean",
        [
            ("sound", 1, None, "2025-02-01", False),
            ("sound", 2, "2025-02-01", "9999-12-31", True),
            ("gap", 1, "2025-01-01", "2025-02-01", False),
            ("gap", 3, "2025-03-01", "9999-12-31", True),
            ("two", 1, "2025-01-01", "9999-12-31", True),
            ("two", 2, "2025-03-01", "9999-12-31", True),
            ("none", 1, "2025-01-01", "2025-02-01", False),
        ],
    )
    assert texts(rules.history_faults(versions_df)) == [
        ("gap", "3", "gap_or_overlap"),
        ("none", None, "current_version_count"),
        ("two", None, "current_version_count"),
        ("two", "2", "gap_or_overlap"),
    ]


def test_detects_claims_with_missing_or_mismatched_foreign_keys(spark):
    claims_df = make_df(
        spark,
        "claim_id string, policy_id string, policy_version_sk string, customer_sk string",
        [
            ("fine", "P1", "v1", "c"),
            ("wrong", "P2", "v1", "c"),
            ("lost", "P1", None, "x"),
        ],
    )
    versions_df = make_df(
        spark, "policy_version_sk string, policy_id string", [("v1", "P1")] * 2
    )
    unresolved_df = rules.unresolved_claims(
        claims_df, versions_df, make_df(spark, "customer_sk string", [("c",)])
    )
    assert texts(
        unresolved_df, "claim_id", "missing_version", "missing_customer", "wrong_policy"
    ) == [
        ("lost", "true", "true", "false"),
        ("wrong", "false", "false", "true"),
    ]


@pytest.mark.parametrize(("in_fact", "verdict"), [("10.01", "PASS"), ("9.98", "FAIL")])
def test_written_premium_reconciles_within_one_cent(spark, in_fact, verdict):
    schema = "policy_id string, written_premium decimal(18,2)"
    staged_df = make_df(
        spark, schema, [("P1", "10.00"), ("P2", "3.00"), (None, "4.00")]
    )
    fact_df = make_df(spark, schema, [("P1", in_fact)])
    policies_df = staged_df.filter("policy_id = 'P1'")
    result_df = rules.written_reconciliation(fact_df, staged_df, policies_df)
    assert texts(result_df, "source_total", "excluded_total", "verdict") == [
        ("10.00", "7.00", verdict)
    ]


def test_loss_ratio_is_checked_only_when_premium_meets_credibility_threshold(spark):
    rows = [
        ("24999.99", "9"),
        ("25000", "3"),
        ("25001", "3.0001"),
        ("25002", "-0.0001"),
    ]
    schema = (
        "rolling_12m_earned_premium decimal(18,2), rolling_12m_loss_ratio decimal(10,4)"
    )
    placeholder_cols = (
        "1 product_line_code",
        "1 calendar_month",
        "1 rolling_12m_incurred_loss",
    )
    mart_df = make_df(spark, schema, rows).selectExpr("*", *placeholder_cols)
    verdicts_df = rules.loss_ratio_verdicts(mart_df, 25_000)
    assert [row[-1] for row in texts(verdicts_df)] == [
        "NOT_CREDIBLE",
        "PASS",
        "FAIL",
        "FAIL",
    ]


def test_source_freshness_at_threshold_boundaries(spark):
    feeds = make_feeds(
        spark,
        claims=[claim("L1", _loaded_at="2025-03-09 00:00:00")],
        claim_payments=[payment("T1", _loaded_at="2025-03-08 23:59:59.999999")],
        policies=[policy(_loaded_at="2025-03-10 00:00:00.5")],
        customers=[{"customer_id": "C1"}],
    )
    freshness_df = monitoring.source_freshness(feeds, datetime(2025, 3, 10))
    assert texts(
        freshness_df.filter("feed != 'policy_changes'"), "feed", "age_seconds", "status"
    ) == [
        ("claim_payments", "86400", "WARN"),
        ("claims", "86400", "PASS"),
        ("customers", "5875200", "ERROR"),
        ("policies", "-1", "PASS"),
        ("premiums", None, "ERROR"),
    ]
