"""Test the warehouse models on small examples that can be verified by hand."""

from datetime import date, datetime

import pytest

from lossbook import Book, Settings
from lossbook.models import claims, marts
from tests.records import (
    HOME,
    make_cancellation,
    claim,
    make_endorsement,
    make_installment,
    payment,
    policy,
)
from tests.support import make_feeds, make_df, texts


def make_book(spark, settings=None, **records):
    return Book(
        make_feeds(spark, product_lines=[HOME], **records), settings or Settings()
    )


def test_staging_corrects_and_flags_data_entry_errors(spark):
    latest_claim = claim(
        " L1", reported_date="3/1/2025", loss_date="2025/03/05", case_reserve_cents=-5
    )
    stale_claim = claim("L1", _loaded_at="2024-01-01 00:00:00")
    staged_df = make_book(spark, claims=[latest_claim, stale_claim]).stg_claims
    assert texts(staged_df, "reported_date", "is_reported_date_corrected") == [
        ("2025-03-05", "true")
    ]
    assert texts(staged_df, "case_reserve", "is_reserve_corrected") == [
        ("0.00", "true")
    ]


def test_policy_versions_forward_fill_terms_and_cancelled_flag(spark):
    changes = [
        make_endorsement("E1", "2025-02-01"),
        make_endorsement("E2", "2025-03-01", new_deductible_cents=0),
        make_cancellation("E3", "2025-04-01"),
        make_endorsement("E4", "2025-05-01"),
    ]
    versions_df = make_book(
        spark, policies=[policy()], policy_changes=changes
    ).policy_versions
    assert texts(
        versions_df, "event_number", "deductible", "is_cancelled", "cancellation_date"
    ) == [
        ("1", "500.00", "false", None),
        ("2", "500.00", "false", None),
        ("3", "0.00", "false", None),
        ("4", "0.00", "true", "2025-04-01"),
        ("5", "0.00", "true", None),
    ]


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2024, 12, 31), []),
        (date(2025, 12, 31), [("ACTIVE", "2025-01-01 00:00:00")]),
        (date(2026, 1, 1), [("EXPIRED", "2026-01-01 00:00:00")]),
    ],
)
def test_policy_state_as_of_date(spark, as_of, expected):
    state_df = make_book(
        spark, Settings(as_of=as_of), policies=[policy()]
    ).policy_state_as_of
    assert texts(state_df, "policy_status", "state_updated_at") == expected


def test_changes_within_a_month_collapse_into_one_version(spark):
    changes = [
        make_endorsement("E1", "2025-03-05", new_coverage_limit_cents=100),
        make_cancellation("E2", "2025-03-20"),
    ]
    claim_records = [
        claim("L1", loss_date="2025-03-19"),
        claim("L2", loss_date="2025-03-20"),
    ]
    book = make_book(
        spark, policies=[policy()], policy_changes=changes, claims=claim_records
    )
    assert texts(book.dim_policy, "effective_from", "policy_status") == [
        ("2025-01-01", "ACTIVE"),
        ("2025-03-20", "CANCELLED"),
    ]
    assert texts(book.fct_claims, "claim_id", "coverage_limit_at_loss") == [
        ("L1", "100000.00"),
        ("L2", "1.00"),
    ]


def test_premium_is_written_upfront_and_earned_until_cancellation(spark):
    book = make_book(
        spark,
        policies=[policy()],
        policy_changes=[make_cancellation("E1", "2025-03-10")],
        premiums=[
            make_installment("P1-01", "2025-01-15", "2025-02-15"),
            make_installment("P1-03", "2025-03-01", "2025-04-01"),
            make_installment("X-01", "2025-03-01", "2025-04-01", policy_id="unknown"),
        ],
    )
    columns = (
        "calendar_month",
        "written_premium",
        "earned_premium",
        "cumulative_earned_premium",
    )
    assert texts(book.fct_premium_earned, *columns) == [
        ("2025-01-01", "310.00", "170.00", "170.00"),
        ("2025-02-01", "0.00", "140.00", "310.00"),
        ("2025-03-01", "310.00", "90.00", "400.00"),
    ]


def test_installment_dates_are_offset_from_effective_date(spark):
    book = make_book(
        spark,
        policies=[policy(effective_date="2024-01-31", annual_premium_cents=120_006)],
        policy_changes=[make_cancellation("E1", "2024-04-30")],
    )
    schedule_df = book.installment_schedule
    assert texts(
        schedule_df, "premium_id", "coverage_start_date", "written_premium"
    ) == [
        ("P1-01", "2024-01-31", "100.01"),
        ("P1-02", "2024-02-29", "100.01"),
        ("P1-03", "2024-03-31", "100.01"),
    ]


def test_customer_without_details_or_policies(spark):
    customers_df = make_book(
        spark, customers=[{"customer_id": "C1", "last_name": "Vale"}]
    ).dim_customer
    assert texts(customers_df, "customer_name", "age_band", "policy_count") == [
        (None, "60+", "0")
    ]


def test_paid_loss_uses_payment_month_and_incurred_loss_uses_accident_month(spark):
    book = make_book(
        spark,
        Settings(report_start=date(2025, 3, 1), as_of=date(2025, 5, 31)),
        policies=[policy()],
        premiums=[make_installment("P1-03", "2025-03-01", "2025-04-01")],
        claims=[claim("L1", case_reserve_cents=10_000)],
        claim_payments=[
            payment("T1", payment_date="2025-04-02", amount_cents=6_000),
            payment(
                "T2",
                payment_date="2025-04-03",
                amount_cents=-500,
                payment_type="RECOVERY",
            ),
        ],
    )
    assert texts(
        book.loss_ratio_monthly,
        "calendar_month",
        "paid_loss",
        "incurred_loss",
        "incurred_loss_ratio",
        "rolling_12m_variance_to_target",
    ) == [
        ("2025-03-01", "0.00", "155.00", "0.5000", "-0.0800"),
        ("2025-04-01", "55.00", "0.00", None, "-0.0800"),
        ("2025-05-01", "0.00", "0.00", None, "-0.0800"),
    ]


def test_claims_aging_uses_inclusive_bounds_and_keeps_empty_buckets(spark):
    rows = [(True, days) for days in (-1, 0, 30, 31, 365, 366, 100_001, None)] + [
        (False, 5)
    ]
    claims_df = make_df(spark, "is_open boolean, days_open int", rows).selectExpr(
        "*",
        "'HOME' product_line_code",
        "100 case_reserve",
        "0 net_paid",
        "100 incurred_loss",
    )
    aging_df = marts.claims_aging(
        claims_df, make_book(spark).stg_product_lines, date(2025, 12, 31)
    )
    assert texts(
        aging_df, "bucket_order", "open_claim_count", "case_reserve", "avg_days_open"
    ) == [
        ("1", "2", "200.00", "15.0"),
        ("2", "1", "100.00", "31.0"),
        ("3", "0", "0.00", None),
        ("4", "1", "100.00", "365.0"),
        ("5", "1", "100.00", "366.0"),
    ]


def test_processed_at_accepts_explicit_timestamp(spark):
    df = claims.with_processed_at(spark.range(1), datetime(2026, 1, 2, 3, 4, 5))
    assert texts(df, claims.PROCESSED_AT) == [("2026-01-02 03:04:05",)]


def test_settings_reject_negative_lookback():
    with pytest.raises(ValueError, match="lookback_days"):
        Settings(lookback_days=-1)
