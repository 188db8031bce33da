"""Boundary-case tests for analytics, audits and reports, using small hand-computed datasets."""

from datetime import date, timedelta
from hashlib import md5

import pytest

from lossbook.analytics import queries as analytics
from lossbook.quality import queries as quality
from lossbook.quality import rules
from tests.records import (
    CUSTOMER,
    make_cancellation,
    claim,
    make_endorsement,
    make_installment,
    payment,
    policy,
)
from tests.support import make_df, make_valid_book, texts


def format_rows(df, *columns: str) -> list[str]:
    """Format each row as a space-separated string, rendering nulls as a dash."""
    return [" ".join(value or "-" for value in row) for row in texts(df, *columns)]


def day(start: str, offset: int) -> str:
    return str(date.fromisoformat(start) + timedelta(offset))


class TestClaims:
    def test_aging_history_uses_only_headers_loaded_by_each_month_end(self, spark):
        reported_in_august = {"reported_date": "2025-08-01"}
        headers = [
            claim(
                "L1",
                **reported_in_august,
                case_reserve_cents=1_000,
                _loaded_at="2025-08-01",
            ),
            claim(
                "L1",
                **reported_in_august,
                claim_status="CLOSED",
                _loaded_at="2025-10-31 23:59:59",
            ),
            claim(
                "L1",
                **reported_in_august,
                case_reserve_cents=2_000,
                _loaded_at="2025-12-01",
            ),
            claim("L2", reported_date="2025-11-30", _loaded_at="2025-12-01"),
        ]
        history_df = analytics.claims_aging_history(
            spark, make_valid_book(spark, claims=headers)
        )
        columns = ("as_of_date", "bucket_order", "case_reserve", "max_days_open")
        assert format_rows(history_df.filter("open_claim_count > 0"), *columns) == [
            "2025-08-31 1 10.00 30",
            "2025-09-30 2 10.00 60",
            "2025-12-31 2 0.00 31",
            "2025-12-31 3 20.00 152",
        ]

    def test_settlement_curve_censors_claims_closed_after_as_of_date(self, spark):
        closed_dates = ["2025-12-23", "2025-12-31", "2026-01-01", "2025-12-20", None]
        claims = [
            claim(
                f"L{n}",
                reported_date="2025-12-21",
                claim_status="CLOSED",
                closed_date=closed_date,
            )
            for n, closed_date in enumerate(closed_dates)
        ]
        book = make_valid_book(
            spark, claims=[*claims, claim("open", reported_date="2025-12-21")]
        )
        curve_df = analytics.claim_settlement_curve(spark, book)
        assert format_rows(curve_df) == ["HOME 2 4 1 0 0.75", "HOME 10 3 1 2 0.5"]

    def test_large_losses_break_ties_by_id_and_report_share_of_total_losses(
        self, spark
    ):
        reserves = {"C": 2_500, "A": 2_500, "B": 5_000, "D": 0}
        claims = [
            claim(claim_id, case_reserve_cents=cents)
            for claim_id, cents in reserves.items()
        ]
        large_losses_df = analytics.large_losses(
            spark, make_valid_book(spark, claims=claims), top=2
        )
        columns = ("loss_rank", "claim_id", "share", "cumulative_share")
        assert format_rows(large_losses_df, *columns) == [
            "1 B 0.5 0.5",
            "2 A 0.25 0.75",
        ]

    def test_audit_sample_includes_all_claims_from_25000_and_rounds_up_standard_sample_size(
        self, spark
    ):
        standard_claims = [
            claim(f"S{number}", case_reserve_cents=2_499_999) for number in range(21)
        ]
        book = make_valid_book(
            spark, claims=[*standard_claims, claim("A", case_reserve_cents=2_500_000)]
        )
        hash_order = sorted(
            range(21), key=lambda n: md5(f"2025-12|S{n}".encode()).hexdigest()
        )
        assert format_rows(analytics.claim_audit_sample(spark, book)) == [
            "A HOME LARGE 1 25000.00 1.0",
            *sorted(
                f"S{number} HOME STANDARD 21 24999.99 10.5" for number in hash_order[:2]
            ),
        ]

    def test_catastrophe_events_exceed_ten_times_mean_and_merge_within_two_days(
        self, spark
    ):
        # Three claims in a day are exactly ten times the daily mean of 27 claims over 90 days.
        # One hail claim falls outside the lookback window, which lowers that baseline.
        offsets_by_cause = {
            "STORM": [*range(-90, -63), 0, 0, 0],
            "HAIL": [*range(-91, -64), 0, 0, 0],
            "FLOOD": [0, 0, 0, 1, 2, 2, 2, 5, 5, 5, 7, 7],
        }
        claims = [
            claim(
                f"{cause}{n}", cause_of_loss=cause, loss_date=day("2025-06-01", offset)
            )
            for cause, offsets in offsets_by_cause.items()
            for n, offset in enumerate(offsets)
        ]
        assert format_rows(
            analytics.catastrophe_events(spark, make_valid_book(spark, claims=claims))
        ) == [
            "VT FLOOD 2025-06-01 2025-06-03 7 1 0.00",
            "VT FLOOD 2025-06-06 2025-06-06 3 1 0.00",
            "VT HAIL 2025-06-01 2025-06-01 3 1 0.00",
        ]


class TestPremium:
    def test_unearned_premium_remains_unearned_from_cancellation_month(self, spark):
        installment = make_installment(
            "P1-01", "2025-01-17", "2025-02-16", written_premium_cents=30_000
        )
        cancellation = make_cancellation("X", "2025-02-06")
        book = make_valid_book(
            spark, premiums=[installment], policy_changes=[cancellation]
        )
        monthly_df = analytics.unearned_premium_monthly(spark, book)
        assert format_rows(
            monthly_df.filter("calendar_month between '2025-01-01' and '2025-03-01'")
        ) == [
            "HOME 2025-01-01 0.00 300.00 150.00 150.00 0.00 150.00",
            "HOME 2025-02-01 150.00 0.00 50.00 100.00 100.00 0.00",
            "HOME 2025-03-01 100.00 0.00 0.00 100.00 100.00 0.00",
        ]

    def test_policies_in_force_excludes_cancellation_and_expiration_dates(self, spark):
        book = make_valid_book(
            spark,
            policies=[
                policy(expiration_date="2025-01-05"),
                policy("P2", effective_date="2025-01-02"),
            ],
            policy_changes=[
                make_endorsement("E", "2025-01-03", new_annual_premium_cents=200_000),
                make_cancellation("X", "2025-01-04", policy_id="P2"),
            ],
        )
        daily_df = analytics.policies_in_force_daily(spark, book)
        assert format_rows(daily_df.filter("policies_in_force > 0")) == [
            "HOME 2025-01-01 1 1200.00 100000.00",
            "HOME 2025-01-02 2 2400.00 200000.00",
            "HOME 2025-01-03 2 3200.00 200000.00",
            "HOME 2025-01-04 1 2000.00 100000.00",
        ]

    def test_premium_bridge_omits_policy_starting_and_ending_in_same_month(self, spark):
        book = make_valid_book(
            spark,
            policies=[
                policy(expiration_date="2025-03-31"),
                policy("P2", effective_date="2025-02-01"),
                policy("P3", effective_date="2025-02-05"),
            ],
            policy_changes=[
                make_endorsement("E", "2025-02-28", new_annual_premium_cents=150_000),
                make_cancellation("X", "2025-03-01", policy_id="P2"),
                make_cancellation("Y", "2025-02-20", policy_id="P3"),
            ],
        )
        bridge_df = analytics.premium_bridge(spark, book)
        assert format_rows(
            bridge_df.filter("opening_premium + closing_premium > 0")
        ) == [
            "HOME 2025-01-01 0.00 1200.00 0.00 0.00 0.00 1200.00",
            "HOME 2025-02-01 1200.00 1200.00 300.00 0.00 0.00 2700.00",
            "HOME 2025-03-01 2700.00 0.00 0.00 1200.00 1500.00 0.00",
        ]

    def test_segments_do_not_double_count_premium_and_label_nulls_as_unknown(
        self, spark
    ):
        january = ("2025-01-01", "2025-02-01")
        book = make_valid_book(
            spark,
            policies=[policy(), policy("P2", customer_id="nobody", sales_channel=None)],
            premiums=[
                make_installment("I1", *january),
                make_installment("I2", *january, policy_id="P2"),
            ],
            claims=[claim(claim_id, case_reserve_cents=3_100) for claim_id in "AB"],
        )
        segment_rows = format_rows(analytics.loss_ratio_by_segment(spark, book))
        assert len(segment_rows) == 30
        assert {
            "(all) (all) (all) (all) 2 620.00 62.00 2 0.1000",
            "HOME AGENT VT 60+ 1 310.00 62.00 2 0.2000",
            "HOME (unknown) (unknown) (unknown) 1 310.00 0.00 0 0.0000",
        } < set(segment_rows)

    def test_restatement_applies_midnight_cutoff_before_deduplication(self, spark):
        book = make_valid_book(
            spark,
            premiums=[make_installment("I", "2025-03-01", "2025-04-01")],
            claims=[
                claim("A", case_reserve_cents=3_100, _loaded_at="2025-06-30 23:59:59"),
                claim("A", case_reserve_cents=6_200, _loaded_at="2025-07-01"),
                claim("B", case_reserve_cents=3_100, _loaded_at="2025-07-01"),
            ],
        )
        monthly_rows = format_rows(analytics.loss_ratio_restatement(spark, book))
        assert len(monthly_rows) == 18
        assert (
            "HOME 2025-03-01 310.00 310.00 31.00 93.00 1 2 0.1000 0.3000 62.00"
            in monthly_rows
        )


class TestCustomers:
    def test_equal_margins_share_a_rank(self, spark):
        january = ("2025-01-01", "2025-02-01")
        book = make_valid_book(
            spark,
            customers=[
                CUSTOMER | {"customer_id": f"C{number}"} for number in (1, 2, 3, 4)
            ],
            policies=[
                policy(f"P{number}", customer_id=f"C{number}") for number in (1, 2, 4)
            ],
            premiums=[
                make_installment("I1", *january),
                make_installment(
                    "I2", *january, policy_id="P2", written_premium_cents=30_000
                ),
            ],
            claims=[claim("L1"), claim("L4", policy_id="P4", case_reserve_cents=500)],
        )
        assert format_rows(
            analytics.customer_profitability(spark, book).drop("customer_type")
        ) == [
            "C1 1 310.00 1 10.00 300.00 0.0323 1",
            "C2 1 300.00 0 0.00 300.00 0.0000 1",
            "C3 0 0.00 0 0.00 0.00 - 3",
            "C4 1 0.00 1 5.00 -5.00 - 4",
        ]

    @pytest.fixture
    def renewing(self, spark):
        terms = {
            "0": (2023, 1),
            "A": (2023, 100_000),
            "B": (2023, 1),
            "C": (2024, 110_000),
        }
        policies = [
            policy(
                policy_id,
                effective_date=f"{year}-01-01",
                expiration_date=f"{year + 1}-01-01",
                annual_premium_cents=cents,
            )
            for policy_id, (year, cents) in (terms | {"D": (2025, None)}).items()
        ]
        cancellation = make_cancellation("X", "2023-06-01", policy_id="0")
        return make_valid_book(spark, policies=policies, policy_changes=[cancellation])

    def test_renewal_links_to_first_non_cancelled_policy(self, spark, renewing):
        assert format_rows(
            analytics.renewal_chains(spark, renewing).drop("first_effective_date")
        ) == [
            "0 - 0 1 1",
            "A - A 1 3",
            "B - B 1 1",
            "C A A 2 3",
            "D C A 3 3",
        ]

    def test_rate_change_requires_expiring_and_renewal_premiums(self, spark, renewing):
        assert format_rows(analytics.renewal_retention(spark, renewing)) == [
            "HOME 2024-01-01 2 1 0.5000 1000.00 1100.00 0.1000",
            "HOME 2025-01-01 1 1 1.0000 0.00 0.00 -",
        ]

    def test_identity_matching_is_transitive_accent_sensitive_and_ignores_placeholders(
        self, spark
    ):
        # Synthetic customer data.
        emails_and_names = [
            ("a@example.com", "Ann"),
            (" A@EXAMPLE.COM", "Zoé"),
            (None, "ZOÉ"),
            ("none@x.invalid", "Zoe"),
            ("none@x.invalid", " "),
            ("", " "),
        ]
        shared_fields = {"last_name": "Roe", "date_of_birth": "1980-01-01"}
        customers = [
            {
                "customer_id": f"C{number}",
                "email": email,
                "first_name": first_name,
                **shared_fields,
            }
            for number, (email, first_name) in enumerate(emails_and_names, start=1)
        ]
        book = make_valid_book(spark, customers=customers)
        clusters_df = analytics.customer_identity_clusters(spark, book)
        assert format_rows(clusters_df) == [
            "C1 C1 3",
            "C2 C1 3",
            "C3 C1 3",
            "C4 C4 1",
            "C5 C5 1",
            "C6 C6 1",
        ]


class TestMonitors:
    def test_issue_profile_counts_each_issue_type_once(self, spark):
        # Every header except the first has deliberate data quality issues.
        headers = [
            claim("L1"),
            claim("L1"),
            claim(" L1", _loaded_at="2025-02-01"),
            claim(
                "L2", loss_date="3/5/2025", claim_status="open", case_reserve_cents=-1
            ),
            claim("L3", loss_date="2025-02-30", policy_id="P9"),
            claim("L4", reported_date="2025-03-04", policy_id=None, closed_date=" "),
        ]
        profile_rows = texts(
            quality.feed_issue_profile(spark, make_valid_book(spark, claims=headers))
        )
        assert len(profile_rows) == 38
        assert all(
            count == ("1" if feed == "claims" else "0")
            for feed, _, count in profile_rows
        )

    def test_repeated_ids_are_classified_by_latest_load(self, spark):
        later_load = {"_loaded_at": "2025-02-01"}
        duplicates = [
            payment(" T1", payment_date="4/1/2025"),
            payment("T2", **later_load),
            payment("T3", **later_load, amount_cents=1),
            payment("T3", amount_cents=2),
            payment("T4", amount_cents=None),
        ]
        book = make_valid_book(
            spark,
            claim_payments=[*(payment(f"T{n}") for n in range(1, 6)), *duplicates],
        )
        columns = ("record_id", "row_count", "load_count", "content_count", "kind")
        assert format_rows(quality.repeated_ids(spark, book), *columns) == [
            "T1 2 1 1 COPIED",
            "T2 2 2 1 RESENT",
            "T3 3 2 3 CORRECTED",
            "T4 2 1 2 CONFLICT",
        ]

    def test_volume_exactly_five_deviations_from_baseline_is_normal(self, spark):
        payments = [
            payment("T1", _loaded_at=day("2025-01-01", offset))
            for offset, count in enumerate([*[6] * 28, 11, 12, 0, 1])
            for _ in range(count)
        ]
        daily_df = quality.feed_volume_anomalies(
            spark, make_valid_book(spark, claim_payments=payments)
        )
        assert format_rows(
            daily_df.filter("load_date >= '2025-01-28'").drop("feed")
        ) == [
            "2025-01-28 6 60.00 - - NO_BASELINE",
            "2025-01-29 11 110.00 6.00 0.00 NORMAL",
            "2025-01-30 12 120.00 6.00 0.00 SPIKE",
            "2025-01-31 0 0.00 6.00 0.00 DROP",
            "2025-02-01 1 10.00 6.00 0.00 NORMAL",
        ]

    def test_row_is_late_when_arrival_lag_exceeds_three_days(self, spark):
        load_times = [
            "2025-03-31 23:59:59",
            "2025-04-04",
            "2025-04-04 23:59:59",
            "2025-04-05",
        ]
        payments = [payment("T1", _loaded_at=loaded_at) for loaded_at in load_times]
        book = make_valid_book(
            spark, claim_payments=[*payments, payment("T2", payment_date="soon")]
        )
        assert format_rows(
            quality.approx_arrival_lag(spark, book).filter("feed = 'claim_payments'")
        ) == [
            "claim_payments 2025-03-01 1 0 -1 -1 -1 -1",
            "claim_payments 2025-04-01 3 1 3 4 4 4",
        ]


class TestAudits:
    def test_earned_premium_may_exceed_written_by_at_most_one_cent(self, spark):
        schema = (
            "policy_id string, calendar_month date,"
            " cumulative_written_premium decimal(18,2), cumulative_earned_premium decimal(18,2)"
        )
        monthly_rows = [
            ("A", None, "10", "10.01"),
            ("B", None, "10", "10.02"),
            ("C", None, None, "1"),
        ]
        violations_df = rules.earned_beyond_written(
            make_df(spark, schema, monthly_rows)
        )
        assert format_rows(violations_df) == ["B - 10.00 10.02"]

    def test_excluded_records_report_first_matching_reason(self, spark):
        book = make_valid_book(
            spark,
            policy_changes=[make_endorsement("E1", "2025-02-01", policy_id=None)],
            premiums=[make_installment("I1", None, None, policy_id="P9")],
            claims=[
                claim("L1", reported_date="2025-12-31"),
                claim("L2", reported_date=None, policy_id=None),
                claim("L3", reported_date=None),
                claim("L4", reported_date="2026-01-01"),
            ],
            claim_payments=[
                payment(f"T{number}", claim_id=f"L{number}") for number in (1, 4, 9)
            ],
        )
        assert format_rows(quality.excluded_records(spark, book)) == [
            "claim_payments T4 L4 CLAIM_EXCLUDED 10.00",
            "claim_payments T9 L9 NO_CLAIM 10.00",
            "claims L2 - NO_POLICY 0.00",
            "claims L3 P1 NO_REPORT_DATE 0.00",
            "claims L4 P1 NOT_YET_REPORTED 0.00",
            "policy_changes E1 - NO_POLICY -",
            "premiums I1 P9 NO_POLICY 310.00",
        ]

    def test_billing_is_reconciled_to_the_cent_through_as_of_date(self, spark):
        book = make_valid_book(
            spark,
            policies=[
                policy(effective_date="2025-10-01", expiration_date="2026-10-01")
            ],
            premiums=[
                make_installment(
                    "P1-01", "2025-10-01", "2025-11-01", written_premium_cents=10_000
                ),
                make_installment(
                    "P1-02", "2025-11-01", "2025-12-01", written_premium_cents=10_001
                ),
                make_installment(
                    "P1-04", "2026-01-01", "2026-02-01", written_premium_cents=10_000
                ),
                make_installment("extra", None, None, written_premium_cents=500),
            ],
        )
        differences_df = quality.billing_reconciliation(spark, book)
        assert format_rows(differences_df) == ["P1 3 3 1 1 1 300.00 205.01 -94.99"]

    def test_flags_duplicate_payments_within_seven_days(self, spark):
        payment_dates = {
            "T1": "2025-04-01",
            "T2": "2025-04-08",
            "T3": "2025-04-16",
            "T4": "2025-04-16",
        }
        payments = [
            payment(payment_id, payment_date=paid_on)
            for payment_id, paid_on in payment_dates.items()
        ]
        payments += [
            payment("T1", _loaded_at="2025-05-01"),
            payment("T5", amount_cents=1_001),
        ]
        duplicates_df = quality.duplicate_payments(
            spark, make_valid_book(spark, claim_payments=payments)
        )
        columns = ("payment_id", "previous_payment_id", "days_apart")
        assert format_rows(duplicates_df, *columns) == ["T2 T1 7", "T4 T3 0"]

    def test_coverage_verification_uses_terms_not_captured_by_snapshots(self, spark):
        loss_dates = ["2025-03-05", "2025-03-19", "2025-06-01", "2024-12-31", None]
        book = make_valid_book(
            spark,
            policy_changes=[
                make_endorsement("E1", "2025-03-05", new_coverage_limit_cents=1_000),
                make_endorsement(
                    "E2", "2025-03-20", new_coverage_limit_cents=10_000_000
                ),
                make_cancellation("X", "2025-06-01"),
            ],
            claims=[
                claim(f"L{n}", loss_date=loss_date)
                for n, loss_date in enumerate(loss_dates, start=1)
            ],
            claim_payments=[
                payment("T1", amount_cents=1_001),
                payment("T2", claim_id="L2"),
            ],
        )
        columns = ("claim_id", "event_number", "finding", "differs_from_snapshot")
        assert format_rows(quality.coverage_verification(spark, book), *columns) == [
            "L1 2 OVER_LIMIT true",
            "L2 2 COVERED true",
            "L3 4 CANCELLED false",
            "L4 - OUTSIDE_TERM false",
            "L5 - NO_LOSS_DATE false",
        ]

    def test_marts_tie_out_accounts_for_unknown_product_lines_and_out_of_range_months(
        self, spark
    ):
        book = make_valid_book(
            spark,
            policies=[policy(), policy("P2", product_line_code="BOAT")],
            premiums=[
                make_installment("I1", "2024-01-01", "2024-02-01"),
                make_installment("I2", "2023-12-01", "2024-01-01"),
                make_installment("I3", "2023-12-01", "2024-01-01", policy_id="P2"),
            ],
            claims=[claim("L1"), claim("L2", policy_id="P2", case_reserve_cents=200)],
            claim_payments=[payment("T1"), payment("T2", payment_date=None)],
        )
        assert format_rows(quality.marts_tie_out(spark, book)) == [
            "claim_count 2.00 1.00 1.00 0.00 0.00",
            "earned_premium 930.00 310.00 310.00 310.00 0.00",
            "incurred_loss 12.00 10.00 2.00 0.00 0.00",
            "open_claim_count 2.00 1.00 1.00 0.00 0.00",
            "paid_loss 20.00 10.00 0.00 10.00 0.00",
            "written_premium 930.00 310.00 310.00 310.00 0.00",
        ]

    def test_lists_all_failing_records_and_nulls_fail_only_not_null_checks(self, spark):
        book = make_valid_book(
            spark,
            claims=[
                claim("L1", claim_status="lost"),
                claim("L2", claim_status="LOST", policy_id="P9"),
            ],
            claim_payments=[
                payment("T1", payment_type="RECOVERY"),
                payment("T2", claim_id=None),
            ],
        )
        assert format_rows(quality.staging_test_failures(spark, book)) == [
            "stg_claim_payments payment_amount expression T1 10.00 ERROR",
            "stg_claims claim_status accepted L1 LOST ERROR",
            "stg_claims claim_status accepted L2 LOST ERROR",
            "stg_claims policy_id relationship L2 P9 WARN",
        ]
