"""Query entry points that run data quality checks, monitors and audits on a ``Source``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lossbook.models.book import Book, Source
from lossbook.models.lineage import TABLE_INPUTS, ancestors
from lossbook.quality import audits, monitoring, rules, suites
from lossbook.quality.checks import Check, get_failing_records, build_check_report
from lossbook.sources.tables import Warehouse
from lossbook.storage import checkpoint

# The time by which the feeds for the default as-of date are expected to be fully loaded.
FRESHNESS_REFERENCE_TIME = datetime(2026, 1, 11)

# Nearly every model depends on these two tables.
_POLICY_STAGING_TABLES = ("stg_policies", "stg_policy_changes")


def quality_report(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Run all checks and write a PASS/WARN/ERROR report. ``has_errors`` gives the overall result."""
    report_df = _run_suite(suites.ALL_CHECKS, Book.open(spark, source))
    return Warehouse(spark, warehouse)["quality_report"].replace(report_df)


def tests_policy_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Run the checks on product lines, customers, policies and policy changes."""
    return _run_suite(suites.POLICY_FEED_CHECKS, Book.open(spark, source))


def tests_transaction_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Run the checks on staged premiums, claims and payments."""
    return _run_suite(suites.TRANSACTION_FEED_CHECKS, Book.open(spark, source))


def tests_intermediate(spark: SparkSession, source: Source) -> DataFrame:
    """Run the checks on policy events, state and history, earned premium and enriched claims."""
    return _run_suite(suites.INTERMEDIATE_CHECKS, Book.open(spark, source))


def tests_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Run the checks on the date, customer and policy dimensions."""
    return _run_suite(suites.DIMENSION_CHECKS, Book.open(spark, source))


def tests_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Run the checks on the claim, payment and premium fact tables."""
    return _run_suite(suites.FACT_CHECKS, Book.open(spark, source))


def tests_marts(spark: SparkSession, source: Source) -> DataFrame:
    """Run the checks on the loss ratio and claim aging marts."""
    return _run_suite(suites.MART_CHECKS, Book.open(spark, source))


def staging_test_failures(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Write the staged records that fail a check, so that they can be corrected upstream."""
    checks = suites.STAGING_CHECKS
    failures_df = get_failing_records(
        checks, Book.open(spark, source).checkpoint(*_get_tables_to_persist(checks))
    )
    return Warehouse(spark, warehouse)["staging_test_failures"].replace(failures_df)


def check_earned_within_written(spark: SparkSession, source: Source) -> DataFrame:
    """Return policy months where cumulative earned premium exceeds cumulative written premium."""
    book = Book.open(spark, source)
    with book.in_small_tasks("fct_premium_earned"):
        return checkpoint(rules.earned_beyond_written(book.fct_premium_earned))


def check_loss_ratio_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each trailing loss ratio with credible premium is within the plausible range."""
    book = Book.open(spark, source)
    return rules.loss_ratio_verdicts(
        book.loss_ratio_monthly, book.settings.min_credible_premium
    )


def check_no_orphan_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``fct_claims`` rows that lack a matching version of their policy or a customer."""
    book = Book.open(spark, source).checkpoint("dim_policy", "fct_claims")
    return rules.unresolved_claims(book.fct_claims, book.dim_policy, book.dim_customer)


def check_written_reconciles(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile total written premium in the fact table with the staged installments."""
    book = Book.open(spark, source)
    totals_df = rules.written_reconciliation(
        book.fct_premium_earned, book.stg_premiums, book.staged("policies")
    )
    with book.in_small_tasks("fct_premium_earned"):
        return checkpoint(totals_df)


def source_freshness(
    spark: SparkSession, source: Source, now: datetime = FRESHNESS_REFERENCE_TIME
) -> DataFrame:
    """Report the freshness of each feed. This is informational and never fails a build."""
    return monitoring.source_freshness(Book.open(spark, source).feeds, now)


def feed_issue_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates, malformed dates and codes, orphans and data entry errors per feed."""
    return monitoring.feed_issue_profile(Book.open(spark, source).feeds)


def repeated_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duplicate record IDs in each feed, classified by how their rows differ."""
    return monitoring.repeated_ids(Book.open(spark, source).feeds)


def feed_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily premium and payment volumes, with spikes and drops flagged."""
    return monitoring.feed_volume_anomalies(Book.open(spark, source).feeds)


def approx_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction arrival lag quantiles and counts beyond the incremental lookback."""
    book = Book.open(spark, source)
    return monitoring.arrival_lag(book.feeds, book.settings.lookback_days)


def excluded_records(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Write the staged records that are excluded from the fact tables to a quarantine table."""
    book = Book.open(spark, source)
    excluded_df = audits.excluded_records(
        book.staged("policies"),
        book.stg_policy_changes,
        book.stg_premiums,
        book.stg_claims,
        book.stg_claim_payments,
        book.settings.as_of,
        book.hot_parents,
    )
    return Warehouse(spark, warehouse)["excluded_records"].replace(excluded_df)


def billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return policies whose billing does not match their expected installment schedule."""
    book = Book.open(spark, source)
    return audits.billing_reconciliation(
        book.installment_schedule,
        book.stg_premiums,
        book.staged("policies"),
        book.settings.as_of,
    )


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return likely duplicate payments recorded under different IDs."""
    return audits.duplicate_payments(Book.open(spark, source).stg_claim_payments)


def coverage_verification(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each claim was covered by the exact policy terms in effect on its loss date."""
    book = Book.open(spark, source)
    hot_keys = book.hot_parents("claims")
    return audits.coverage_verification(book.fct_claims, book.policy_timeline, hot_keys)


def marts_tie_out(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile mart totals with the fact tables, reporting amounts outside the marts' scope."""
    fact_tables = ("fct_premium_earned", "fct_claim_payments", "fct_claims")
    book = Book.open(spark, source).checkpoint(*_POLICY_STAGING_TABLES, *fact_tables)
    breakdown_df = audits.fact_breakdown(
        book.fct_premium_earned,
        book.fct_claim_payments,
        book.fct_claims,
        book.stg_product_lines,
        book.settings.report_start,
        book.settings.as_of,
    )
    return audits.marts_tie_out(
        book.loss_ratio_monthly, book.claims_aging, breakdown_df
    )


def _get_tables_to_persist(checks: Sequence[Check]) -> list[str]:
    """Return the checked tables, each read by several jobs, and their shared staging tables."""
    checked_tables = {
        name for check in checks for name in suites.get_required_tables(check)
    }
    shared_tables = {
        name
        for name in _POLICY_STAGING_TABLES
        if any(name in ancestors(t) for t in checked_tables)
    }
    return [name for name in TABLE_INPUTS if name in checked_tables | shared_tables]


def _run_suite(checks: Sequence[Check], book: Book) -> DataFrame:
    """Run the checks on a copy of ``book``, pruning unused columns from tables only they read."""
    book = book.on_tables(
        {name: book[name] for name in TABLE_INPUTS if book.is_stored(name)}
    )
    tables = _get_tables_to_persist(checks)

    def persist_table(name: str) -> None:
        if book.is_stored(name) or any(name in ancestors(table) for table in tables):
            book.checkpoint(name)
        else:
            book.hold(
                name, suites.get_required_columns(checks, name, book[name].columns)
            )

    violation_counts = suites.persist_and_check(book, tables, persist_table, checks)
    return build_check_report(book.spark, checks, violation_counts)
