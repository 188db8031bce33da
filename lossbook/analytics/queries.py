"""Analytics queries that run against a ``Source``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossbook.analytics import claims, customers, outliers, premium, pricing
from lossbook.models.book import Book, Source
from lossbook.sources.tables import Warehouse
from lossbook.storage import checkpoint


def claims_aging_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the open-claim inventory as of each month-end in the reporting period."""
    book = Book.open(spark, source)
    return claims.claims_aging_history(
        book.claim_headers,
        book.policy_holders,
        book.stg_product_lines,
        *book.settings.report_period,
        book.hot_parents("claims"),
    )


def claim_settlement_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of claims still open by product line and days elapsed."""
    book = Book.open(spark, source)
    valid_claims = book.in_known_lines(book.valid_claims)
    return claims.claim_settlement_curve(valid_claims, book.settings.as_of)


def large_losses(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the largest claims for each product line and accident year."""
    return claims.large_losses(_load_claims_in_known_lines(spark, source), top)


def approx_severity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail claim severity by product line and accident year."""
    return claims.severity_quantiles(_load_claims_in_known_lines(spark, source))


def claim_audit_sample(
    spark: SparkSession, source: Source, audit_name: str = "2025-12"
) -> DataFrame:
    """Return a weighted sample of claims for audit, reproducible from ``audit_name``."""
    return claims.claim_audit_sample(
        _load_claims_in_known_lines(spark, source), audit_name
    )


def catastrophe_events(spark: SparkSession, source: Source) -> DataFrame:
    """Detect spikes in claim volume by cause of loss and state."""
    book = Book.open(spark, source)
    customer_states = book.staged("customers", "state_code")
    return claims.catastrophe_events(
        book.claims_enriched, customer_states, hot_customers=book.hot_claimants
    )


def claim_outlier_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank claims for investigation, with the signals behind each outlier score."""
    return outliers.claim_outlier_scores(
        outliers.signals_of_book(Book.open(spark, source))
    )


def unearned_premium_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unearned premium balance by product line and month."""
    book = Book.open(spark, source)
    return premium.unearned_premium_monthly(
        book.premium_pieces, book.stg_product_lines, *book.settings.report_period
    )


def policies_in_force_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the policies, premium and limits in force on each calendar day."""
    book = Book.open(spark, source)
    start = book.settings.calendar_start
    end = book.settings.calendar_end
    return premium.policies_in_force_daily(
        book.policy_timeline, book.stg_product_lines, start, end
    )


def premium_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly roll-forward from opening to closing in-force premium."""
    book = Book.open(spark, source)
    return premium.premium_bridge(
        book.policy_timeline, book.stg_product_lines, *book.settings.report_period
    )


def approx_insured_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers and policies per product line by month, year and all time."""
    book = Book.open(spark, source)
    insured_counts = premium.insured_customers(
        book.in_known_lines(book.fct_premium_earned)
    )
    with book.in_small_tasks("fct_premium_earned"):
        return checkpoint(insured_counts)


def loss_ratio_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return loss ratios by product line, channel, state and age band, with all subtotals."""
    return pricing.loss_ratio_by_segment(_build_segment_cells(Book.open(spark, source)))


def rating_relativities(spark: SparkSession, source: Source) -> DataFrame:
    """Return loss ratio relativities for line, channel and state, each adjusted for the others."""
    book = Book.open(spark, source)
    return pricing.rating_relativities(book.in_known_lines(_build_segment_cells(book)))


def loss_ratio_intervals(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Return a 90% interval for each line's loss ratio, to tell a missed target from noise."""
    book = Book.open(spark, source)
    return pricing.loss_ratio_intervals(
        _build_policy_experience(book), book.stg_product_lines, seed=seed
    )


def loss_ratio_restatement(
    spark: SparkSession, source: Source, earlier: date = date(2025, 6, 30)
) -> DataFrame:
    """Compare current loss ratios with those known as of ``earlier``.

    Differences come from late-arriving data, corrections and loss development.
    """
    prior_book, current_book = Book.open(spark, source).then_and_now(earlier)
    return pricing.loss_ratio_restatement(
        prior_book.loss_ratio_monthly, current_book.loss_ratio_monthly
    )


def customer_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by earned premium minus incurred loss."""
    book = Book.open(spark, source)
    return customers.customer_profitability(
        customers.add_customer_experience(
            book.dim_customer, book.premium_pieces, book.claims_enriched
        )
    )


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each policy through its renewals back to the original term."""
    book = Book.open(spark, source).checkpoint("policy_cover")
    return customers.build_renewal_chains(
        book.policy_cover, customers.link_renewals(book.policy_cover)
    )


def renewal_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the retention of expiring policies and the premium change at renewal."""
    book = Book.open(spark, source).checkpoint("policy_cover")
    renewal_links = customers.link_renewals(book.policy_cover)
    return book.in_known_lines(
        customers.renewal_retention(renewal_links, book.settings.as_of)
    )


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate customers recorded under multiple IDs."""
    return customers.customer_identity_clusters(Book.open(spark, source).stg_customers)


def _load_claims_in_known_lines(spark: SparkSession, source: Source) -> DataFrame:
    book = Book.open(spark, source)
    return book.in_known_lines(book.claims_enriched)


def _build_policy_experience(book: Book) -> DataFrame:
    period = book.settings.report_period
    return pricing.aggregate_policy_experience(
        book.premium_earned_monthly, book.claims_enriched, *period
    )


def _build_segment_cells(book: Book) -> DataFrame:
    hot_keys = book.hot_parents("policies")
    segments = pricing.build_policy_segments(
        book.stg_policies, book.dim_customer, hot_keys
    )
    return pricing.aggregate_segment_cells(_build_policy_experience(book), segments)
