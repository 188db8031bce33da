"""Query entry points for building models and reports from a ``Source``.

Queries that take a ``warehouse`` location overwrite the table of the same name there and return
the stored result. If it is omitted, they write to a temporary, session-scoped warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from lossbook.models.book import Book, Source
from lossbook.models.claims import PROCESSED_AT, with_processed_at
from lossbook.sources.tables import Warehouse


def stg_product_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return product lines with cleaned codes and names."""
    return Book.open(spark, source).stg_product_lines


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest cleaned record for each customer."""
    return Book.open(spark, source).stg_customers


def stg_policies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest cleaned record of each policy's terms at issue."""
    return Book.open(spark, source).stg_policies


def stg_policy_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest cleaned record for each endorsement and cancellation."""
    return Book.open(spark, source).stg_policy_changes


def stg_premiums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest cleaned record for each billed installment."""
    return Book.open(spark, source).stg_premiums


def stg_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest header for each claim, with data entry errors corrected and flagged."""
    return Book.open(spark, source).stg_claims


def stg_claim_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest cleaned record for each payment."""
    return Book.open(spark, source).stg_claim_payments


def policy_versions(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish one row per policy event, with terms forward-filled."""
    return _publish(spark, source, warehouse, "policy_versions")


def policy_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each policy's exact terms as contiguous date ranges."""
    return Book.open(spark, source).policy_timeline


def policy_state_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return each policy's terms and status on the as-of date."""
    return Book.open(spark, source).policy_state_as_of


def premium_earned_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return each installment's written and earned premium by calendar month."""
    return Book.open(spark, source).premium_earned_monthly


def installment_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Return the expected installments, derived from each policy's terms."""
    return Book.open(spark, source).installment_schedule


def claim_payment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each claim's payment totals by payment type."""
    return Book.open(spark, source).claim_payment_totals


def claims_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid claims with policy details, payment totals, incurred loss and age columns."""
    return Book.open(spark, source).claims_enriched


def dim_customer(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the customer dimension."""
    return _publish(spark, source, warehouse, "dim_customer")


def dim_policy(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 policy dimension, built by replaying month-end snapshots."""
    return _publish(spark, source, warehouse, "dim_policy")


def fct_premium_earned(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the premium fact, with one row per policy and month."""
    return _publish(spark, source, warehouse, "fct_premium_earned")


def fct_claims(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the claim fact, linked to the policy version at the time of loss."""
    return _publish(spark, source, warehouse, "fct_claims")


def fct_claim_payments(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Fully refresh the payment fact. The processing timestamp is stored but not returned."""
    fact = with_processed_at(Book.open(spark, source).fct_claim_payments)
    return (
        Warehouse(spark, warehouse)["fct_claim_payments"]
        .replace(fact)
        .drop(PROCESSED_AT)
    )


def loss_ratio_monthly(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish monthly and trailing 12-month loss ratios by product line, against target."""
    return _publish(spark, source, warehouse, "loss_ratio_monthly")


def claims_aging(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish open claim totals by product line and days since the claim was reported."""
    return _publish(spark, source, warehouse, "claims_aging")


def _publish(
    spark: SparkSession, source: Source, warehouse: str | None, name: str
) -> DataFrame:
    book = Book.open(spark, source)
    table = Warehouse(spark, warehouse)[name]
    with book.in_small_tasks(name):
        return table.deriving(book.derived_columns(name)).replace(book[name])
