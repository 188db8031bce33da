"""Claim and claim payment models. Incurred loss is net paid plus the outstanding case reserve."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    localtimestamp,
    when,
)

from lossbook.functions.columns import surrogate_key
from lossbook.functions.dates import date_key, timestamp_ntz_literal, month_start
from lossbook.functions.money import to_money
from lossbook.operators.joins import lookup, point_in_time_join
from lossbook.operators.skew import HotKeys
from lossbook.sources.schemas import LOADED_AT

PROCESSED_AT = "processed_at"
POLICY_DETAILS = (
    "customer_id",
    "product_line_code",
    "effective_date",
    "expiration_date",
)

# Maps each payment type to the column that holds its total.
PAID_BY_TYPE = {
    "INDEMNITY": "paid_indemnity",
    "EXPENSE": "paid_expense",
    "RECOVERY": "recoveries",
}

_PAYMENT_COLUMNS = ["payment_count", *PAID_BY_TYPE.values(), "net_paid"]
_CORRECTION_FLAGS = ("is_reported_date_corrected", "is_reserve_corrected")


def claim_payment_totals(payments: DataFrame, as_of: date) -> DataFrame:
    """Aggregate payments per claim through the as-of date. Recoveries are already negative."""
    amount = col("payment_amount")
    totals_by_type = (
        to_money(
            F.sum(when(col("payment_type") == payment_type, amount).otherwise(0))
        ).alias(name)
        for payment_type, name in PAID_BY_TYPE.items()
    )
    return (
        payments.filter(col("payment_date") <= lit(as_of))
        .groupBy("claim_id")
        .agg(
            count("*").alias("payment_count"),
            *totals_by_type,
            to_money(F.sum(amount)).alias("net_paid"),
            F.min("payment_date").alias("first_payment_date"),
            F.max("payment_date").alias("last_payment_date"),
        )
    )


def get_reported_claims(
    claims: DataFrame, policies: DataFrame, as_of: date, hot_policies: HotKeys = None
) -> DataFrame:
    """Return valid claims: those reported by the as-of date, inner joined to their policy."""
    reported_claims = claims.filter(col("reported_date") <= lit(as_of))
    return lookup(reported_claims, policies, ["policy_id"], "inner", hot_policies)


def valid_claims(
    claims: DataFrame, policies: DataFrame, as_of: date, hot_policies: HotKeys = None
) -> DataFrame:
    """Return ``get_reported_claims`` with the ``POLICY_DETAILS`` and claim age columns.

    Status, reserve and close date are the latest values, even if loaded after the as-of date.
    """
    policy_details = policies.select("policy_id", *POLICY_DETAILS)
    loss_date = col("loss_date")
    age_columns = claim_age_columns(as_of)
    is_within_term = (loss_date >= col("effective_date")) & (
        loss_date < col("expiration_date")
    )
    reported_claims = get_reported_claims(claims, policy_details, as_of, hot_policies)
    return reported_claims.withColumns(
        age_columns | {"is_loss_within_term": is_within_term}
    )


def claim_age_columns(as_of: date) -> dict[str, Column]:
    """Return the open flag and age expressions, which depend only on the claim header."""
    return {
        "is_open": col("claim_status") == "OPEN",
        "days_to_report": datediff("reported_date", "loss_date"),
        "days_open": datediff(coalesce("closed_date", lit(as_of)), "reported_date"),
    }


def claims_enriched(valid_claims_df: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Enrich valid claims with their payment totals to date and incurred loss."""
    return (
        valid_claims_df.join(payment_totals, "claim_id", "left")
        .fillna(0, _PAYMENT_COLUMNS)
        .select(
            "claim_id",
            "claim_number",
            "policy_id",
            "customer_id",
            "product_line_code",
            "loss_date",
            "reported_date",
            "closed_date",
            "claim_status",
            "cause_of_loss",
            "is_open",
            "case_reserve",
            *_PAYMENT_COLUMNS,
            to_money(col("net_paid") + col("case_reserve")).alias("incurred_loss"),
            "days_to_report",
            "days_open",
            "is_loss_within_term",
            *_CORRECTION_FLAGS,
        )
    )


def fct_claims(
    enriched_claims: DataFrame, dim_policy: DataFrame, hot_policies: HotKeys = None
) -> DataFrame:
    """Build the claim fact: one row per valid claim, with the policy version at its loss date.

    The limit and deductible are informational; they are not applied to any amount.
    """
    range_columns = ("effective_from", "effective_to")
    versions = dim_policy.select(
        "policy_id",
        *range_columns,
        "policy_version_sk",
        col("coverage_limit").alias("coverage_limit_at_loss"),
        col("deductible").alias("deductible_at_loss"),
    )
    return point_in_time_join(
        enriched_claims,
        versions,
        ["policy_id"],
        "loss_date",
        *range_columns,
        hot_policies,
    ).select(
        surrogate_key("claim_id").alias("claim_sk"),
        "claim_id",
        "claim_number",
        "policy_id",
        "policy_version_sk",
        surrogate_key("customer_id").alias("customer_sk"),
        "product_line_code",
        date_key("loss_date").alias("loss_date_key"),
        "loss_date",
        month_start("loss_date").alias("accident_month"),
        "reported_date",
        "closed_date",
        "claim_status",
        "is_open",
        "cause_of_loss",
        "case_reserve",
        *_PAYMENT_COLUMNS,
        "incurred_loss",
        "coverage_limit_at_loss",
        "deductible_at_loss",
        "days_to_report",
        "days_open",
        "is_loss_within_term",
        *_CORRECTION_FLAGS,
    )


def fct_claim_payments(
    payments: DataFrame,
    valid_claims_df: DataFrame,
    claim_columns: Sequence[str] = (),
    hot_claims: HotKeys = None,
) -> DataFrame:
    """Build the payment fact from all payments on valid claims, regardless of payment date.

    Args:
        claim_columns: Additional claim columns to append to each payment.
    """
    claims = valid_claims_df.select(
        "claim_id", "policy_id", "product_line_code", *claim_columns
    )
    return lookup(payments, claims, ["claim_id"], "inner", hot_claims).select(
        surrogate_key("payment_id").alias("payment_sk"),
        "payment_id",
        "claim_id",
        "policy_id",
        "product_line_code",
        "payment_date",
        month_start("payment_date").alias("payment_month"),
        "payment_type",
        "payment_amount",
        (col("payment_type") == "RECOVERY").alias("is_recovery"),
        LOADED_AT,
        *claim_columns,
    )


def with_processed_at(df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add a processing timestamp column, defaulting to the query start time."""
    timestamp = (
        timestamp_ntz_literal(processed_at) if processed_at else localtimestamp()
    )
    return df.withColumn(PROCESSED_AT, timestamp)
