"""Staging: clean raw rows, then deduplicate to the latest version of each record.

Invalid rows are not filtered out. Orphaned records, unknown codes and unparseable dates (as
null) are all kept so that the data tests can report them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower

from lossbook.functions.columns import floor_and_flag
from lossbook.functions.dates import parse_date
from lossbook.functions.money import cents_to_dollars
from lossbook.functions.text import blank_to_null, clean_code, trimmed
from lossbook.operators.dedupe import latest_per_key
from lossbook.sources.schemas import LOADED_AT, id_column


def clean_product_lines(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_convert_columns(clean_code, "product_line_code"),
        *_convert_columns(trimmed, "product_line_name", "line_of_business"),
        "target_loss_ratio",
        "is_active",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_convert_columns(trimmed, "customer_id"),
        *_convert_columns(blank_to_null, "first_name"),
        *_convert_columns(trimmed, "last_name"),
        lower(trimmed("email")).alias("email"),
        *_convert_columns(clean_code, "state_code"),
        *_convert_columns(parse_date, "date_of_birth"),
        parse_date("customer_since").alias("customer_since_date"),
        *_convert_columns(clean_code, "customer_type"),
        LOADED_AT,
    )


def clean_policies(raw: DataFrame) -> DataFrame:
    """Clean policies. ``bound_`` columns hold the terms at issue; changes have their own feed."""
    return raw.select(
        *_convert_columns(trimmed, "policy_id", "policy_number", "customer_id"),
        *_convert_columns(clean_code, "product_line_code"),
        *_convert_columns(parse_date, "effective_date", "expiration_date"),
        cents_to_dollars("annual_premium_cents").alias("bound_annual_premium"),
        cents_to_dollars("coverage_limit_cents").alias("bound_coverage_limit"),
        cents_to_dollars("deductible_cents").alias("bound_deductible"),
        clean_code("policy_status").alias("bound_status"),
        *_convert_columns(clean_code, "sales_channel"),
        LOADED_AT,
    )


def clean_policy_changes(raw: DataFrame) -> DataFrame:
    """Clean policy changes. A null amount leaves the term unchanged; zero sets it to zero."""
    return raw.select(
        *_convert_columns(trimmed, "change_id", "policy_id"),
        *_convert_columns(parse_date, "change_effective_date"),
        *_convert_columns(clean_code, "change_type"),
        *_convert_columns(
            _from_cents, "new_annual_premium", "new_coverage_limit", "new_deductible"
        ),
        LOADED_AT,
    )


def clean_premiums(raw: DataFrame) -> DataFrame:
    return raw.select(
        *_convert_columns(trimmed, "premium_id", "policy_id"),
        "installment_number",
        *_convert_columns(parse_date, "coverage_start_date", "coverage_end_date"),
        *_convert_columns(_from_cents, "written_premium"),
        LOADED_AT,
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Clean claims, correcting and flagging two data entry errors.

    A reported date before the loss date is set to the loss date, and a negative reserve to zero.
    """
    parsed = raw.withColumns(
        {
            name: parse_date(name)
            for name in ("loss_date", "reported_date", "closed_date")
        }
    )
    reported_date, is_reported_date_corrected = floor_and_flag(
        "reported_date", "loss_date"
    )
    reserve_cents, is_reserve_corrected = floor_and_flag("case_reserve_cents", lit(0))
    return parsed.select(
        *_convert_columns(trimmed, "claim_id", "claim_number", "policy_id"),
        "loss_date",
        reported_date.alias("reported_date"),
        "closed_date",
        *_convert_columns(clean_code, "claim_status", "cause_of_loss"),
        cents_to_dollars(reserve_cents).alias("case_reserve"),
        is_reported_date_corrected.alias("is_reported_date_corrected"),
        is_reserve_corrected.alias("is_reserve_corrected"),
        LOADED_AT,
    )


def clean_claim_payments(raw: DataFrame) -> DataFrame:
    """Clean claim payments. Amounts keep their source sign; recoveries are already negative."""
    return raw.select(
        *_convert_columns(trimmed, "payment_id", "claim_id"),
        *_convert_columns(parse_date, "payment_date"),
        *_convert_columns(clean_code, "payment_type"),
        cents_to_dollars("amount_cents").alias("payment_amount"),
        LOADED_AT,
    )


_CLEANERS = {
    "product_lines": clean_product_lines,
    "customers": clean_customers,
    "policies": clean_policies,
    "policy_changes": clean_policy_changes,
    "premiums": clean_premiums,
    "claims": clean_claims,
    "claim_payments": clean_claim_payments,
}


def clean_feed(feed: str, raw: DataFrame) -> DataFrame:
    """Convert every row of a feed to its staging schema, including superseded versions."""
    return _CLEANERS[feed](raw)


def get_latest_versions(
    feed: str, cleaned: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate cleaned rows, keeping the most recently loaded row for each ID.

    Args:
        columns: Columns to return besides the ID. Defaults to all; selecting fewer is cheaper.
    """
    return latest_per_key(cleaned, [id_column(feed)], [LOADED_AT], columns)


def stage_feed(
    feed: str, raw: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean and deduplicate a feed that may deliver a record more than once."""
    return get_latest_versions(feed, clean_feed(feed, raw), columns)


def _convert_columns(convert: Callable[[str], Column], *names: str) -> list[Column]:
    return [convert(name).alias(name) for name in names]


def _from_cents(name: str) -> Column:
    return cents_to_dollars(f"{name}_cents")
