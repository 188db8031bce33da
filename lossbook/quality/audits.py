"""Reconciliations of records and amounts between the source feeds and the marts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lossbook.functions.columns import is_distinct_from, is_true
from lossbook.functions.dates import in_month_range
from lossbook.functions.money import to_money, sum_money
from lossbook.models.marts import AGING_BUCKETS
from lossbook.operators.grids import band_number, union_by_name
from lossbook.operators.joins import as_of_join, lookup
from lossbook.operators.sequences import previous_row, scan
from lossbook.operators.skew import HotKeys


def excluded_records(
    policies: DataFrame,
    changes: DataFrame,
    premiums: DataFrame,
    claims: DataFrame,
    payments: DataFrame,
    as_of: date,
    get_hot_keys: Callable[[str], HotKeys] = lambda feed: None,
) -> DataFrame:
    """Return every staged record excluded from the fact tables, with its reason and amount."""

    def select_excluded(
        df: DataFrame, feed: str, id_col: str, parent_col: str, amount_col: str
    ) -> DataFrame:
        return df.filter(isnotnull("reason")).select(
            lit(feed).alias("feed"),
            col(id_col).alias("record_id"),
            col(parent_col).alias("parent_id"),
            "reason",
            col(amount_col).alias("amount"),
        )

    policy_ids = policies.select("policy_id", lit(True).alias("has_policy"))

    def find_orphans(
        df: DataFrame, feed: str, id_col: str, amount_col: str
    ) -> DataFrame:
        unmatched = lookup(
            df, policy_ids, ["policy_id"], "left_anti", get_hot_keys(feed)
        )
        flagged = unmatched.withColumn("reason", lit("NO_POLICY"))
        return select_excluded(flagged, feed, id_col, "policy_id", amount_col)

    flagged_claims = lookup(
        claims, policy_ids, ["policy_id"], hot=get_hot_keys("claims")
    ).withColumn(
        "reason",
        when(isnull("has_policy"), "NO_POLICY")
        .when(isnull("reported_date"), "NO_REPORT_DATE")
        .when(col("reported_date") > lit(as_of), "NOT_YET_REPORTED"),
    )
    parent_claims = flagged_claims.select(
        "claim_id", isnotnull("reason").alias("claim_excluded")
    )
    hot_claims = get_hot_keys("claim_payments")
    flagged_payments = lookup(
        payments, parent_claims, ["claim_id"], hot=hot_claims
    ).withColumn(
        "reason",
        when(isnull("claim_excluded"), "NO_CLAIM").when(
            col("claim_excluded"), "CLAIM_EXCLUDED"
        ),
    )
    return union_by_name(
        [
            find_orphans(changes, "policy_changes", "change_id", "new_annual_premium"),
            find_orphans(premiums, "premiums", "premium_id", "written_premium"),
            select_excluded(
                flagged_claims, "claims", "claim_id", "policy_id", "case_reserve"
            ),
            select_excluded(
                flagged_payments,
                "claim_payments",
                "payment_id",
                "claim_id",
                "payment_amount",
            ),
        ]
    )


def billing_reconciliation(
    schedule: DataFrame, premiums: DataFrame, policies: DataFrame, as_of: date
) -> DataFrame:
    """Return policies whose installments are missing, unexpected or differ from the schedule."""
    join_keys = ["policy_id", "premium_id"]
    terms = struct("coverage_start_date", "coverage_end_date", "written_premium")
    due_premiums = premiums.filter(~is_true(col("coverage_start_date") > lit(as_of)))
    joined = schedule.select(*join_keys, terms.alias("scheduled")).join(
        due_premiums.select(*join_keys, terms.alias("billed")), join_keys, "full"
    )
    scheduled = col("scheduled")
    billed = col("billed")
    policy_totals = joined.groupBy("policy_id").agg(
        count(scheduled).alias("scheduled_count"),
        count(billed).alias("billed_count"),
        count_if(billed.isNull()).alias("missing_count"),
        count_if(scheduled.isNull()).alias("unexpected_count"),
        count_if(scheduled != billed).alias("mismatched_count"),
        sum_money(scheduled["written_premium"]).alias("scheduled_premium"),
        sum_money(billed["written_premium"]).alias("billed_premium"),
    )
    return (
        policy_totals.filter("missing_count + unexpected_count + mismatched_count > 0")
        .join(policies.select("policy_id"), "policy_id")
        .withColumn(
            "difference", to_money(col("billed_premium") - col("scheduled_premium"))
        )
    )


def duplicate_payments(payments: DataFrame, within_days: int = 7) -> DataFrame:
    """Find payments at most ``within_days`` after another with the same claim, type and amount."""
    match_keys = ["claim_id", "payment_type", "payment_amount"]
    outgoing = payments.dropna(subset=[*match_keys, "payment_date"]).filter(
        "payment_amount > 0"
    )
    with_previous = scan(
        outgoing.select("payment_id", *match_keys, "payment_date"),
        match_keys,
        ["payment_date", "payment_id"],
        {"previous": previous_row("payment_id", "payment_date")},
    )
    return with_previous.select(
        "payment_id",
        *match_keys,
        "payment_date",
        col("previous.payment_id").alias("previous_payment_id"),
        datediff("payment_date", "previous.payment_date").alias("days_apart"),
    ).filter(col("days_apart") <= within_days)


def coverage_verification(
    claims: DataFrame, timeline: DataFrame, hot_policies: HotKeys = None
) -> DataFrame:
    """Validate each claim in the fact table against the policy terms in effect on its loss date.

    Month-end snapshots miss changes that are superseded within the month, so the result also
    flags claims whose limit or deductible in the fact table differs from those terms.
    """
    terms = timeline.select(
        "policy_id",
        "version_start_date",
        "event_number",
        "coverage_limit",
        "deductible",
        "cancellation_date",
    )
    finding = (
        when(isnull("loss_date"), "NO_LOSS_DATE")
        .when(~is_true("is_loss_within_term"), "OUTSIDE_TERM")
        .when(isnotnull("cancellation_date"), "CANCELLED")
        .when(col("paid_indemnity") > col("coverage_limit"), "OVER_LIMIT")
        .otherwise("COVERED")
    )
    limit_differs = is_distinct_from("coverage_limit", "coverage_limit_at_loss")
    deductible_differs = is_distinct_from("deductible", "deductible_at_loss")
    date_cols = ("loss_date", "version_start_date")
    return as_of_join(claims, terms, ["policy_id"], *date_cols, hot_policies).select(
        "claim_id",
        "policy_id",
        "loss_date",
        "event_number",
        "coverage_limit",
        "deductible",
        "paid_indemnity",
        finding.alias("finding"),
        (limit_differs | deductible_differs).alias("differs_from_snapshot"),
    )


def fact_breakdown(
    premium: DataFrame,
    payments: DataFrame,
    claims: DataFrame,
    product_lines: DataFrame,
    start: date,
    as_of: date,
) -> DataFrame:
    """Total each mart measure over its fact table, breaking out amounts outside the mart's grid."""

    def build_measure(name: str, amount: Column | str, on_grid: Column) -> Column:
        return struct(
            lit(name).alias("measure"),
            to_money(amount).alias("amount"),
            is_true(on_grid).alias("on_grid"),
        )

    def unpivot_measures(fact: DataFrame, *measures: Column) -> DataFrame:
        return fact.select("product_line_code", inline(array(*measures)))

    premium_in_range, payment_in_range, loss_in_range = (
        in_month_range(month_col, start, as_of)
        for month_col in ("calendar_month", "payment_month", "accident_month")
    )
    has_bucket = band_number("days_open", AGING_BUCKETS).isNotNull()
    amounts = union_by_name(
        [
            unpivot_measures(
                premium,
                build_measure("written_premium", "written_premium", premium_in_range),
                build_measure("earned_premium", "earned_premium", premium_in_range),
            ),
            unpivot_measures(
                payments, build_measure("paid_loss", "payment_amount", payment_in_range)
            ),
            unpivot_measures(
                claims,
                build_measure("incurred_loss", "incurred_loss", loss_in_range),
                build_measure("claim_count", lit(1), loss_in_range),
                build_measure("open_claim_count", when(col("is_open"), 1), has_bucket),
            ),
        ]
    )
    known_lines = product_lines.select("product_line_code", lit(True).alias("is_known"))
    amount = col("amount")
    return (
        amounts.groupBy("measure", "product_line_code", "on_grid")
        .agg(F.sum(amount).alias("amount"))
        .join(known_lines, "product_line_code", "left")
        .groupBy("measure")
        .agg(
            sum_money(amount).alias("fact_total"),
            sum_money(when(isnull("is_known"), amount)).alias("unknown_line"),
            sum_money(when(col("is_known") & ~col("on_grid"), amount)).alias(
                "off_grid"
            ),
        )
    )


def marts_tie_out(
    loss_ratios: DataFrame, aging: DataFrame, breakdown: DataFrame
) -> DataFrame:
    """Reconcile each mart total with ``fact_breakdown``. A nonzero ``unexplained`` is a defect."""
    monthly_cols = (
        "written_premium",
        "earned_premium",
        "paid_loss",
        "incurred_loss",
        "claim_count",
    )
    marts = union_by_name(
        [loss_ratios.select(*monthly_cols), aging.select("open_claim_count")]
    )
    mart_totals = marts.select(*(sum_money(name).alias(name) for name in marts.columns))
    amount_cols = ("fact_total", "mart_total", "unknown_line", "off_grid")
    unexplained = to_money(expr(" - ".join(amount_cols)))
    return (
        mart_totals.unpivot([], None, "measure", "mart_total")
        .join(breakdown, "measure", "left")
        .fillna(0)
        .select("measure", *amount_cols, unexplained.alias("unexplained"))
    )
