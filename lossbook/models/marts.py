"""Reporting marts for monthly loss ratios and open claim aging."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from lossbook.functions.columns import surrogate_key
from lossbook.functions.dates import in_month_range, month_start
from lossbook.functions.money import to_money, money_or_zero, ratio, sum_money
from lossbook.operators.grids import (
    Band,
    band_grid,
    band_number,
    month_grid,
    union_by_name,
    zero_fill_grid,
)

LINE_MONTH_KEYS = ("product_line_code", "calendar_month")
TRAILING_MONTHS = 12

# Aging buckets by days since the claim was reported.
AGING_BUCKETS = (
    Band("0-30 days", 0, 30),
    Band("31-90 days", 31, 90),
    Band("91-180 days", 91, 180),
    Band("181-365 days", 181, 365),
    Band("365+ days", 366, 100000),
)


def losses_from_facts(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Union the two loss facts: paid loss by payment month and incurred loss by accident month."""
    line_key = "product_line_code"
    paid = payments.select(
        line_key, col("payment_month").alias("calendar_month"), "payment_amount"
    )
    incurred = claims.select(
        line_key, col("accident_month").alias("calendar_month"), "incurred_loss"
    )
    return union_by_name([paid, incurred.withColumn("is_claim", lit(True))])


def losses_from_claims(
    valid_claims_df: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return rows with the same totals as ``losses_from_facts``, without building either fact.

    Payments are pre-aggregated to one row per claim, with at most one array entry per month.
    Each input is therefore read once, and the join is one-to-one even for heavily skewed claims.
    """
    amount_to_date = when(col("payment_date") <= lit(as_of), col("payment_amount"))
    payments_by_claim = (
        payments.groupBy("claim_id", month_start("payment_date").alias("month"))
        .agg(
            F.sum("payment_amount").alias("amount"),
            F.sum(amount_to_date).alias("counted"),
        )
        .groupBy("claim_id")
        .agg(
            collect_list(struct("month", "amount")).alias("months"),
            to_money(F.sum("counted")).alias("net_paid"),
        )
    )
    incurred = to_money(money_or_zero("net_paid") + col("case_reserve"))
    claim_entry = array(
        struct(month_start("loss_date").alias("month"), incurred.alias("amount"))
    )
    entries = posexplode(coalesce(concat(claim_entry, "months"), claim_entry)).alias(
        "place", "entry"
    )
    is_claim = col("place") == 0
    return (
        valid_claims_df.join(payments_by_claim, "claim_id", "left")
        .select("product_line_code", entries)
        .select(
            "product_line_code",
            col("entry.month").alias("calendar_month"),
            when(~is_claim, col("entry.amount")).alias("payment_amount"),
            when(is_claim, col("entry.amount")).alias("incurred_loss"),
            when(is_claim, True).alias("is_claim"),
        )
    )


def loss_ratio_monthly(
    premium: DataFrame,
    losses: DataFrame,
    product_lines: DataFrame,
    start: date,
    as_of: date,
) -> DataFrame:
    """Compute monthly and trailing 12-month loss ratios per product line against pricing targets.

    Each product line gets a row for every month from ``start`` through ``as_of``; facts outside
    that grid are dropped. Premium and losses share one aggregation, so only totals per product
    line and month are shuffled.
    """
    line_key = "product_line_code"
    premium_amounts = premium.select(
        *LINE_MONTH_KEYS, "written_premium", "earned_premium"
    )
    facts = union_by_name([premium_amounts, losses]).filter(
        in_month_range("calendar_month", start, as_of)
    )
    totals = facts.groupBy(*LINE_MONTH_KEYS).agg(
        sum_money("written_premium").alias("written_premium"),
        sum_money("earned_premium").alias("earned_premium"),
        sum_money("payment_amount").alias("paid_loss"),
        sum_money("incurred_loss").alias("incurred_loss"),
        count("is_claim").alias("claim_count"),
    )
    trailing_window = (
        Window.partitionBy(line_key)
        .orderBy("calendar_month")
        .rowsBetween(1 - TRAILING_MONTHS, 0)
    )
    rolling_earned = "rolling_12m_earned_premium"
    rolling_incurred = "rolling_12m_incurred_loss"
    monthly_totals = zero_fill_grid(
        month_grid(product_lines, start, as_of), totals, LINE_MONTH_KEYS
    ).withColumns(
        {
            rolling_earned: to_money(F.sum("earned_premium").over(trailing_window)),
            rolling_incurred: to_money(F.sum("incurred_loss").over(trailing_window)),
        }
    )
    return monthly_totals.select(
        surrogate_key(*LINE_MONTH_KEYS).alias("loss_ratio_month_sk"),
        "calendar_month",
        line_key,
        "product_line_name",
        "line_of_business",
        "written_premium",
        "earned_premium",
        "paid_loss",
        "incurred_loss",
        "claim_count",
        ratio("paid_loss", "earned_premium").alias("paid_loss_ratio"),
        ratio("incurred_loss", "earned_premium").alias("incurred_loss_ratio"),
        rolling_earned,
        rolling_incurred,
        ratio(rolling_incurred, rolling_earned).alias("rolling_12m_loss_ratio"),
        "target_loss_ratio",
        ratio(rolling_incurred, rolling_earned, minus="target_loss_ratio").alias(
            "rolling_12m_variance_to_target"
        ),
    )


def claims_aging(claims: DataFrame, product_lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open claims by product line and aging bucket, including empty buckets."""
    return build_aging_report(claims.filter("is_open"), lit(1), product_lines, as_of)


def build_aging_report(
    open_claims: DataFrame, claim_count: Column, product_lines: DataFrame, as_of: date
) -> DataFrame:
    """Build ``claims_aging`` from open claims, optionally pre-aggregated by product line and age.

    Args:
        claim_count: The number of open claims that each input row represents.
    """
    group_keys = ("product_line_code", "bucket_order")
    avg_days_open = to_money(F.sum(claim_count * col("days_open"))) / F.sum(claim_count)
    totals = (
        open_claims.withColumn("bucket_order", band_number("days_open", AGING_BUCKETS))
        .groupBy(*group_keys)
        .agg(
            F.sum(claim_count).alias("open_claim_count"),
            sum_money("case_reserve").alias("case_reserve"),
            sum_money("net_paid").alias("net_paid_to_date"),
            sum_money("incurred_loss").alias("incurred_loss"),
            avg_days_open.cast("decimal(10,1)").alias("avg_days_open"),
            F.max("days_open").alias("max_days_open"),
        )
    )
    grid = band_grid(product_lines, AGING_BUCKETS, "bucket_order", "aging_bucket")
    return zero_fill_grid(
        grid, totals, group_keys, keep_null=["avg_days_open", "max_days_open"]
    ).select(
        surrogate_key("product_line_code", "aging_bucket").alias("aging_sk"),
        lit(as_of).alias("as_of_date"),
        "product_line_code",
        "product_line_name",
        "bucket_order",
        "aging_bucket",
        *(name for name in totals.columns if name not in group_keys),
    )
