"""Premium analytics: unearned premium, premium in force, and the drivers of its change.

Balances are computed from movements. Each policy emits a few signed delta rows at its change
points. These are aggregated by line and period, so running totals only process the aggregates.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from lossbook.functions.dates import month_start
from lossbook.functions.money import to_money, money_or_zero, sum_money
from lossbook.models.marts import LINE_MONTH_KEYS
from lossbook.models.policies import build_policy_history
from lossbook.operators.grids import month_grid, zero_fill_grid
from lossbook.operators.sequences import cumulative_frame

ALL_LABEL = "(all)"

# HyperLogLog with 2^14 registers has a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def unearned_premium_monthly(
    pieces: DataFrame, product_lines: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Roll unearned premium forward by month, split between active and cancelled policies."""
    monthly_totals = (
        pieces.filter(isnotnull("earned_premium"))
        .groupBy(
            *LINE_MONTH_KEYS, month_start("cancellation_date").alias("cancelled_in")
        )
        .agg(
            sum_money("written_premium").alias("written"),
            sum_money("earned_premium").alias("earned"),
        )
    )
    # Months before the start roll into the opening balance. An amount counts as cancelled from
    # its booking month or the cancellation month, whichever is later.
    first_month = lit(start.replace(day=1))
    unearned = col("written") - col("earned")
    booking_month = greatest("calendar_month", first_month)
    cancelled_month = when(
        isnotnull("cancelled_in"), greatest(booking_month, "cancelled_in")
    )
    is_booking = col("entry") == 0
    is_period_activity = is_booking & (col("calendar_month") >= first_month)
    movements = (
        monthly_totals.select(
            "*",
            posexplode(array(booking_month, cancelled_month)).alias("entry", "month"),
        )
        .groupBy("product_line_code", "month")
        .agg(
            sum_money(when(is_period_activity, col("written"))).alias(
                "written_premium"
            ),
            sum_money(when(is_period_activity, col("earned"))).alias("earned_premium"),
            sum_money(when(is_booking, unearned)).alias("added"),
            sum_money(when(~is_booking, unearned)).alias("stranded"),
        )
        .withColumnRenamed("month", "calendar_month")
    )
    closing = _running_total("added", "calendar_month")
    cancelled = _running_total("stranded", "calendar_month")
    opening = closing - col("written_premium") + col("earned_premium")
    return zero_fill_grid(
        month_grid(product_lines, start, as_of), movements, LINE_MONTH_KEYS
    ).select(
        *LINE_MONTH_KEYS,
        to_money(opening).alias("opening_unearned"),
        "written_premium",
        "earned_premium",
        to_money(closing).alias("closing_unearned"),
        to_money(cancelled).alias("cancelled_unearned"),
        to_money(closing - cancelled).alias("active_unearned"),
    )


def policies_in_force_daily(
    timeline: DataFrame, product_lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute daily in-force policy count, annual premium and total limit over ``[start, end)``."""
    valid_from = col("version_start_date")
    valid_to = least("version_end_date", "expiration_date")
    sign = 1 - 2 * col("edge")
    movements = (
        timeline.filter(isnull("cancellation_date") & (valid_from < valid_to))
        .select("*", posexplode(array(valid_from, valid_to)).alias("edge", "day"))
        .groupBy("product_line_code", greatest("day", lit(start)).alias("date_day"))
        .agg(
            F.sum(sign).alias("policies"),
            sum_money(sign * col("annual_premium")).alias("premium"),
            sum_money(sign * col("coverage_limit")).alias("limits"),
        )
    )
    days = sequence(lit(start), lit(end - timedelta(days=1)))
    grid = product_lines.select("product_line_code", explode(days).alias("date_day"))
    return zero_fill_grid(grid, movements, grid.columns).select(
        *grid.columns,
        _running_total("policies", "date_day").alias("policies_in_force"),
        to_money(_running_total("premium", "date_day")).alias("premium_in_force"),
        to_money(_running_total("limits", "date_day")).alias("limit_in_force"),
    )


def premium_bridge(
    timeline: DataFrame, product_lines: DataFrame, start: date, as_of: date
) -> DataFrame:
    """Break down each month's change in in-force annual premium into its four movement types."""
    first_month = start.replace(day=1)
    status = col("policy_status")
    prior_premium = col("was")
    current_premium = col("now")
    in_force_premium = when(status == "ACTIVE", money_or_zero("annual_premium"))
    changes = build_policy_history(
        timeline, first_month - timedelta(days=1), as_of
    ).withColumns(
        {
            "now": in_force_premium,
            "was": lag(in_force_premium).over(
                Window.partitionBy("policy_id").orderBy("as_of_date")
            ),
            "calendar_month": greatest(month_start("as_of_date"), lit(first_month)),
        }
    )
    is_new = prior_premium.isNull() & (col("as_of_date") >= lit(first_month))
    movement_cols = ("new_business", "endorsements", "cancellations", "expiries")
    movements = changes.groupBy(*LINE_MONTH_KEYS).agg(
        sum_money(when(is_new, current_premium)).alias("new_business"),
        sum_money(current_premium - prior_premium).alias("endorsements"),
        sum_money(when(status == "CANCELLED", prior_premium)).alias("cancellations"),
        sum_money(when(status == "EXPIRED", prior_premium)).alias("expiries"),
        sum_money(money_or_zero(current_premium) - money_or_zero(prior_premium)).alias(
            "moved"
        ),
    )
    closing = _running_total("moved", "calendar_month")
    net_change = expr("new_business + endorsements - cancellations - expiries")
    return zero_fill_grid(
        month_grid(product_lines, start, as_of), movements, LINE_MONTH_KEYS
    ).select(
        *LINE_MONTH_KEYS,
        to_money(closing - net_change).alias("opening_premium"),
        *movement_cols,
        to_money(closing).alias("closing_premium"),
    )


def insured_customers(premium: DataFrame) -> DataFrame:
    """Estimate distinct counts of customers and policies earning premium, by line and period.

    HyperLogLog sketches are built once per line and month, then merged for years and totals. A
    customer insured in several months or lines is therefore counted once in each rollup.
    """
    id_cols_by_metric = {
        "approx_customers": "customer_id",
        "approx_policies": "policy_id",
    }
    # Prefix the ids because HLL sketches ignore empty strings, which are valid ids here.
    sketches = (
        hll_sketch_agg(concat(lit("#"), column), _HLL_LG_CONFIG_K).alias(name)
        for name, column in id_cols_by_metric.items()
    )
    monthly_sketches = (
        premium.filter("earned_premium > 0")
        .groupBy(*LINE_MONTH_KEYS)
        .agg(
            count("*").alias("rows"), F.sum("earned_premium").alias("earned"), *sketches
        )
    )
    year = F.year("calendar_month")
    month = F.month("calendar_month")
    periods = array(
        format_string("%04d-%02d", year, month),
        format_string("%04d", year),
        lit(ALL_LABEL),
    )
    return (
        monthly_sketches.withColumn(
            "product_line_code", explode(array("product_line_code", lit(ALL_LABEL)))
        )
        .withColumn("period", explode(periods))
        .groupBy("product_line_code", "period")
        .agg(
            F.sum("rows").alias("policy_months"),
            sum_money("earned").alias("earned_premium"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_cols_by_metric
            ),
        )
    )


def _running_total(amount_col: str, period_col: str) -> Column:
    return F.sum(amount_col).over(
        cumulative_frame(Window.partitionBy("product_line_code").orderBy(period_col))
    )
