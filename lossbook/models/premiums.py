"""Written and earned premium.

An installment is written in full in the month its coverage starts. It is earned daily through
the as-of date, excluding days on or after the policy's cancellation date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lpad,
    sequence,
    when,
)

from lossbook.functions.columns import surrogate_key
from lossbook.functions.money import to_money
from lossbook.models.policies import is_in_force_on
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import skew_split_join, lookup
from lossbook.operators.proration import accrued_days, prorate_by_month
from lossbook.operators.sequences import cumulative_frame
from lossbook.operators.skew import HotKeys

INSTALLMENTS_PER_YEAR = 12
AMOUNT_COLUMNS = ("written_premium", "earned_premium")
POLICY_MONTH_KEYS = ("policy_id", "customer_id", "product_line_code", "calendar_month")
# Policy columns joined onto each installment.
COVERAGE_COLUMNS = (
    "policy_id",
    "customer_id",
    "product_line_code",
    "cancellation_date",
)

_PERIOD_COLUMNS = ("coverage_start_date", "coverage_end_date")


def billed_installments(
    premiums: DataFrame, policy_coverage: DataFrame, hot_policies: HotKeys = None
) -> DataFrame:
    """Inner join installments to their policy's customer, product line and cancellation date."""
    return lookup(
        premiums,
        policy_coverage.select(*COVERAGE_COLUMNS),
        ["policy_id"],
        "inner",
        hot_policies,
    )


def earned_days(as_of: date) -> Column:
    """Return a billed installment's earned day count, or null if its coverage period is empty."""
    return accrued_days(*_PERIOD_COLUMNS, _earning_cutoff_date(as_of))


def premium_pieces(installments: DataFrame, as_of: date, *carried: str) -> DataFrame:
    """Compute written and earned premium per billed installment and month.

    Args:
        carried: Additional columns to pass through to the output.
    """
    prorated = prorate_by_month(
        installments, "written_premium", *_PERIOD_COLUMNS, _earning_cutoff_date(as_of)
    )
    written_premium = when(col("is_first_month"), col("written_premium")).otherwise(0)
    return prorated.select(
        "premium_id",
        "policy_id",
        "customer_id",
        "product_line_code",
        "cancellation_date",
        "calendar_month",
        to_money(written_premium).alias("written_premium"),
        col("prorated").alias("earned_premium"),
        *carried,
    )


def premium_earned_monthly(pieces: DataFrame) -> DataFrame:
    """Project the output of ``premium_pieces`` to the published schema."""
    return pieces.drop("customer_id", "cancellation_date")


def build_premium_fact(
    premiums: DataFrame,
    policy_coverage: DataFrame,
    as_of: date,
    hot_policies: HotKeys = None,
) -> DataFrame:
    """Build ``fct_premium_earned`` from staged installments, shuffling them only once.

    The join, monthly aggregation and running totals share one partitioning by policy. For hot
    policies, installments are instead spread across partitions and partially aggregated by month.
    """
    join_splits = skew_split_join(
        premiums, policy_coverage.select(*COVERAGE_COLUMNS), ["policy_id"], hot_policies
    )
    sum_exprs = [to_money(F.sum(name)).alias(name) for name in AMOUNT_COLUMNS]
    return union_by_name(
        fct_premium_earned(
            premium_pieces(installments, as_of)
            .groupBy(*POLICY_MONTH_KEYS)
            .agg(*sum_exprs)
        )
        for installments in join_splits
    )


def fct_premium_earned(monthly_premium: DataFrame) -> DataFrame:
    """Add running totals and surrogate keys to premium aggregated by ``POLICY_MONTH_KEYS``."""
    cumulative_window = cumulative_frame(
        Window.partitionBy("policy_id").orderBy(asc_nulls_last("calendar_month"))
    )
    cumulative_columns = {
        f"cumulative_{name}": to_money(F.sum(name).over(cumulative_window))
        for name in AMOUNT_COLUMNS
    }
    running_totals = monthly_premium.withColumns(cumulative_columns)
    return running_totals.withColumns(premium_surrogate_keys()).select(
        "premium_month_sk",
        "policy_id",
        "customer_id",
        "customer_sk",
        "product_line_code",
        "calendar_month",
        *AMOUNT_COLUMNS,
        *cumulative_columns,
    )


def premium_surrogate_keys() -> dict[str, Column]:
    """Return the premium fact's surrogate key expressions, derived from its other columns."""
    return {
        "premium_month_sk": surrogate_key("policy_id", "calendar_month"),
        "customer_sk": surrogate_key("customer_id"),
    }


def installment_schedule(timeline: DataFrame, as_of: date) -> DataFrame:
    """Return the monthly installments each policy should have been billed by the as-of date.

    Each is one twelfth of the annual premium in force on its coverage start date. Periods are
    offset from the effective date, so a short month does not shift later start dates.
    """
    installment_number = col("installment_number")
    start_date = col("coverage_start_date")
    due_installments = (
        timeline.filter(col("cancellation_date").isNull())
        .withColumn(
            "installment_number", explode(sequence(lit(1), lit(INSTALLMENTS_PER_YEAR)))
        )
        .withColumn(
            "coverage_start_date", add_months("effective_date", installment_number - 1)
        )
        .filter(is_in_force_on(start_date) & (start_date <= lit(as_of)))
    )
    return due_installments.select(
        concat_ws(
            "-", "policy_id", lpad(installment_number.cast("string"), 2, "0")
        ).alias("premium_id"),
        "policy_id",
        installment_number,
        start_date,
        add_months("effective_date", installment_number).alias("coverage_end_date"),
        to_money(col("annual_premium") / INSTALLMENTS_PER_YEAR).alias(
            "written_premium"
        ),
    )


def _earning_cutoff_date(as_of: date) -> Column:
    return least("cancellation_date", lit(as_of + timedelta(days=1)))
