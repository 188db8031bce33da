"""Daily proration of amounts across calendar months, exact to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from lossbook.functions.dates import month_start, months_apart
from lossbook.functions.money import cents_to_dollars, prorate_cents, to_cents


def accrued_days(start: str, end: str, cutoff: Column) -> Column:
    """Count the days in ``[start, end)`` before ``cutoff``; null for an empty period."""
    days = greatest(datediff(least(end, cutoff), start), lit(0))
    return when(col(start) < col(end), days)


def prorate_by_month(
    df: DataFrame, amount: str, start: str, end: str, cutoff: Column
) -> DataFrame:
    """Prorate each row's amount over the months that overlap ``[start, end)``, without a shuffle.

    Adds ``calendar_month``, ``is_first_month`` and ``prorated``. Nothing accrues on or after
    ``cutoff``. Each monthly amount is the difference between two rounded cumulative amounts, so
    the months sum to the rounded total. An empty period yields one row with a null ``prorated``.
    """
    has_days = col(start) < col(end)
    max_month_offset = when(has_days, months_apart(start, date_sub(end, 1))).otherwise(
        0
    )
    monthly_df = (
        df.withColumns(
            {
                "_cents": to_cents(amount),
                "_days": when(has_days, datediff(end, start)),
                "_accrued_days": accrued_days(start, end, cutoff),
                "calendar_month": month_start(start),
            }
        )
        .withColumn("_offset", explode(sequence(lit(0), max_month_offset)))
        .withColumn("calendar_month", add_months("calendar_month", "_offset"))
    )

    def cents_accrued_before(day: Column) -> Column:
        days = least(greatest(datediff(day, start), lit(0)), "_accrued_days")
        return prorate_cents(col("_cents"), days, col("_days"))

    month = col("calendar_month")
    monthly_cents = cents_accrued_before(add_months(month, 1)) - cents_accrued_before(
        month
    )
    return monthly_df.select(
        *df.columns,
        month,
        (col("_offset") == 0).alias("is_first_month"),
        cents_to_dollars(monthly_cents).alias("prorated"),
    )
