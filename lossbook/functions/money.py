"""Exact decimal arithmetic for monetary amounts, rounding half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from lossbook.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
RATIO_TYPE = "decimal(10,4)"
CENT = Decimal("0.01")


def to_money(amount: ColumnOrName) -> Column:
    """Cast the amount to ``MONEY_TYPE``, rounding to cents."""
    return as_column(amount).cast(MONEY_TYPE)


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to ``MONEY_TYPE``, replacing null with 0."""
    return to_money(coalesce(amount, lit(0)))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def cents_to_dollars(cents: ColumnOrName, scale: int = 2) -> Column:
    """Convert integer cents to dollars. Amounts that overflow 18 digits return null."""
    return (as_column(cents) * lit(CENT)).try_cast(f"decimal(18,{scale})")


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("long")


def prorate_cents(cents: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``cents * numerator / denominator`` rounded to a whole cent.

    Requires ``0 <= numerator <= denominator``. The quotient and remainder of
    ``cents / denominator`` are scaled separately to avoid overflow.
    """
    rounding_offset = when(cents < 0, -denominator).otherwise(denominator)
    remainder = call_function(
        "div", 2 * (cents % denominator) * numerator + rounding_offset, 2 * denominator
    )
    return call_function("div", cents, denominator) * numerator + remainder


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    minus: ColumnOrName | None = None,
) -> Column:
    """Divide to four decimal places, returning null on division by zero or overflow.

    The decimal division keeps 20 places, so exact ties are rounded correctly. ``minus``
    is subtracted before rounding.
    """
    quotient = try_divide(to_money(numerator), to_money(denominator))
    if minus is not None:
        quotient -= as_column(minus)
    return quotient.try_cast(RATIO_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
