"""Type-agnostic column helpers for surrogate keys, null-safe comparisons and clamping."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, when

ColumnOrName = Column | str

# Delimiter and null placeholder used when concatenating surrogate key columns.
KEY_SEPARATOR = "|"
KEY_NULL_PLACEHOLDER = "_null_"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns, cast to strings and concatenated.

    Facts and dimensions compute the key the same way, so no lookup join is needed.
    """
    string_cols = (
        coalesce(as_column(col).cast("string"), lit(KEY_NULL_PLACEHOLDER))
        for col in cols
    )
    return md5(concat_ws(KEY_SEPARATOR, *string_cols))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: two nulls are equal, and the result is never null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def floor_and_flag(
    value: ColumnOrName, lower_bound: ColumnOrName
) -> tuple[Column, Column]:
    """Return the value clamped to ``lower_bound`` and a flag for whether it was clamped.

    Unlike ``greatest``, this preserves null values.
    """
    is_below_bound = as_column(value) < as_column(lower_bound)
    return (
        when(is_below_bound, as_column(lower_bound)).otherwise(as_column(value)),
        is_below_bound,
    )
