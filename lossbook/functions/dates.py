"""Helpers for business dates and NTZ load timestamps, independent of the session time zone."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    datediff,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    regexp_replace,
    sequence,
    transform,
    trunc,
    weekday,
    when,
    year,
)

from lossbook.functions.columns import ColumnOrName, as_column
from lossbook.functions.text import PADDING_CHARS

# Sentinel for the exclusive end date of an open-ended range.
OPEN_END_DATE = date(9999, 12, 31)
DAYS_PER_YEAR = 365.25

# Supported date formats: year-month-day, year/month/day and month/day/year.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_YEAR_FIRST_PATTERN = rf"({_YEAR_PATTERN})([-/])(\d\d?)\2(\d\d?)"
_YEAR_LAST_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})"
_ANY_DATE_PATTERN = rf"\A[{PADDING_CHARS}]*(?:{_YEAR_FIRST_PATTERN}|{_YEAR_LAST_PATTERN})[{PADDING_CHARS}]*\z"
# Year, month and day from either pattern. Groups are numbered because Spark SQL would treat
# ${name} references as variable substitution.
_ISO_REPLACEMENT = "$1$7-$3$5-$4$6"


def is_iso_date_format(text: ColumnOrName) -> Column:
    """Check whether the string exactly matches the YYYY-MM-DD format."""
    return as_column(text).rlike(_ISO_DATE_PATTERN)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in any supported format, ignoring padding. Invalid input returns null.

    Most values are plain ISO dates and need only one regex match and one cast. The rest are
    normalized to ISO first, which is much cheaper than trying each format in turn.
    """
    text = as_column(text)
    normalized = regexp_replace(text, _ANY_DATE_PATTERN, _ISO_REPLACEMENT)
    iso_text = when(is_iso_date_format(text), text).when(
        text.rlike(_ANY_DATE_PATTERN), normalized
    )
    return iso_text.try_cast("date")


def parse_date_sql(text: str) -> str:
    """Return the Spark SQL expression equivalent to ``parse_date`` for a column."""
    normalized = f"regexp_replace({text}, r'{_ANY_DATE_PATTERN}', '{_ISO_REPLACEMENT}')"
    fallback = f"if({text} rlike r'{_ANY_DATE_PATTERN}', {normalized}, null)"
    return (
        f"try_cast(if({text} rlike r'{_ISO_DATE_PATTERN}', {text}, {fallback}) as date)"
    )


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def iso_day_of_week(date_col: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of month boundaries from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def whole_years(start: ColumnOrName, as_of: date) -> Column:
    """Count completed 365.25-day years. The count may not increment exactly on the anniversary."""
    return floor(datediff(lit(as_of), start) / DAYS_PER_YEAR).cast("int")


def month_starts(start: date, end: date) -> Column:
    """Return an array of month start dates for the months ``start`` to ``end``, inclusive."""
    start = start.replace(day=1)
    end = end.replace(day=1)
    if end < start:
        return array().cast("array<date>")
    return sequence(lit(start), lit(end), expr("interval 1 month"))


def month_ends(start: date, end: date) -> Column:
    """Return an array of month end dates for the months ``start`` to ``end``, inclusive."""
    return transform(month_starts(start, end), lambda month: last_day(month))


def in_month_range(date_col: ColumnOrName, start: date, end: date) -> Column:
    """Check whether the date falls in the months ``start`` to ``end``, inclusive."""
    return as_column(date_col).between(lit(start.replace(day=1)), last_day(lit(end)))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
