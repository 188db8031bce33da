"""Policy models: events, point-in-time state, month-end history and the policy dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from lossbook.functions.columns import surrogate_key
from lossbook.functions.dates import OPEN_END_DATE
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import lookup
from lossbook.operators.scd2 import Scd2
from lossbook.operators.sequences import (
    forward_fill,
    row_number,
    scan,
    cumulative_frame,
    cumulative_any,
)
from lossbook.operators.skew import HotKeys

# Columns that an endorsement can change, and columns that are fixed at issue.
TERM_COLUMNS = ("annual_premium", "coverage_limit", "deductible")
IMMUTABLE_COLUMNS = (
    "policy_number",
    "customer_id",
    "product_line_code",
    "sales_channel",
    "effective_date",
    "expiration_date",
)

POLICY_HISTORY = Scd2(
    keys=("policy_id",),
    tracked=(*TERM_COLUMNS, "policy_status"),
    updated_at="state_updated_at",
    observed_at="as_of_date",
)


def policy_versions(
    policies: DataFrame, changes: DataFrame, hot_policies: HotKeys = None
) -> DataFrame:
    """Return one row per policy event, with the terms in force after that event.

    Events are the policy's issue (BIND) and each change. Null terms are forward-filled, and
    cancellation is permanent. Changes with no matching policy are dropped.
    """
    start_date = col("version_start_date")
    numbered_events = scan(
        union_by_name([_bind_events(policies), _change_events(changes)]),
        keys=["policy_id"],
        order=[start_date.isNull(), start_date, "event_order", "change_id"],
        folds={
            "event_number": row_number(),
            "is_cancelled": cumulative_any(_is_cancellation()),
            **{term: forward_fill(term) for term in TERM_COLUMNS},
        },
        hot=hot_policies,
    )
    policy_attributes = policies.select("policy_id", *IMMUTABLE_COLUMNS)
    events = numbered_events.select(
        "event_number", *numbered_events.drop("event_number").columns
    )
    return lookup(
        events, policy_attributes, ["policy_id"], "inner", hot_policies
    ).select(
        surrogate_key("policy_id", start_date, "event_order").alias("policy_event_sk"),
        "policy_id",
        col("event_number").cast("int"),
        *IMMUTABLE_COLUMNS,
        start_date,
        "event_type",
        "event_order",
        *TERM_COLUMNS,
        "is_cancelled",
        when(_is_cancellation(), start_date).alias("cancellation_date"),
    )


def policy_timeline(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return policy terms as contiguous ranges ``[version_start_date, version_end_date)``.

    Each row is the last event of its day in ``policy_versions``, excluding null dates, with the
    earliest ``cancellation_date`` so far. Changes are pre-aggregated per day before the shuffle,
    so the row count of even a heavily skewed policy is bounded by the number of days.
    """

    def last_non_null(term: str) -> Column:
        return max_by(term, when(col(term).isNotNull(), col("change_id"))).alias(term)

    start_date = col("version_start_date")
    daily_changes = (
        _change_events(changes)
        .groupBy("policy_id", start_date, "event_order")
        .agg(
            count("*").alias("events"),
            F.min(when(_is_cancellation(), start_date)).alias("cancellation_date"),
            *(last_non_null(term) for term in TERM_COLUMNS),
        )
    )
    bind_events = _bind_events(
        policies, lit(1).alias("events"), struct(*IMMUTABLE_COLUMNS).alias("issue")
    )

    window = Window.partitionBy("policy_id").orderBy(
        start_date.asc_nulls_last(), "event_order"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = union_by_name([bind_events, daily_changes]).select(
        "policy_id",
        first("issue", ignorenulls=True).over(unbounded_window).alias("issue"),
        start_date,
        coalesce(lead(start_date).over(window), lit(OPEN_END_DATE)).alias(
            "version_end_date"
        ),
        F.sum("events")
        .over(cumulative_frame(window))
        .cast("int")
        .alias("event_number"),
        F.min("cancellation_date")
        .over(cumulative_frame(window))
        .alias("cancellation_date"),
        *(
            last(term, ignorenulls=True).over(cumulative_frame(window)).alias(term)
            for term in TERM_COLUMNS
        ),
    )
    is_valid_range = col("issue").isNotNull() & (start_date < col("version_end_date"))
    return ranges.filter(is_valid_range).select("*", "issue.*").drop("issue")


def with_cancellation_date(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each policy's earliest cancellation date, or null if it has none."""
    cancellations = (
        changes.filter(col("change_type") == "CANCELLATION")
        .groupBy("policy_id")
        .agg(F.min("change_effective_date").alias("cancellation_date"))
    )
    return policies.join(cancellations, "policy_id", "left")


def policy_state_as_of(timeline: DataFrame, as_of: date) -> DataFrame:
    """Return terms and status on the as-of date for each policy with an event by that date."""
    return _get_snapshot_state(timeline.withColumn("as_of_date", lit(as_of)))


def build_policy_history(
    timeline: DataFrame, first_month: date, end_date: date
) -> DataFrame:
    """Build SCD Type 2 history from month-end snapshots and a final snapshot on ``end_date``.

    A timeline range can produce a change in at most two snapshots: the first one it covers and
    the first one after the policy expires. Only those are generated, so the cost is independent
    of the number of months, and the timeline's partitioning is reused throughout.
    """

    def next_snapshot_date(day: Column) -> Column:
        return when(day <= lit(end_date), least(last_day(day), lit(end_date)))

    first_snapshot_date = next_snapshot_date(
        greatest("version_start_date", lit(min(first_month, end_date)))
    )
    expiration_date = col("expiration_date")
    snapshot_dates = array(
        first_snapshot_date,
        when(
            expiration_date > first_snapshot_date, next_snapshot_date(expiration_date)
        ),
    )
    snapshots = _get_snapshot_state(
        timeline.withColumn("as_of_date", explode(snapshot_dates))
    )
    return POLICY_HISTORY.replay(snapshots)


def dim_policy(history: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Build the policy dimension: one row per version, with the date range used to join facts."""
    line_attributes = product_lines.select(
        "product_line_code", "product_line_name", "line_of_business"
    )
    versions = POLICY_HISTORY.ranges(history, first_start="effective_date")
    return versions.join(line_attributes, "product_line_code", "left").select(
        surrogate_key("policy_id", "valid_from").alias("policy_version_sk"),
        "policy_id",
        "policy_number",
        "version_number",
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id",
        *line_attributes.columns,
        "sales_channel",
        "effective_date",
        "expiration_date",
        "cancellation_date",
        "policy_status",
        *TERM_COLUMNS,
        "valid_from",
        "valid_to",
        "effective_from",
        "effective_to",
        "is_current",
    )


def is_in_force_on(day: Column) -> Column:
    """Return a predicate that is true when a timeline row's date range contains ``day``."""
    return (col("version_start_date") <= day) & (day < col("version_end_date"))


def _get_snapshot_state(timeline: DataFrame) -> DataFrame:
    as_of = col("as_of_date")
    is_cancelled = col("cancellation_date").isNotNull()
    is_expired = ~is_cancelled & (col("expiration_date") <= as_of)
    status = (
        when(is_cancelled, "CANCELLED").when(is_expired, "EXPIRED").otherwise("ACTIVE")
    )
    updated_date = when(is_expired, col("expiration_date")).otherwise(
        col("version_start_date")
    )
    return timeline.filter(is_in_force_on(as_of)).select(
        "policy_id",
        *IMMUTABLE_COLUMNS,
        "cancellation_date",
        *TERM_COLUMNS,
        status.alias("policy_status"),
        updated_date.cast("timestamp_ntz").alias("state_updated_at"),
        as_of,
    )


def _bind_events(policies: DataFrame, *extra_columns: Column) -> DataFrame:
    return policies.select(
        "policy_id",
        col("effective_date").alias("version_start_date"),
        lit("BIND").alias("event_type"),
        lit(0).alias("event_order"),
        *(col(f"bound_{term}").alias(term) for term in TERM_COLUMNS),
        *extra_columns,
    )


def _change_events(changes: DataFrame) -> DataFrame:
    return changes.select(
        "policy_id",
        col("change_effective_date").alias("version_start_date"),
        col("change_type").alias("event_type"),
        lit(1).alias("event_order"),
        *(col(f"new_{term}").alias(term) for term in TERM_COLUMNS),
        "change_id",
    )


def _is_cancellation() -> Column:
    return col("event_type") == "CANCELLATION"
