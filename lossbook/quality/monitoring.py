"""Raw feed monitoring: freshness, data quality issues, duplicates, volume and arrival lag."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lossbook.functions.columns import any_of
from lossbook.functions.dates import (
    is_iso_date_format,
    timestamp_ntz_literal,
    month_start,
    parse_date,
)
from lossbook.functions.money import cents_to_dollars, to_money, money_or_zero
from lossbook.functions.text import clean_code, trimmed
from lossbook.models.staging import clean_feed
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import lookup
from lossbook.operators.sequences import cumulative_frame
from lossbook.sources.feeds import Feeds
from lossbook.sources.schemas import LOADED_AT, PARENT_FEEDS, VERSIONED_FEEDS, id_column

SECONDS_PER_DAY = 86_400

# (warning, error) thresholds for each feed, in days since the last load.
FRESHNESS_LIMITS = {
    "customers": (2, 7),
    "policies": (2, 7),
    "policy_changes": (2, 7),
    "premiums": (2, 7),
    "claims": (1, 3),
    "claim_payments": (1, 3),
}

# Business date columns for each feed. The first one is the event date.
DATE_COLUMNS = {
    "customers": ("customer_since", "date_of_birth"),
    "policies": ("effective_date", "expiration_date"),
    "policy_changes": ("change_effective_date",),
    "premiums": ("coverage_start_date", "coverage_end_date"),
    "claims": ("loss_date", "reported_date", "closed_date"),
    "claim_payments": ("payment_date",),
}

CODE_COLUMNS = {
    "customers": ("state_code", "customer_type"),
    "policies": ("product_line_code", "policy_status", "sales_channel"),
    "policy_changes": ("change_type",),
    "premiums": (),
    "claims": ("claim_status", "cause_of_loss"),
    "claim_payments": ("payment_type",),
}

AMOUNT_COLUMNS = {"premiums": "written_premium_cents", "claim_payments": "amount_cents"}

TRANSACTION_FEEDS = ("policy_changes", "premiums", "claim_payments")
LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def source_freshness(
    feeds: Feeds,
    now: datetime,
    thresholds: Mapping[str, tuple[int, int]] = FRESHNESS_LIMITS,
) -> DataFrame:
    """Return each feed's freshness status from its latest load time. An empty feed is an ERROR."""
    latest_loads_df = union_by_name(
        feeds[feed].select(
            lit(feed).alias("feed"),
            F.max(LOADED_AT).alias("max_loaded_at"),
            lit(warn_after).alias("warn_after_days"),
            lit(error_after).alias("error_after_days"),
        )
        for feed, (warn_after, error_after) in thresholds.items()
    )
    age_seconds = (timestamp_ntz_literal(now) - col("max_loaded_at")).cast(
        "decimal(20,6)"
    )
    status = (
        when(age_seconds <= col("warn_after_days") * SECONDS_PER_DAY, "PASS")
        .when(age_seconds <= col("error_after_days") * SECONDS_PER_DAY, "WARN")
        .otherwise("ERROR")
    )
    return latest_loads_df.select(
        "feed",
        "max_loaded_at",
        floor(age_seconds).cast("long").alias("age_seconds"),
        "warn_after_days",
        "error_after_days",
        status.alias("status"),
    )


def feed_issue_profile(feeds: Feeds) -> DataFrame:
    """Count raw rows by feed and known issue type, including zero counts."""
    issues_df = union_by_name(
        [
            *(_count_row_issues(feed, feeds[feed]) for feed in VERSIONED_FEEDS),
            _count_duplicate_issues(feeds),
            _count_orphan_issues(feeds),
        ]
    )
    return issues_df.groupBy("feed", "issue").agg(
        F.sum("issue_count").alias("issue_count")
    )


def repeated_ids(feeds: Feeds) -> DataFrame:
    """Find duplicate record IDs and classify them.

    From least to most severe: COPIED rows are identical, RESENT rows differ only in load time,
    and CORRECTED rows differ in content. CONFLICT rows differ even at the latest load time, so
    deduplication in staging had to break a tie.
    """
    key_cols = ["feed", "record_id"]
    records_df = _union_feeds(
        {feed: clean_feed(feed, feeds[feed]) for feed in VERSIONED_FEEDS}
    )
    duplicates_df = (
        records_df.groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
        .filter("row_count > 1")
    )
    latest_content = when(col(LOADED_AT) == col("last_loaded_at"), col("content"))
    duplicate_stats_df = (
        lookup(records_df, duplicates_df, key_cols, "inner")
        .groupBy(*duplicates_df.columns)
        .agg(
            count_distinct(LOADED_AT).alias("load_count"),
            count_distinct("content").alias("content_count"),
            count_distinct(latest_content).alias("latest_contents"),
        )
    )
    duplicate_type = (
        when(col("latest_contents") > 1, "CONFLICT")
        .when(col("content_count") > 1, "CORRECTED")
        .when(col("load_count") > 1, "RESENT")
        .otherwise("COPIED")
    )
    return duplicate_stats_df.select(
        *key_cols,
        "row_count",
        "load_count",
        "content_count",
        "first_loaded_at",
        "last_loaded_at",
        duplicate_type.alias("kind"),
    )


def feed_volume_anomalies(
    feeds: Feeds, baseline_days: int = 28, tolerance: int = 5
) -> DataFrame:
    """Detect anomalies in daily premium and payment row counts against a trailing baseline.

    A day is a SPIKE or a DROP if it is more than ``tolerance`` median absolute deviations from
    the median. Using medians prevents one outage from masking the next. Days without loads count
    as 0.
    """
    loads_df = union_by_name(
        feeds[feed].select(
            lit(feed).alias("feed"),
            col(LOADED_AT).cast("date").alias("day"),
            cents_to_dollars(cents_col).alias("amount"),
        )
        for feed, cents_col in AMOUNT_COLUMNS.items()
    )
    next_load_date = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    has_rows = col("load_date") == col("day")
    daily_volume_df = (
        loads_df.groupBy("feed", "day")
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
        .withColumn("silent_until", coalesce(date_sub(next_load_date, 1), "day"))
        .withColumn("load_date", explode(sequence("day", "silent_until")))
        .select(
            "feed",
            "load_date",
            when(has_rows, col("rows")).otherwise(0).alias("row_count"),
            money_or_zero(when(has_rows, col("amount"))).alias("total_amount"),
        )
    )
    baseline_window = (
        Window.partitionBy("feed").orderBy("load_date").rowsBetween(-baseline_days, -1)
    )
    history = col("history")
    baseline = col("baseline")
    abs_deviations = transform(history, lambda count: F.abs(count - baseline))
    deviation = col("row_count") - baseline
    threshold = tolerance * greatest("spread", lit(1))
    status = (
        when(baseline.isNull(), "NO_BASELINE")
        .when(deviation > threshold, "SPIKE")
        .when(deviation < -threshold, "DROP")
        .otherwise("NORMAL")
    )
    return (
        daily_volume_df.withColumn(
            "history", collect_list("row_count").over(baseline_window)
        )
        .withColumn("baseline", _median(history, baseline_days))
        .withColumn("spread", _median(abs_deviations, baseline_days))
        .withColumn("verdict", status)
        .drop("history")
    )


def arrival_lag(feeds: Feeds, lookback_days: int) -> DataFrame:
    """Summarize event-to-load lag by feed and load month, to size the incremental lookback.

    Lags are whole days, so a histogram is smaller than a quantile sketch would be and gives
    exact quantiles.
    """
    group_cols = ("feed", "load_month")
    load_date = col(LOADED_AT).cast("date")
    lags_df = union_by_name(
        feeds[feed].select(
            lit(feed).alias("feed"),
            month_start(load_date).alias("load_month"),
            datediff(load_date, parse_date(DATE_COLUMNS[feed][0])).alias("lag"),
        )
        for feed in TRANSACTION_FEEDS
    )
    month_window = Window.partitionBy(*group_cols)
    cumulative_share = F.sum("n").over(
        cumulative_frame(month_window.orderBy("lag"))
    ) / F.sum("n").over(month_window)
    histogram_df = (
        lags_df.groupBy(*group_cols, "lag")
        .agg(F.count("lag").alias("n"))
        .filter("n > 0")
    )
    lag = col("lag")
    return (
        histogram_df.withColumn("share", cumulative_share)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(when(lag > lookback_days, col("n")).otherwise(0)).alias("late_count"),
            *(
                F.min(when(col("share") >= q, lag)).alias(name)
                for name, q in LAG_QUANTILES.items()
            ),
            F.max(lag).alias("max_lag"),
        )
    )


def _count_row_issues(feed: str, raw_df: DataFrame) -> DataFrame:
    def has_date_issue(name: str, is_parseable: bool) -> Column:
        is_candidate = (
            ~is_iso_date_format(name) if is_parseable else trimmed(name) != ""
        )
        return is_candidate & (parse_date(name).isNotNull() == is_parseable)

    issue_conditions = {
        "non_iso_date": any_of(
            has_date_issue(name, True) for name in DATE_COLUMNS[feed]
        ),
        "unreadable_date": any_of(
            has_date_issue(name, False) for name in DATE_COLUMNS[feed]
        ),
        "unclean_code": any_of(
            clean_code(name) != col(name) for name in CODE_COLUMNS[feed]
        ),
    }
    if feed == "claims":
        issue_conditions["negative_reserve"] = col("case_reserve_cents") < 0
        issue_conditions["reported_before_loss"] = parse_date(
            "reported_date"
        ) < parse_date("loss_date")
    counts_df = raw_df.select(
        lit(feed).alias("feed"),
        *(
            count_if(condition).alias(issue)
            for issue, condition in issue_conditions.items()
        ),
        # Cross-row issues are counted separately; these zeros ensure they are always reported.
        *(
            lit(0).alias(issue)
            for issue in ("exact_duplicate", "stale_version", "orphan")
        ),
    )
    return counts_df.unpivot("feed", None, "issue", "issue_count")


def _count_duplicate_issues(feeds: Feeds) -> DataFrame:
    records_df = _union_feeds({feed: feeds[feed] for feed in VERSIONED_FEEDS})
    versions_df = records_df.groupBy(*records_df.columns).agg(
        F.count("*").alias("copies")
    )
    counts_df = versions_df.groupBy("feed").agg(
        (F.sum("copies") - F.count("*")).alias("exact_duplicate"),
        (F.count("*") - count_distinct(trimmed("record_id"))).alias("stale_version"),
    )
    return counts_df.unpivot("feed", None, "issue", "issue_count")


def _count_orphan_issues(feeds: Feeds) -> DataFrame:
    def build_join_keys(parent: str) -> list[Column]:
        return [lit(parent).alias("parent"), trimmed(id_column(parent)).alias("id")]

    child_keys_df = union_by_name(
        feeds[feed].select(lit(feed).alias("feed"), *build_join_keys(parent))
        for feed, parent in PARENT_FEEDS.items()
    )
    parent_keys_df = union_by_name(
        feeds[name].select(*build_join_keys(name))
        for name in sorted({*PARENT_FEEDS.values()})
    )
    child_counts_df = child_keys_df.groupBy(*child_keys_df.columns).agg(
        F.count("id").alias("issue_count")
    )
    orphans_df = lookup(
        child_counts_df, parent_keys_df.distinct(), ["parent", "id"], "left_anti"
    )
    return orphans_df.select("feed", lit("orphan").alias("issue"), "issue_count")


def _union_feeds(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union several feeds into a common schema so that they can share shuffles."""
    combined_df = union_by_name(
        df.select(
            lit(feed).alias("feed"),
            col(id_column(feed)).alias("record_id"),
            LOADED_AT,
            struct(*df.drop(id_column(feed), LOADED_AT).columns).alias(feed),
        )
        for feed, df in feed_dfs.items()
    )
    return combined_df.select(
        "feed", "record_id", LOADED_AT, struct(*feed_dfs).alias("content")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    median = (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2
    return to_money(when(F.size(values) == size, median))
