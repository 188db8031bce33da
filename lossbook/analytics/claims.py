"""Claims analytics: aging history, settlement speed, large losses, catastrophes and audits."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    percentile_approx,
    product,
    row_number,
    sequence,
    substring,
    unix_date,
    when,
    year,
    zeroifnull,
)

from lossbook.analytics.reserving import month_end_headers
from lossbook.functions.columns import is_true, surrogate_key
from lossbook.functions.dates import month_ends, months_apart
from lossbook.functions.money import safe_divide, sum_money
from lossbook.models.marts import AGING_BUCKETS
from lossbook.operators.grids import band_grid, band_number, zero_fill_grid
from lossbook.operators.joins import lookup
from lossbook.operators.sequences import preceding_frame, cumulative_frame
from lossbook.operators.skew import HotKeys

LINE_YEAR_KEYS = ("product_line_code", "accident_year")
SEVERITY_QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 5000
# Hex prefix length of the sampling hash. Three digits split a stratum into 4096 equal buckets.
_HASH_PREFIX_DIGITS = 3


def claims_aging_history(
    headers: DataFrame,
    policies: DataFrame,
    product_lines: DataFrame,
    start: date,
    end: date,
    hot_policies: HotKeys = None,
) -> DataFrame:
    """Compute open claim aging at each month-end, using only the headers received by that date.

    Each open header is exploded to only the month-ends at which it was the latest version.
    """
    next_header_month = lead("month").over(
        Window.partitionBy("claim_id").orderBy("month")
    )
    first_month = col("first_month")
    last_month = col("last_month")
    open_intervals = (
        month_end_headers(headers)
        .withColumn("first_month", greatest("month", "reported_date", lit(start)))
        .withColumn("last_month", least(add_months(next_header_month, -1), lit(end)))
        .filter("claim_status = 'OPEN' and reported_date is not null")
        .filter(months_apart(first_month, last_month) >= 0)
    )
    group_keys = ("as_of_date", "product_line_code", "bucket_order")
    days_open = datediff(coalesce("closed_date", "as_of_date"), "reported_date")
    policy_lines = policies.select("policy_id", "product_line_code")
    totals = (
        lookup(open_intervals, policy_lines, ["policy_id"], "inner", hot_policies)
        .withColumn(
            "offset", explode(sequence(lit(0), months_apart(first_month, last_month)))
        )
        .withColumn("as_of_date", last_day(add_months(first_month, "offset")))
        .withColumn("bucket_order", band_number(days_open, AGING_BUCKETS))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("open_claim_count"),
            sum_money("case_reserve").alias("case_reserve"),
            F.max(days_open).alias("max_days_open"),
        )
    )
    date_spine = product_lines.select(
        explode(month_ends(start, end)).alias("as_of_date"), "product_line_code"
    )
    grid = band_grid(date_spine, AGING_BUCKETS, "bucket_order", "aging_bucket")
    return zero_fill_grid(grid, totals, group_keys, keep_null=["max_days_open"])


def claim_settlement_curve(claims: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of open claims by product line and days open.

    Claims not settled by the as-of date are right-censored at that date. Closed claims without
    a valid close date are excluded.
    """
    is_closed = is_true(col("claim_status") == "CLOSED")
    closed_date = col("closed_date")
    is_settled = is_closed & (closed_date <= lit(as_of))
    observation_end = when(is_settled, closed_date).otherwise(lit(as_of))
    durations = (
        claims.filter(~is_closed | (closed_date >= col("reported_date")))
        .withColumn("duration_days", datediff(observation_end, "reported_date"))
        .groupBy("product_line_code", "duration_days")
        .agg(
            count_if(is_settled).alias("settled_count"),
            count_if(~is_settled).alias("censored_count"),
        )
    )
    line_window = Window.partitionBy("product_line_code")
    exit_count = col("settled_count") + col("censored_count")
    at_risk = F.sum(exit_count).over(
        cumulative_frame(line_window.orderBy(desc("duration_days")))
    )
    survival_rate = 1 - col("settled_count") / col("at_risk")
    return durations.withColumn("at_risk", at_risk).select(
        "product_line_code",
        "duration_days",
        "at_risk",
        "settled_count",
        "censored_count",
        product(survival_rate)
        .over(cumulative_frame(line_window.orderBy("duration_days")))
        .alias("share_open"),
    )


def large_losses(claims: DataFrame, top: int = 20) -> DataFrame:
    """Return the largest claims per line and accident year, with their share of its total loss.

    Spark keeps only the top rows of each input partition before the ranking shuffle.
    """
    losses = _with_accident_year(claims).filter("incurred_loss > 0")
    rank_window = Window.partitionBy(*LINE_YEAR_KEYS).orderBy(
        desc("incurred_loss"), "claim_id"
    )
    top_losses = losses.withColumn("loss_rank", row_number().over(rank_window)).filter(
        col("loss_rank") <= top
    )
    totals = losses.groupBy(*LINE_YEAR_KEYS).agg(
        F.sum("incurred_loss").alias("all_losses")
    )
    cumulative_loss = F.sum("incurred_loss").over(cumulative_frame(rank_window))
    return top_losses.join(totals, list(LINE_YEAR_KEYS)).select(
        *LINE_YEAR_KEYS,
        "loss_rank",
        "claim_id",
        "policy_id",
        "cause_of_loss",
        "claim_status",
        "incurred_loss",
        safe_divide("incurred_loss", "all_losses").alias("share"),
        safe_divide(cumulative_loss, "all_losses").alias("cumulative_share"),
    )


def severity_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate claim severity quantiles by line and accident year using mergeable sketches."""
    levels = list(SEVERITY_QUANTILE_LEVELS.values())
    quantiles = percentile_approx("incurred_loss", levels, _SKETCH_ACCURACY)
    return (
        _with_accident_year(claims)
        .filter(isnotnull("incurred_loss"))
        .groupBy(*LINE_YEAR_KEYS)
        .agg(
            count("*").alias("claim_count"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(SEVERITY_QUANTILE_LEVELS)
            ),
            F.max("incurred_loss").alias("max_loss"),
        )
    )


def catastrophe_events(
    claims: DataFrame,
    customers: DataFrame,
    min_claims: int = 3,
    surge_factor: int = 10,
    baseline_days: int = 90,
    max_gap_days: int = 2,
    hot_customers: HotKeys = None,
) -> DataFrame:
    """Detect catastrophe events as spikes in daily claim counts per state and cause of loss.

    A surge day has at least ``min_claims`` claims and more than ``surge_factor`` times the daily
    mean of the preceding ``baseline_days``. Surge days at most ``max_gap_days`` apart form one
    event, which includes all claims from its first day through its last.
    """
    peril_keys = ["state_code", "cause_of_loss"]
    customer_states = customers.select("customer_id", "state_code").filter(
        "state_code != ''"
    )
    claims_with_state = lookup(
        claims.filter("loss_date is not null and cause_of_loss != ''"),
        customer_states,
        ["customer_id"],
        "inner",
        hot_customers,
    )
    day_window = Window.partitionBy(*peril_keys).orderBy(unix_date("loss_date"))
    baseline_count = zeroifnull(
        F.sum("count").over(day_window.rangeBetween(-baseline_days, -1))
    )
    daily_count = col("count")
    is_surge = (daily_count >= min_claims) & (
        daily_count * baseline_days > surge_factor * baseline_count
    )
    is_same_event = (
        datediff("loss_date", lag("loss_date").over(day_window)) <= max_gap_days
    )
    event_days = (
        claims_with_state.groupBy(*peril_keys, "loss_date")
        .count()
        .withColumn("is_surge", is_surge)
        .filter("is_surge")
        .withColumn("starts_event", ~is_true(is_same_event))
        .withColumn(
            "event", count_if("starts_event").over(cumulative_frame(day_window))
        )
        .groupBy(*peril_keys, "event")
        .agg(
            F.min("loss_date").alias("start_date"), F.max("loss_date").alias("end_date")
        )
        .withColumn("loss_date", explode(sequence("start_date", "end_date")))
    )
    return (
        lookup(claims_with_state, event_days, [*peril_keys, "loss_date"], "inner")
        .groupBy(*peril_keys, "start_date", "end_date")
        .agg(
            count("*").alias("claim_count"),
            count_distinct("policy_id").alias("policy_count"),
            sum_money("incurred_loss").alias("incurred_loss"),
        )
    )


def claim_audit_sample(
    claims: DataFrame,
    audit_name: str,
    large_loss: Decimal = Decimal(25000),
    one_in: int = 20,
) -> DataFrame:
    """Draw a weighted stratified sample per line: all large claims and 1 in ``one_in`` others.

    Claims are ordered by the MD5 hash of the audit name and claim id, so an auditor can reproduce
    the sample. Hashes are uniform, so counts per hash prefix identify the buckets of a stratum
    that contain the smallest hashes. Only those buckets are sorted, each independently.
    """
    stratum_keys = ["product_line_code", "stratum"]
    is_large = col("incurred_loss") >= lit(large_loss)
    hashed_claims = claims.select(
        "claim_id",
        "product_line_code",
        when(is_large, "LARGE").otherwise("STANDARD").alias("stratum"),
        "incurred_loss",
        surrogate_key(lit(audit_name), "claim_id").alias("draw"),
    ).withColumn("slice", substring("draw", 1, _HASH_PREFIX_DIGITS))
    stratum_window = Window.partitionBy(*stratum_keys)
    stratum_size = col("stratum_size")
    candidate_buckets = (
        hashed_claims.groupBy(*stratum_keys, "slice")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            zeroifnull(
                F.sum("count").over(preceding_frame(stratum_window.orderBy("slice")))
            ),
        )
        .withColumn(
            "quota",
            when(col("stratum") == "LARGE", stratum_size).otherwise(
                ceil(stratum_size / one_in)
            ),
        )
        .filter("ahead < quota")
    )
    bucket_window = Window.partitionBy(*stratum_keys, "slice").orderBy(
        "draw", "claim_id"
    )
    return (
        lookup(hashed_claims, candidate_buckets, [*stratum_keys, "slice"], "inner")
        .withColumn("place", col("ahead") + row_number().over(bucket_window))
        .filter("place <= quota")
        .withColumn("weight", stratum_size / col("quota"))
        .select("claim_id", *stratum_keys, stratum_size, "incurred_loss", "weight")
    )


def _with_accident_year(claims: DataFrame) -> DataFrame:
    return claims.filter(isnotnull("loss_date")).withColumn(
        "accident_year", year("loss_date")
    )
