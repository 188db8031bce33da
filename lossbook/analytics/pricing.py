"""Pricing analytics: segment loss ratios, relativities, confidence intervals and restatements."""

import math
from datetime import date
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    percentile,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lossbook.analytics.premium import ALL_LABEL
from lossbook.functions.dates import in_month_range
from lossbook.functions.money import to_money, ratio, safe_divide, to_cents, sum_money
from lossbook.models.codes import SALES_CHANNELS
from lossbook.models.marts import LINE_MONTH_KEYS
from lossbook.operators.grids import create_literal_df, union_by_name
from lossbook.operators.joins import lookup
from lossbook.operators.skew import HotKeys
from lossbook.storage import checkpoint

UNKNOWN_LABEL = "(unknown)"
RATING_FACTORS = ("product_line_code", "sales_channel", "state_code")
SEGMENT_COLUMNS = (*RATING_FACTORS, "age_band")

_BOOTSTRAP_GROUPS = 1024
_POISSON_CDF = tuple(accumulate(1 / (math.e * math.factorial(k)) for k in range(9)))


def aggregate_policy_experience(
    premium: DataFrame, claims: DataFrame, start: date, end: date
) -> DataFrame:
    """Total earned premium, incurred loss and claims per policy with activity in the month range."""
    period = (start, end)
    policy_keys = ("policy_id", "product_line_code")
    facts = union_by_name(
        [
            premium.filter(in_month_range("calendar_month", *period)).select(
                *policy_keys, "earned_premium"
            ),
            claims.filter(in_month_range("loss_date", *period)).select(
                *policy_keys, "incurred_loss", "loss_date"
            ),
        ]
    )
    return facts.groupBy(*policy_keys).agg(
        sum_money("earned_premium").alias("earned_premium"),
        sum_money("incurred_loss").alias("incurred_loss"),
        F.count("loss_date").alias("claim_count"),
    )


def build_policy_segments(
    policies: DataFrame, customers: DataFrame, hot_customers: HotKeys = None
) -> DataFrame:
    """Enrich staged policies with the state and age band from the customer dimension."""
    policyholders = customers.select("customer_id", "state_code", "age_band")
    return lookup(policies, policyholders, ["customer_id"], hot=hot_customers)


def aggregate_segment_cells(experience: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate experience by line, channel, state and age band. Each policy is in one cell."""
    labels = segments.select("policy_id", *SEGMENT_COLUMNS).fillna(
        UNKNOWN_LABEL, list(SEGMENT_COLUMNS)
    )
    policies = experience.drop("product_line_code").join(labels, "policy_id")
    return (
        policies.withColumn("policy_count", lit(1))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*_experience_aggregates())
    )


def loss_ratio_by_segment(cells: DataFrame) -> DataFrame:
    """Compute the loss ratio of every segment and subtotal by cubing the pre-aggregated cells."""
    subtotals = (
        cells.cube(*SEGMENT_COLUMNS)
        .agg(*_experience_aggregates())
        .fillna(ALL_LABEL, list(SEGMENT_COLUMNS))
    )
    return subtotals.withColumn("loss_ratio", ratio("incurred_loss", "earned_premium"))


def rating_relativities(
    cells: DataFrame, tolerance: float = 1e-10, max_iterations: int = 1000
) -> DataFrame:
    """Fit multiplicative relativities for line, channel and state, each adjusted for the others.

    Uses the balance principle of Bailey, "Insurance Rates with Minimum Bias" (1963): each
    level's fitted losses equal its actual losses. Channel and state factors are normalized to an
    earned-premium-weighted mean of 1, so a line's factor is its base loss ratio.

    Spark aggregates the facts to one row per line, channel and state. That table is bounded by
    the known lines times three channels times the two-character state codes, regardless of book
    size, so it is collected and the iterations run on the driver without further Spark jobs.
    """
    is_rated = col("sales_channel").isin(*SALES_CHANNELS) & (length("state_code") == 2)
    rating_cells = checkpoint(
        cells.filter(is_rated)
        .groupBy(*RATING_FACTORS)
        .agg(
            sum_money("earned_premium").alias("earned_premium"),
            greatest(sum_money("incurred_loss"), lit(0)).alias("incurred_loss"),
        )
        .filter("earned_premium > 0")
    )
    relativities = _fit_minimum_bias(
        rating_cells.orderBy(*RATING_FACTORS).collect(), tolerance, max_iterations
    )
    schema = "factor string, level string, relativity double"
    amount_cols = ["earned_premium", "incurred_loss"]
    return (
        rating_cells.unpivot(amount_cols, list(RATING_FACTORS), "factor", "level")
        .groupBy("factor", "level")
        .agg(*(sum_money(column).alias(column) for column in amount_cols))
        .join(
            create_literal_df(cells.sparkSession, relativities, schema),
            ["factor", "level"],
        )
    )


def loss_ratio_intervals(
    experience: DataFrame,
    product_lines: DataFrame,
    confidence: float = 0.9,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute a policy-level Poisson bootstrap confidence interval for each line's loss ratio.

    Policies are first hashed into about a thousand buckets per line, which preserves the variance
    of the ratio and never splits a dominant policy. Each replicate then weights the buckets with
    Poisson counts. The resampling cost is therefore independent of book size, and the result is
    deterministic for a given seed.
    """
    line_col = "product_line_code"
    bucket_id = pmod(xxhash64(lit(seed), "policy_id"), _BOOTSTRAP_GROUPS)
    buckets = checkpoint(
        experience.filter("earned_premium > 0")
        .withColumn("policy_count", lit(1))
        .groupBy(line_col, bucket_id.alias("group"))
        .agg(*_experience_aggregates())
        .join(product_lines.select(line_col, "target_loss_ratio"), line_col)
    )
    parallelism = buckets.sparkSession.sparkContext.defaultParallelism
    # Whole cents sum exactly as doubles, so the result does not depend on summation order.
    cents = {
        name: to_cents(name).cast("double")
        for name in ("incurred_loss", "earned_premium")
    }
    replicate_ratio = safe_divide(*(F.sum(col("weight") * col(name)) for name in cents))
    bounds = percentile("ratio", [(1 - confidence) / 2, (1 + confidence) / 2])
    intervals = (
        buckets.withColumns(cents)
        .repartition(min(parallelism, _BOOTSTRAP_GROUPS), "group")
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn("draw", xxhash64(lit(seed), "group", "replicate") / 2.0**64 + 0.5)
        .withColumn("weight", _poisson_from_uniform(col("draw")))
        .groupBy(line_col, "replicate")
        .agg(replicate_ratio.alias("ratio"))
        .groupBy(line_col)
        .agg(bounds[0].alias("ratio_low"), bounds[1].alias("ratio_high"))
    )
    return (
        buckets.groupBy(line_col, "target_loss_ratio")
        .agg(*_experience_aggregates())
        .join(intervals, line_col)
        .select(
            line_col,
            "policy_count",
            safe_divide("incurred_loss", "earned_premium").alias("loss_ratio"),
            "ratio_low",
            "ratio_high",
            "target_loss_ratio",
        )
    )


def loss_ratio_restatement(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Compare an earlier snapshot of the loss ratio mart with the current one, by line and month."""
    metrics = {
        "earned": "earned_premium",
        "incurred": "incurred_loss",
        "claims": "claim_count",
        "ratio": "incurred_loss_ratio",
    }

    def select_metrics(mart: DataFrame, suffix: str) -> DataFrame:
        renamed = (
            col(column).alias(f"{name}_{suffix}") for name, column in metrics.items()
        )
        return mart.select(*LINE_MONTH_KEYS, *renamed)

    joined = select_metrics(earlier, "then").join(
        select_metrics(current, "now"), list(LINE_MONTH_KEYS)
    )
    return joined.select(
        *LINE_MONTH_KEYS,
        *(f"{name}_{suffix}" for name in metrics for suffix in ("then", "now")),
        to_money(col("incurred_now") - col("incurred_then")).alias("development"),
    )


def _experience_aggregates() -> list[Column]:
    return [
        F.sum("policy_count").alias("policy_count"),
        sum_money("earned_premium").alias("earned_premium"),
        sum_money("incurred_loss").alias("incurred_loss"),
        F.sum("claim_count").alias("claim_count"),
    ]


def _fit_minimum_bias(cells: list, tolerance: float, max_iterations: int) -> list[dict]:
    """Fit the minimum bias model and return the ``relativity`` of each ``factor`` and ``level``."""
    earned = np.array([float(cell.earned_premium) for cell in cells])
    losses = np.array([float(cell.incurred_loss) for cell in cells])
    levels, level_indices, relativity = {}, {}, {}
    for factor in RATING_FACTORS:
        values = np.array([cell[factor] for cell in cells], dtype=object)
        levels[factor], level_indices[factor] = np.unique(values, return_inverse=True)
        relativity[factor] = np.ones(len(levels[factor]))

    for _ in range(max_iterations):
        max_delta = 0.0
        for factor, level in level_indices.items():
            other_relativities = [
                relativity[other][level_indices[other]]
                for other in levels
                if other != factor
            ]
            exposure = np.bincount(level, earned * np.prod(other_relativities, axis=0))
            actual = np.bincount(level, losses)
            updated = np.divide(
                actual, exposure, out=np.zeros(len(actual)), where=actual > 0
            )
            max_delta = np.max(np.abs(updated - relativity[factor]), initial=max_delta)
            relativity[factor] = updated
        if max_delta <= tolerance:
            break

    if losses.any():
        base_factor, *normalized_factors = RATING_FACTORS
        for factor in normalized_factors:
            mean = np.average(relativity[factor][level_indices[factor]], weights=earned)
            relativity[factor] /= mean
            relativity[base_factor] *= mean
    return [
        {"factor": factor, "level": level, "relativity": float(value)}
        for factor in levels
        for level, value in zip(levels[factor], relativity[factor], strict=True)
    ]


def _poisson_from_uniform(uniform: Column) -> Column:
    """Convert a uniform variable to a Poisson variable with mean 1 using the inverse CDF."""
    count = when(uniform < _POISSON_CDF[0], 0)
    for value, bound in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(uniform < bound, value)
    return count.otherwise(len(_POISSON_CDF))
