"""Claim severity model: a ridge regression on the log cost of settled claims.

It only uses features known when a claim is reported, so it is an independent check on the reserve.
"""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, log, when

from lossbook.learning.features import (
    SCORE,
    TEST,
    TRAIN,
    fit,
    amount_features,
    with_linear_score,
    add_pseudo_observations,
)
from lossbook.operators.joins import lookup
from lossbook.operators.skew import HotKeys

_CATEGORICAL_FEATURES = ("product_line_code", "cause_of_loss", "sales_channel")
_BOUND_AMOUNT_COLUMNS = (
    "bound_annual_premium",
    "bound_coverage_limit",
    "bound_deductible",
)
_LOG_SCALED_COLUMNS = ("days_to_report", *_BOUND_AMOUNT_COLUMNS)

_PRIOR_OBSERVATIONS = (
    {"actual_cost": 100.0, "weight": 0.001},
    {"actual_cost": 10_000.0, "weight": 0.001},
)
_HALF_CREDIBILITY_CLAIMS = 5
_LOG_COST_BOUNDS = (math.log(0.01), math.log(1e16))


def build_severity_dataset(
    claims: DataFrame,
    policies: DataFrame,
    test_start_date: date,
    hot_policy_keys: HotKeys = None,
) -> DataFrame:
    """Return settled claims with their cost for training and testing, and open claims to score."""
    closed_date = col("closed_date")
    is_settled = (col("claim_status") == "CLOSED") & (col("net_paid") > 0)
    split = (
        when(col("is_open"), SCORE)
        .when(is_settled & (closed_date < lit(test_start_date)), TRAIN)
        .when(is_settled & closed_date.isNotNull(), TEST)
    )
    policy_terms_df = policies.select(
        "policy_id", "sales_channel", *_BOUND_AMOUNT_COLUMNS
    )
    return lookup(
        claims.filter(split.isNotNull()),
        policy_terms_df,
        ["policy_id"],
        hot=hot_policy_keys,
    ).select(
        "claim_id",
        split.alias("split"),
        when(is_settled, col("net_paid")).alias("actual_cost"),
        *_CATEGORICAL_FEATURES,
        *_LOG_SCALED_COLUMNS,
    )


def fit_severity(df: DataFrame) -> DataFrame:
    """Fit the model on the TRAIN split with the normal equation solver and return its terms."""
    observed_df = df.filter(col("split") == TRAIN).withColumn("weight", lit(1.0))
    train_df = add_pseudo_observations(observed_df, *_PRIOR_OBSERVATIONS).withColumn(
        "label", log("actual_cost")
    )
    regression = LinearRegression(weightCol="weight", regParam=0.02, solver="normal")
    numeric_features = amount_features(_LOG_SCALED_COLUMNS)
    return fit(
        train_df,
        _CATEGORICAL_FEATURES,
        numeric_features,
        regression,
        lambda mean: mean,
        _HALF_CREDIBILITY_CLAIMS,
    )


def score_severity(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` in dollars. It estimates the median cost, not the mean."""
    min_log_cost, max_log_cost = map(lit, _LOG_COST_BOUNDS)
    predicted_cost = exp(least(greatest("linear_score", min_log_cost), max_log_cost))
    scored_df = with_linear_score(
        terms, df, _CATEGORICAL_FEATURES, amount_features(_LOG_SCALED_COLUMNS)
    )
    return scored_df.select(*df.columns, predicted_cost.alias("predicted_cost"))
