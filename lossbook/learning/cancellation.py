"""Logistic regression for mid-term policy cancellation, using features known at issue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, when

from lossbook.functions.columns import is_true
from lossbook.functions.dates import DAYS_PER_YEAR
from lossbook.learning.features import SCORE, TEST, TRAIN, indicator, amount_features
from lossbook.learning.outcomes import fit_outcome, with_probability
from lossbook.operators.joins import lookup
from lossbook.operators.skew import HotKeys

_POLICYHOLDER_COLUMNS = (
    "customer_type",
    "state_code",
    "date_of_birth",
    "customer_since_date",
)
_CATEGORICAL_FEATURES = (
    "product_line_code",
    "sales_channel",
    "customer_type",
    "state_code",
)
_BOUND_AMOUNT_COLUMNS = (
    "bound_annual_premium",
    "bound_coverage_limit",
    "bound_deductible",
)

_HALF_CREDIBILITY_TERMS = 200


def build_cancellation_dataset(
    policy_cover: DataFrame,
    customers: DataFrame,
    as_of: date,
    test_from: date,
    hot_customers: HotKeys = None,
) -> DataFrame:
    """Label expired policy terms for training and testing, and mark the rest for scoring."""
    expiration_date = col("expiration_date")
    is_expired = expiration_date <= lit(as_of)
    split = (
        when(~is_expired, SCORE)
        .when(expiration_date < lit(test_from), TRAIN)
        .otherwise(TEST)
    )
    valid_policies = policy_cover.filter(col("effective_date") < expiration_date)
    policyholders = customers.select("customer_id", *_POLICYHOLDER_COLUMNS)
    return lookup(
        valid_policies, policyholders, ["customer_id"], hot=hot_customers
    ).select(
        "policy_id",
        split.alias("split"),
        when(is_expired, is_true(col("cancellation_date") < expiration_date)).alias(
            "was_cancelled"
        ),
        "product_line_code",
        "sales_channel",
        "effective_date",
        *_BOUND_AMOUNT_COLUMNS,
        *_POLICYHOLDER_COLUMNS,
    )


def fit_cancellation(df: DataFrame) -> DataFrame:
    """Fit the cancellation model on the TRAIN split and return its coefficient table."""
    return fit_outcome(
        df,
        "was_cancelled",
        _CATEGORICAL_FEATURES,
        _numeric_features(),
        _HALF_CREDIBILITY_TERMS,
    )


def score_cancellation(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Add the ``probability`` that the policy is cancelled before it expires."""
    return with_probability(terms, df, _CATEGORICAL_FEATURES, _numeric_features())


def _numeric_features() -> dict[str, Column]:
    def build_threshold_features(
        prefix: str, date_col: str, thresholds: range
    ) -> dict[str, Column]:
        years_at_issue = datediff("effective_date", date_col) / DAYS_PER_YEAR
        return {
            f"{prefix}_from_{min_years}": indicator(years_at_issue >= min_years)
            for min_years in thresholds
        }

    age_features = build_threshold_features("age", "date_of_birth", range(10, 80, 10))
    return (
        amount_features(_BOUND_AMOUNT_COLUMNS)
        | age_features
        | build_threshold_features("tenure", "customer_since_date", range(7))
    )
