"""Poisson regression on the rating factors for claim frequency (claims per exposure year)."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, lit, log, when

from lossbook.analytics.pricing import SEGMENT_COLUMNS
from lossbook.functions.dates import DAYS_PER_YEAR
from lossbook.learning.features import (
    TEST,
    TRAIN,
    fit,
    with_linear_score,
    add_pseudo_observations,
)
from lossbook.models.premiums import earned_days
from lossbook.operators.grids import union_by_name
from lossbook.storage import checkpoint

_PRIOR_OBSERVATION = {"claims": 0.001, "years": 0.01}
_HALF_CREDIBILITY_YEARS = 100


def build_frequency_dataset(
    segments: DataFrame,
    installments: DataFrame,
    claims: DataFrame,
    as_of: date,
    test_from: date,
) -> DataFrame:
    """Return the rating factors, exposure and claim count of each policy with earned exposure."""
    exposure_and_claims = union_by_name(
        [
            installments.select("policy_id", earned_days(as_of).alias("days")),
            claims.select("policy_id", "claim_id"),
        ]
    )
    policy_totals = exposure_and_claims.groupBy("policy_id").agg(
        (F.sum("days") / DAYS_PER_YEAR).alias("exposure_years"),
        count("claim_id").alias("claim_count"),
    )
    split = when(col("effective_date") < lit(test_from), TRAIN).otherwise(TEST)
    return (
        segments.filter(isnotnull("effective_date"))
        .join(policy_totals.filter("exposure_years > 0"), "policy_id")
        .select(
            "policy_id",
            split.alias("split"),
            "exposure_years",
            "claim_count",
            *SEGMENT_COLUMNS
        )
    )


def fit_frequency(df: DataFrame) -> DataFrame:
    """Fit on TRAIN totals per rating cell, which are sufficient statistics for a Poisson model."""
    rating_cells = (
        df.filter(col("split") == TRAIN)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum("claim_count").alias("claims"), F.sum("exposure_years").alias("years")
        )
    )
    train_df = add_pseudo_observations(
        checkpoint(rating_cells), _PRIOR_OBSERVATION
    ).withColumns({"label": col("claims") / col("years"), "weight": col("years")})
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=0.02, tol=1e-4
    )
    return fit(train_df, SEGMENT_COLUMNS, {}, estimator, log, _HALF_CREDIBILITY_YEARS)


def score_frequency(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``expected_claims``: exposure times the predicted frequency of the row's rating cell."""
    expected_claims = col("exposure_years") * exp("linear_score")
    scored_df = with_linear_score(terms, df, SEGMENT_COLUMNS, {})
    return scored_df.select(*df.columns, expected_claims.alias("expected_claims"))
