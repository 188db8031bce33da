"""Logistic regression for binary outcomes."""

from collections.abc import Mapping, Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit

from lossbook.learning.features import (
    TRAIN,
    fit,
    log_odds,
    with_linear_score,
    add_pseudo_observations,
)

# Log-odds are clipped to this magnitude so probabilities never round to 0 or 1.
_MAX_LOG_ODDS = 30.0


def fit_outcome(
    df: DataFrame,
    label_col: str,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
    half_credibility: float,
) -> DataFrame:
    """Fit on the TRAIN split by iteratively reweighted least squares, which needs few passes."""
    observed_df = df.filter(col("split") == TRAIN).withColumn("weight", lit(1.0))
    train_df = add_pseudo_observations(
        observed_df, *({label_col: value, "weight": 0.001} for value in (False, True))
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.1, tol=1e-3
    )
    labeled_df = train_df.withColumn("label", col(label_col).cast("double"))
    return fit(
        labeled_df,
        categorical_cols,
        numeric_features,
        estimator,
        log_odds,
        half_credibility,
    )


def with_probability(
    terms: DataFrame,
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    clipped_log_odds = greatest(
        least("linear_score", lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)
    )
    scored_df = with_linear_score(terms, df, categorical_cols, numeric_features)
    return scored_df.select(
        *df.columns, (1 / (1 + exp(-clipped_log_odds))).alias("probability")
    )
