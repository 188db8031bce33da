"""Logistic regression for whether an investigation finds fraud, using peer-group outlier signals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from lossbook.analytics.outliers import SIGNAL_COLUMNS, score_against_peers
from lossbook.functions.text import clean_code, trimmed
from lossbook.learning.features import SCORE, TEST, TRAIN
from lossbook.learning.outcomes import fit_outcome, with_probability
from lossbook.operators.dedupe import latest_per_key

_CATEGORICAL_FEATURES = ("product_line_code", "cause_of_loss")
_EXCESS_FEATURES = (*SIGNAL_COLUMNS, "outlier_score")


def get_latest_findings(investigations: DataFrame) -> DataFrame:
    """Return ``decided_date`` and ``is_fraud`` from each claim's latest dated, conclusive finding.

    Ties on the date are broken by the highest ``investigation_id``.
    """
    outcome = clean_code("outcome")
    conclusive_df = investigations.filter(outcome.isin("FRAUD", "CLEARED")).select(
        trimmed("claim_id").alias("claim_id"),
        "decided_date",
        "investigation_id",
        (outcome == "FRAUD").alias("is_fraud"),
    )
    latest_df = latest_per_key(
        conclusive_df.dropna(), ["claim_id"], ["decided_date", "investigation_id"]
    )
    return latest_df.drop("investigation_id")


def build_fraud_dataset(
    signals: DataFrame, findings: DataFrame, test_from: date
) -> DataFrame:
    """Label claims that have a finding for training and testing, and mark the rest for scoring."""
    decided_date = col("decided_date")
    split = (
        when(decided_date.isNull(), SCORE)
        .when(decided_date < lit(test_from), TRAIN)
        .otherwise(TEST)
    )
    return (
        score_against_peers(signals)
        .join(findings, "claim_id", "left")
        .select(
            "claim_id",
            split.alias("split"),
            "is_fraud",
            *_CATEGORICAL_FEATURES,
            *_EXCESS_FEATURES
        )
    )


def fit_fraud(df: DataFrame) -> DataFrame:
    """Fit the fraud model on the TRAIN split and return its coefficient table."""
    return fit_outcome(
        df, "is_fraud", _CATEGORICAL_FEATURES, _numeric_features(), half_credibility=200
    )


def score_fraud(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of fraud, conditional on the claim being investigated.

    Suspicious claims are investigated more often (selection bias), so the score is suitable for
    ranking but overstates the overall fraud rate.
    """
    return with_probability(terms, df, _CATEGORICAL_FEATURES, _numeric_features())


def _numeric_features() -> dict[str, Column]:
    return {name: zeroifnull(name) for name in _EXCESS_FEATURES}
