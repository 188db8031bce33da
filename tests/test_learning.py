"""Evaluate the ML models on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lossbook import Book
from lossbook.analytics.outliers import signals_of_book
from lossbook.analytics.pricing import build_policy_segments
from lossbook.analytics.queries import claim_outlier_scores
from lossbook.learning import cancellation, fraud, frequency, queries, severity
from lossbook.sources.schemas import INVESTIGATIONS
from lossbook.storage import checkpoint
from tests.support import assert_matches_spec, assert_same_rows

AS_OF = date(2025, 12, 31)
TEST_FROM = date(2025, 1, 1)


def roc_auc(scores, labels) -> float:
    is_positive = labels.astype(bool)
    positive_ranks = scores.rank()[is_positive]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        ~is_positive
    ).sum()


def test_frequency_model_is_calibrated_on_train_and_has_lift_on_test(spark, large_dir):
    scored_pdf = queries.claim_frequency_model(spark, large_dir).toPandas()
    train = scored_pdf[scored_pdf.split == "TRAIN"]
    test = scored_pdf[scored_pdf.split == "TEST"]
    assert train.expected_claims.sum() == pytest.approx(
        train.claim_count.sum(), rel=0.01
    )
    rate = test.expected_claims / test.exposure_years
    risk_groups = test.groupby(rate > rate.median())[
        ["claim_count", "exposure_years"]
    ].sum()
    low_risk_rate, high_risk_rate = risk_groups.claim_count / risk_groups.exposure_years
    assert high_risk_rate >= 1.25 * low_risk_rate


def test_severity_model_beats_median_baseline_on_test(spark, large_dir):
    scored_pdf = (
        queries.claim_severity_model(spark, large_dir)
        .toPandas()
        .astype({"actual_cost": float})
    )
    train = scored_pdf[scored_pdf.split == "TRAIN"]
    test = scored_pdf[scored_pdf.split == "TEST"]

    def log_mae(predicted):
        return np.log(predicted / test.actual_cost).abs().mean()

    assert log_mae(test.predicted_cost) <= 0.8 * log_mae(train.actual_cost.median())


def test_cancellation_model_is_calibrated_and_meets_auc_threshold(spark, large_dir):
    scored_pdf = queries.cancellation_propensity(spark, large_dir).toPandas()
    train = scored_pdf[scored_pdf.split == "TRAIN"]
    test = scored_pdf[scored_pdf.split == "TEST"]
    assert train.probability.mean() == pytest.approx(
        train.was_cancelled.mean(), abs=0.005
    )
    assert roc_auc(test.probability, test.was_cancelled) >= 0.6


def test_fraud_model_auc_beats_outlier_score_baseline(spark, large_dir):
    book = Book.open(spark, large_dir).checkpoint("claims_enriched")
    test_df = queries.claim_fraud_model(spark, book).where("split = 'TEST'")
    test = test_df.join(claim_outlier_scores(spark, book), "claim_id").toPandas()
    unsupervised_auc = roc_auc(test.outlier_score, test.is_fraud)
    assert 0.7 < unsupervised_auc < roc_auc(test.probability, test.is_fraud)


def test_severity_model_handles_high_cardinality_cause_of_loss(spark):
    numeric_cols = (
        "days_to_report",
        "bound_annual_premium",
        "bound_coverage_limit",
        "bound_deductible",
    )
    train_df = spark.range(20 * 6000).selectExpr(
        "'TRAIN' split",
        "concat('CAUSE ', id % 6000) cause_of_loss",
        "'HOME' product_line_code",
        "string(null) sales_channel",
        "100 * exp(id % 6000 % 7) typical",
        "typical * exp(sin(id div 6000) / 4) actual_cost",
        *(f"pmod(hash(id, '{name}'), 50) {name}" for name in numeric_cols),
    )
    scored_df = severity.score_severity(severity.fit_severity(train_df), train_df)
    assert scored_df.where("predicted_cost / typical not between 0.9 and 1.1").isEmpty()


def test_customer_segments_are_compact_and_match_stored_profiles(
    spark, small_dir, warehouse
):
    segments_pdf = queries.customer_segments(
        spark, small_dir, warehouse.location.uri
    ).toPandas()
    metrics = (
        segments_pdf[["policy_count", "earned_premium", "claim_count"]]
        .astype(float)
        .clip(lower=0)
    )
    features = np.log1p(metrics).assign(tenure=segments_pdf.tenure_years)
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment - 1].sum()
        <= 0.45 * scaled.size
    )
    profiles = (
        warehouse["customer_segment_profiles"]
        .read()
        .select("segment", "size")
        .collect()
    )
    assert dict(profiles) == segments_pdf.segment.value_counts().to_dict()


@pytest.mark.parametrize(
    ("query", "statement", "score", "high"),
    [
        (queries.claim_frequency_model, "policy_exposure", "expected_claims", np.inf),
        (queries.claim_severity_model, "claim_costs", "predicted_cost", np.inf),
        (queries.cancellation_propensity, "term_outcomes", "probability", 1),
        (queries.claim_fraud_model, "claim_findings", "probability", 1),
        (queries.customer_segments, "policyholder_features", "segment", 7),
    ],
)
def test_edge_case_rows_match_spec_and_score_in_range(
    spark, awkward_dir, query, statement, score, high
):
    scored_df = query(spark, awkward_dir)
    assert_matches_spec(scored_df.drop(score), statement, awkward_dir)
    assert scored_df.toPandas()[score].between(0, high, inclusive="neither").all()


def frequency_rows(book):
    segments_df = build_policy_segments(book.stg_policies, book.dim_customer)
    fact_dfs = (book.billed_installments, book.valid_claims)
    return frequency.build_frequency_dataset(segments_df, *fact_dfs, AS_OF, TEST_FROM)


def severity_rows(book):
    return severity.build_severity_dataset(
        book.claims_enriched, book.stg_policies, TEST_FROM
    )


def cancellation_rows(book):
    return cancellation.build_cancellation_dataset(
        book.policy_cover, book.stg_customers, AS_OF, TEST_FROM
    )


def fraud_rows(book):
    findings_df = fraud.get_latest_findings(book.feeds[INVESTIGATIONS])
    return fraud.build_fraud_dataset(signals_of_book(book), findings_df, TEST_FROM)


@pytest.mark.parametrize(
    ("query", "module", "rows_of", "outcome", "altered"),
    [
        (queries.claim_frequency_model, frequency, frequency_rows, "claim_count", "99"),
        (queries.claim_severity_model, severity, severity_rows, "actual_cost", "99999"),
        (
            queries.cancellation_propensity,
            cancellation,
            cancellation_rows,
            "was_cancelled",
            "true",
        ),
        (queries.claim_fraud_model, fraud, fraud_rows, "is_fraud", "true"),
    ],
)
def test_stored_model_reproduces_scores_and_test_labels_do_not_leak(
    spark, awkward_dir, warehouse, query, module, rows_of, outcome, altered
):
    model_name = module.__name__.rpartition(".")[2]
    fit = getattr(module, f"fit_{model_name}")
    score = getattr(module, f"score_{model_name}")
    scored_df = query(spark, awkward_dir, warehouse.location.uri, TEST_FROM)
    dataset_df = checkpoint(rows_of(Book.open(spark, awkward_dir)))
    assert not dataset_df.where("split = 'TEST'").isEmpty()
    relabelled_df = dataset_df.withColumn(
        outcome, expr(f"if(split = 'TRAIN', {outcome}, {altered})")
    )
    for terms_df in (warehouse[f"{query.__name__}_terms"].read(), fit(relabelled_df)):
        assert_same_rows(
            score(terms_df, dataset_df).select(*scored_df.columns), scored_df
        )
