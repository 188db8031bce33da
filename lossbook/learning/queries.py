"""Queries that fit a model on a ``Source``, persist it and score every row.

Each regression writes its coefficients as a new version of the ``<query>_terms`` table in
``warehouse``, which its ``score_`` function can use to score new rows. If no warehouse is given,
they are written to a scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lossbook.analytics.customers import add_customer_experience
from lossbook.analytics.outliers import signals_of_book
from lossbook.analytics.pricing import SEGMENT_COLUMNS, build_policy_segments
from lossbook.learning import cancellation, fraud, frequency, segments, severity
from lossbook.models.book import Book, Source
from lossbook.sources.schemas import INVESTIGATIONS
from lossbook.sources.tables import Warehouse
from lossbook.storage import checkpoint


def claim_frequency_model(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict claim counts per policy, training on policies effective before ``test_from``."""
    book = Book.open(spark, source)
    policy_segments = build_policy_segments(
        book.stg_policies, book.dim_customer, book.hot_parents("policies")
    )
    dataset = checkpoint(
        frequency.build_frequency_dataset(
            policy_segments,
            book.billed_installments,
            book.claim_lines,
            book.settings.as_of,
            test_from,
        )
    )
    terms_table = Warehouse(spark, warehouse)["claim_frequency_model_terms"]
    terms = terms_table.replace(frequency.fit_frequency(dataset))
    return frequency.score_frequency(terms, dataset).drop(*SEGMENT_COLUMNS)


def claim_severity_model(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    test_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict each claim's typical final cost, training on claims closed before ``test_from``."""
    book = Book.open(spark, source)
    claims = book.claims_enriched
    hot_keys = book.hot_parents("claims")
    dataset = checkpoint(
        severity.build_severity_dataset(claims, book.stg_policies, test_from, hot_keys)
    )
    terms_table = Warehouse(spark, warehouse)["claim_severity_model_terms"]
    terms = terms_table.replace(severity.fit_severity(dataset))
    return severity.score_severity(terms, dataset).select(
        "claim_id", "product_line_code", "split", "actual_cost", "predicted_cost"
    )


def cancellation_propensity(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    test_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict cancellation probability, training on policies that expired before ``test_from``."""
    book = Book.open(spark, source)
    as_of = book.settings.as_of
    hot_keys = book.hot_parents("policies")
    dataset = checkpoint(
        cancellation.build_cancellation_dataset(
            book.policy_cover, book.stg_customers, as_of, test_from, hot_keys
        )
    )
    terms_table = Warehouse(spark, warehouse)["cancellation_propensity_terms"]
    terms = terms_table.replace(cancellation.fit_cancellation(dataset))
    scored_df = cancellation.score_cancellation(terms, dataset)
    return scored_df.select("policy_id", "split", "was_cancelled", "probability")


def claim_fraud_model(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    test_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the probability of a fraud finding, training on claims decided before ``test_from``.

    Requires the fraud unit's findings as ``claim_investigations`` alongside the other feeds.
    """
    book = Book.open(spark, source)
    findings = fraud.get_latest_findings(book.feeds[INVESTIGATIONS])
    dataset = checkpoint(
        fraud.build_fraud_dataset(signals_of_book(book), findings, test_from)
    )
    terms = Warehouse(spark, warehouse)["claim_fraud_model_terms"].replace(
        fraud.fit_fraud(dataset)
    )
    return fraud.score_fraud(terms, dataset).select(
        "claim_id", "split", "is_fraud", "probability"
    )


def customer_segments(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Assign each policyholder to a segment and write the segment profiles to a table."""
    book = Book.open(spark, source)
    experience = add_customer_experience(
        book.dim_customer, book.premium_pieces, book.claims_enriched
    )
    dataset = checkpoint(segments.build_segmentation_dataset(experience))
    if dataset.isEmpty():
        segmented_df = dataset.withColumn("segment", lit(1))
    else:
        segmented_df = segments.assign_segments(segments.fit_segments(dataset), dataset)
    profiles = segments.profile_segments(segmented_df)
    Warehouse(spark, warehouse)["customer_segment_profiles"].replace(profiles)
    return segmented_df
