"""Training utilities: labelled example sampling, logistic regression and model persistence."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    avg,
    broadcast,
    col,
    min_by,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lossbook.llm.frames import (
    bind_once,
    deterministic_uniform,
    whole_text,
    word_windows,
    split_words,
)
from lossbook.storage import ScratchFolder, SharedPath

_SHINGLE_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Sample at most ``limit`` rows of ``doc_id``, ``text`` and a boolean ``label`` by hash.

    Null labels are ignored. An id with several labels takes the majority, with ties going to true.
    Texts are deduplicated within each label, since the words of a heavily duplicated text would
    otherwise look predictive of its label. A duplicate is an identical text, or one whose five-word
    shingles have a Jaccard similarity of at least 0.8 with the first text that shares its label and
    MinHash; that first text is kept. The corpus is scanned once and not shuffled.
    """
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((avg(col(label_col).cast("boolean").cast("int")) >= 0.5).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = _sample_by_hash(scratch.hold(doc_labels), "doc_id", limit)
    texts = scratch.hold(
        documents.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .withColumns(
            {
                "passage": array_min(
                    bind_once(split_words(col("text")), _hash_shingles)
                ),
                "text_hash": sha2("text", 256),
                "row": monotonically_increasing_id(),
            }
        )
    )
    first_row = min_by("row", struct("doc_id", "text_hash", "row"))
    distinct_texts = texts.groupBy("label", "passage", "text_hash").agg(
        first_row.alias("row")
    )
    leaders = texts.groupBy("label", "passage").agg(first_row.alias("leader"))
    candidates = scratch.hold(
        distinct_texts.join(broadcast(leaders), ["label", "passage"])
    )
    duplicates = _find_near_duplicates(
        texts, candidates.filter("row != leader").select("row", "leader")
    )
    deduplicated = scratch.hold(
        candidates.join(broadcast(duplicates), "row", "left_anti")
    )
    keyed = deduplicated.withColumn("key", struct("text_hash", "label"))
    sampled_row_ids = _sample_by_hash(keyed, "key", limit).select("row")
    return texts.join(broadcast(sampled_row_ids), "row").select(
        "doc_id", "text", "label"
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a ridge logistic regression by damped Newton steps; return the intercept and weights.

    Targets are smoothed away from 0 and 1 following Platt (1999), which keeps the fit finite when
    the classes are separable or one is missing.
    """
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.array([1e-9, *[ridge] * features.shape[1]])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + penalty * weights
        )
        while np.abs(step).max() > 1e-7 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-7:
            break
    return weights


def save_arrays(spark: SparkSession, path: str, kind: str, **arrays: ArrayLike) -> None:
    """Atomically write a model's arrays to a new ``.npz`` file on shared storage."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    SharedPath(spark, path).create_bytes(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> Mapping[str, np.ndarray]:
    """Load arrays written by ``save_arrays``. Pickle is disabled, so loading executes no code."""
    arrays = np.load(
        io.BytesIO(SharedPath(spark, path).read_bytes()), allow_pickle=False
    )
    if arrays.get("kind") != kind:
        raise ValueError(f"{path} is not a {kind} model")
    return arrays


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest key hashes, prefiltering to keep the sort small."""
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key), key)
        .limit(limit)
    )


def _find_near_duplicates(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each ``row`` in ``pairs`` whose text is a near-duplicate of its ``leader``'s text."""

    def get_shingles(id_col: str) -> DataFrame:
        df = texts.select(col("row").alias(id_col), "text")
        matched_df = df.join(broadcast(pairs.select(id_col)), id_col, "left_semi")
        shingles = array_distinct(bind_once(split_words(col("text")), _hash_shingles))
        return matched_df.select(id_col, shingles.alias(f"of_{id_col}"))

    joined_df = (
        get_shingles("row")
        .join(broadcast(pairs), "row")
        .join(get_shingles("leader"), "leader")
    )
    intersection_size = size(array_intersect("of_row", "of_leader"))
    similarity = try_divide(intersection_size, size(array_union("of_row", "of_leader")))
    return joined_df.filter(similarity >= _NEAR_DUPLICATE_THRESHOLD).select("row")


def _hash_shingles(words: Column) -> Column:
    """Hash each five-word shingle. A text with fewer words is hashed as a single shingle."""
    windows = word_windows(words, _SHINGLE_WORDS, xxhash64)
    return when(size(words) < _SHINGLE_WORDS, array(xxhash64(words))).otherwise(windows)
