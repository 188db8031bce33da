"""Document quality scoring with hierarchical empirical Bayes.

A text classifier produces a log-likelihood ratio (``evidence``), which is combined with a prior
estimated from related documents: the mean of the other documents under the same path is shrunk
toward the host mean, which is in turn shrunk toward the corpus mean. Shrinkage at each level is
estimated from the between-path and between-host variances, as in Jewell's hierarchical
credibility model. Sparse sites therefore fall back to the global prior, and the site hierarchy
has no effect when sites do not differ.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    var_pop,
    zeroifnull,
)

from lossbook.functions.columns import ColumnOrName
from lossbook.llm.frames import (
    composite_key,
    whole_text,
    with_struct_fields,
    join_group_values,
)
from lossbook.llm.text_shape import (
    N_SHAPE_FEATURES,
    shape_lists,
    compute_shape_features,
)
from lossbook.llm.training import (
    fit_logistic,
    sample_labelled_examples,
    load_arrays,
    logit,
    save_arrays,
)
from lossbook.llm.workers import apply_to_texts
from lossbook.operators.joins import lookup
from lossbook.operators.skew import find_hot_keys_from_counts
from lossbook.storage import checkpoint, scratch_space

# Clip site priors this far from 0 and 1 so that strong text evidence can always outweigh them.
PRIOR_MARGIN = 0.02

_KNOT_QUANTILES = (0.0, 0.05, 0.5, 0.95)
_MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on a piecewise linear expansion of ``compute_shape_features``.

    Attributes:
        base_rate: Fraction of high-quality documents in the training examples.
    """

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    base_rate: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        features = _hinge_features(
            compute_shape_features(texts), self.knots, self.scales
        )
        return pa.array(
            self.weights[0] + features @ self.weights[1:] - logit(self.base_rate)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new file. Site priors are always fitted on the scored corpus."""
        save_arrays(spark, path, "quality", **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = load_arrays(spark, path, "quality")
        return cls(
            arrays["knots"],
            arrays["scales"],
            arrays["weights"],
            float(arrays["base_rate"]),
        )


@dataclass(frozen=True)
class VarianceComponents:
    """Corpus mean quality and its variance at each level of the hierarchy."""

    mean: float
    between_hosts: float
    between_paths: float
    within_paths: float


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit the text classifier. With no labels, the model returns zero evidence for every text.

    Args:
        labels: DataFrame with ``doc_id`` and ``quality``. See ``sample_labelled_examples`` for
            how nulls and duplicates are handled.
        max_examples: Maximum number of labelled rows to train on.
    """
    spark = documents.sparkSession
    with scratch_space(spark) as scratch:
        examples = sample_labelled_examples(
            documents, labels, "quality", max_examples, scratch
        )
        shape = apply_to_texts(spark, shape_lists, col("text"), "array<double>")
        table = (
            examples.select("doc_id", "label", shape.alias("shape"))
            .toArrow()
            .sort_by("doc_id")
        )
    features = (
        table["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_SHAPE_FEATURES)
    )
    is_good = table["label"].to_numpy()
    features_or_zeros = features if len(features) else np.zeros((1, N_SHAPE_FEATURES))
    knots = np.quantile(features_or_zeros, _KNOT_QUANTILES, axis=0)
    scales = np.maximum(features_or_zeros.std(axis=0), 0.05)
    weights = fit_logistic(_hinge_features(features, knots, scales), is_good, ridge=1.0)
    return QualityModel(
        knots, scales, weights, (is_good.sum() + 1) / (len(is_good) + 2)
    )


def with_evidence(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``evidence``, the log-likelihood ratio that the full text is high quality."""
    evidence = apply_to_texts(documents.sparkSession, model, whole_text(), "double")
    return with_struct_fields(documents, struct(evidence.alias("evidence")))


def with_posteriors(
    evidence_df: DataFrame,
    base_rate: float,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host_rate``, ``path_rate``, ``score`` and ``kept`` to a DataFrame with ``evidence``.

    The rates are the posterior fractions of high-quality documents at the host and path levels.
    They are leave-one-out estimates, so a row's own evidence is not double-counted.
    ``evidence_df`` is scanned twice.
    """
    site_key = composite_key(host, path)
    text_prob = _sigmoid(col("evidence") + float(logit(base_rate)))
    with scratch_space(evidence_df.sparkSession) as scratch:
        path_stats = scratch.hold(
            evidence_df.groupBy(site_key.alias("key")).agg(
                count("*").alias("n_rows"),
                avg(text_prob).alias("mean"),
                var_pop(text_prob).alias("variance"),
            )
        )
        between_paths, within_paths = _estimate_path_variances(path_stats)
        weight = _path_mean_precision(col("n_rows"), between_paths, within_paths)
        weighted_paths = path_stats.withColumns(
            {"host": F.slice("key", 1, 1), "weight": weight}
        )
        host_stats = scratch.hold(
            weighted_paths.groupBy("host").agg(
                count("*").alias("n_paths"),
                F.sum("weight").alias("host_weight"),
                F.sum(col("weight") * col("mean")).alias("host_total"),
            )
        )
        components = VarianceComponents(
            *_estimate_host_mean_and_variance(host_stats), between_paths, within_paths
        )
        stats_struct = struct(
            "n_rows", "mean", "weight", "host_weight", "host_total"
        ).alias("score")
        site_stats = lookup(
            weighted_paths,
            host_stats,
            ["host"],
            hot=find_hot_keys_from_counts(host_stats, ["host"], "n_paths"),
        )
        site_stats = checkpoint(site_stats.select("key", "n_rows", stats_struct))

    # The "score" column temporarily holds the site statistics until the final score replaces them.
    host_rate, path_rate = _leave_one_out_rates(text_prob, col("score"), components)
    prior = greatest(lit(PRIOR_MARGIN), least(lit(1 - PRIOR_MARGIN), path_rate))
    score = _sigmoid(col("evidence") + log(prior / (1 - prior)))
    output_fields = struct(
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
        score.alias("score"),
        (F.round(score, 9) >= threshold).alias("kept"),
    )
    return with_struct_fields(
        join_group_values(evidence_df, site_key, site_stats), output_fields
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Score documents, adding the columns from ``with_evidence`` and ``with_posteriors``.

    ``score`` is the probability that the document is high quality, and ``kept`` is true when it
    is at least ``threshold``. Null text is treated as empty, and a null host or path is an
    ordinary grouping value. Duplicate rows are each counted and scored. Existing columns with the
    same names as the output columns are overwritten, and empty input gives empty output.
    Documents are aggregated to one row per path before any shuffle. They are checkpointed with
    their evidence so that each text is classified only once.

    Args:
        host, path: The two grouping levels. See ``parse_host_and_path`` for web pages.
        columns: Input columns to checkpoint and return, which must include those used by
            ``host`` and ``path``. Defaults to all columns.
    """
    evidence_df = with_evidence(documents, model)
    checkpointed_df = checkpoint(
        evidence_df if columns is None else evidence_df.select(*columns, "evidence")
    )
    return with_posteriors(checkpointed_df, model.base_rate, host, path, threshold)


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and first directory, or nulls if malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _hinge_features(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return (np.maximum(features[:, None, :] - knots, 0) / scales).reshape(
        -1, knots.size
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _path_mean_precision(
    n_rows: Column, between_paths: float, within_paths: float
) -> Column:
    """Return the precision of a path's mean over ``n_rows`` as an estimate of its host's rate."""
    return n_rows / (n_rows * between_paths + within_paths)


def _estimate_path_variances(path_stats: DataFrame) -> tuple[float, float]:
    """Return ANOVA estimates of the between-path (within a host) and within-path variances."""
    n = col("n_rows").cast("double")
    mean = col("mean")
    host_anova = path_stats.groupBy(col("key")[0]).agg(
        F.sum(n * col("variance")).alias("within"),
        F.sum(n - 1).alias("within_freedom"),
        (F.sum(n * mean**2) - F.sum(n * mean) ** 2 / F.sum(n)).alias("between"),
        (count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n**2) / F.sum(n)).alias("exposure"),
    )
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in host_anova.columns[1:])
    totals = host_anova.agg(*sum_exprs).first()
    # If no path has at least two documents, fall back to the maximum Bernoulli variance.
    within_var = (
        totals.within / totals.within_freedom if totals.within_freedom else 0.25
    )
    within_var = max(within_var, _MIN_VARIANCE)
    if not totals.between_freedom:
        return 0.0, within_var
    return (
        max(totals.between - within_var * totals.between_freedom, 0.0)
        / totals.exposure,
        within_var,
    )


def _estimate_host_mean_and_variance(host_stats: DataFrame) -> tuple[float, float]:
    """Return DerSimonian-Laird (1986) estimates of the corpus mean and between-host variance."""
    weight = col("host_weight")
    mean = col("host_total") / col("host_weight")
    n_hosts, weight_sum, weight_sq_sum, weighted_sum, weighted_sq_sum = host_stats.agg(
        count("*"),
        F.sum(weight),
        F.sum(weight**2),
        F.sum(weight * mean),
        F.sum(weight * mean**2),
    ).first()
    if n_hosts < 2:
        return weighted_sum / weight_sum if n_hosts else 0.5, 0.0
    excess_dispersion = weighted_sq_sum - weighted_sum**2 / weight_sum - (n_hosts - 1)
    variance = max(excess_dispersion, 0.0) / (weight_sum - weight_sq_sum / weight_sum)
    precision = 1 / (variance + 1 / weight)
    return (
        host_stats.agg(F.sum(precision * mean) / F.sum(precision)).first()[0],
        variance,
    )


def _leave_one_out_rates(
    text_prob: Column, site_stats: Column, components: VarianceComponents
) -> tuple[Column, Column]:
    """Return the posterior host and path rates for a document, excluding the document itself."""
    n_others = site_stats["n_rows"] - 1
    path_mean = zeroifnull(
        try_divide(site_stats["mean"] * site_stats["n_rows"] - text_prob, n_others)
    )
    path_weight = _path_mean_precision(
        n_others, components.between_paths, components.within_paths
    )
    host_weight = site_stats["host_weight"] - site_stats["weight"] + path_weight
    host_total = (
        site_stats["host_total"]
        - site_stats["weight"] * site_stats["mean"]
        + path_weight * path_mean
    )
    posterior_var = components.between_hosts / (
        1 + components.between_hosts * host_weight
    )
    host_rate = components.mean + posterior_var * (
        host_total - host_weight * components.mean
    )
    return host_rate, host_rate + components.between_paths * path_weight * (
        path_mean - host_rate
    )
