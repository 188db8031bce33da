"""K-means segmentation of policyholders by tenure, policy count, premium and claim count."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from lossbook.learning.features import log1p_or_zero

_LOG_SCALED_COLUMNS = ("policy_count", "earned_premium", "claim_count")
_FEATURES = ("tenure_years", *(f"log_{name}" for name in _LOG_SCALED_COLUMNS))


def build_segmentation_dataset(experience_df: DataFrame) -> DataFrame:
    """Select customers with at least one policy, filling null tenure with 0."""
    policyholders_df = experience_df.filter("policy_count > 0").fillna(
        0, ["tenure_years"]
    )
    return policyholders_df.select("customer_id", "tenure_years", *_LOG_SCALED_COLUMNS)


def fit_segments(df: DataFrame, num_segments: int = 6, seed: int = 0) -> PipelineModel:
    """Fit k-means on the standardised features.

    Log scaling prevents an outlier, such as a fleet owner, from forming its own cluster.
    """
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01),
    ]
    return Pipeline(stages=stages).fit(_with_features(df))


def assign_segments(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the 1-based index of the nearest cluster."""
    predictions_df = model.transform(_with_features(df))
    return predictions_df.select(*df.columns, (col("prediction") + 1).alias("segment"))


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and the means of its features and raw input columns."""
    means = (
        avg(col(name).cast("double")).alias(f"mean_{name}")
        for name in _FEATURES + _LOG_SCALED_COLUMNS
    )
    return (
        _with_features(segmented_df)
        .groupBy("segment")
        .agg(count("*").alias("size"), *means)
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"log_{name}": log1p_or_zero(name) for name in _LOG_SCALED_COLUMNS}
    )
