"""Feature encoding and regression helpers that handle nulls, unseen levels and high cardinality.

Categorical features are target encoded: each level becomes the credibility-weighted deviation of
its TRAIN mean from the overall mean. This is a plain aggregation, so free text with millions of
distinct values needs no vocabulary on the driver. The fitted model is a table of additive terms
(coefficients) with the columns ``kind``, ``feature``, ``level`` and ``effect``. It is stored like
any other table and joined to the input rows for scoring.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, lit, log, log1p, when

from lossbook.functions.columns import ColumnOrName, as_column
from lossbook.operators.grids import create_literal_df
from lossbook.operators.joins import lookup
from lossbook.storage import checkpoint, scratch_space

TRAIN, TEST, SCORE = "TRAIN", "TEST", "SCORE"
INTERCEPT = "INTERCEPT"
NUMBER = "NUMBER"
LEVEL = "LEVEL"

_COEFFICIENT_SCHEMA = "kind string, feature string, level string, effect double"


def log1p_or_zero(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, or 0 for null or negative values."""
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def amount_features(amount_cols: Sequence[str]) -> dict[str, Column]:
    """Build an is-positive indicator and a log1p feature for each amount column."""
    indicators = {f"has_{name}": indicator(col(name) > 0) for name in amount_cols}
    return indicators | {f"log_{name}": log1p_or_zero(name) for name in amount_cols}


def log_odds(share: Column) -> Column:
    return log(share / (1 - share))


def add_pseudo_observations(
    df: DataFrame, *priors: Mapping[str, float | bool]
) -> DataFrame:
    """Add pseudo-observations so the fit is well defined on small, single-class or empty data."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    for prior in priors:
        literals = (lit(value).alias(name) for name, value in prior.items())
        df = df.unionByName(single_row_df.select(*literals), allowMissingColumns=True)
    return df


def fit(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
    estimator: Estimator,
    link: Callable[[Column], Column],
    half_credibility: float,
) -> DataFrame:
    """Fit a linear estimator using ``label`` and ``weight``, and return its coefficient table.

    Args:
        link: Link function that maps a label mean to the scale of the linear predictor.
        half_credibility: The weight at which a level's own mean counts as much as the overall mean.
    """
    weighted_sum = F.sum(col("weight") * col("label"))
    total_weight = F.sum("weight")
    overall_mean = lit(train_df.agg(weighted_sum / total_weight).first()[0])
    smoothed_mean = (weighted_sum + half_credibility * overall_mean) / (
        total_weight + half_credibility
    )
    string_cols = [col(name).cast("string").alias(name) for name in categorical_cols]
    feature_cols = [*map(_effect_column_name, categorical_cols), *numeric_features]
    with scratch_space(train_df.sparkSession) as scratch:
        level_effects = scratch.hold(
            train_df.unpivot(["label", "weight"], string_cols, "feature", "level")
            .groupBy(lit(LEVEL).alias("kind"), "feature", "level")
            .agg(F.round(link(smoothed_mean) - link(overall_mean), 12).alias("effect"))
        )
        encoded_df = _with_effects(
            train_df, level_effects, categorical_cols
        ).withColumns(dict(numeric_features))
        materialized_df = scratch.hold(
            encoded_df.select("label", "weight", *feature_cols)
        )
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        model = estimator.fit(assembler.transform(materialized_df))

        coefficients = dict(
            zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        )
        category_coefficient = coalesce(
            *(
                when(col("feature") == name, coefficients[_effect_column_name(name)])
                for name in categorical_cols
            )
        )
        scalar_terms = [
            {"kind": INTERCEPT, "effect": model.intercept},
            *(
                {"kind": NUMBER, "feature": name, "effect": coefficients[name]}
                for name in numeric_features
            ),
        ]
        terms = create_literal_df(
            train_df.sparkSession, scalar_terms, _COEFFICIENT_SCHEMA
        )
        return checkpoint(
            terms.unionByName(
                level_effects.withColumn("effect", category_coefficient * col("effect"))
            )
        )


def with_linear_score(
    terms: DataFrame,
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
) -> DataFrame:
    """Add ``linear_score``, the linear predictor for each row. Unseen levels contribute 0."""
    coefficients = dict(
        terms.filter(col("kind") != LEVEL).select("feature", "effect").collect()
    )
    contributions = [col(_effect_column_name(name)) for name in categorical_cols]
    contributions += [
        coefficients[name] * value for name, value in numeric_features.items()
    ]
    score = sum(contributions, lit(coefficients[None])).alias("linear_score")
    return _with_effects(df, terms, categorical_cols).select(*df.columns, score)


def _effect_column_name(category: str) -> str:
    return f"{category}_effect"


def _with_effects(
    df: DataFrame, terms: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    # Wrap the join key in an array to make the join null-safe, so null matches like any other level.
    for name in categorical_cols:
        effects = terms.filter(
            (col("kind") == LEVEL) & (col("feature") == name)
        ).select(
            array("level").alias("_level"),
            col("effect").alias(_effect_column_name(name)),
        )
        keyed_df = df.withColumn("_level", array(col(name).cast("string")))
        df = lookup(keyed_df, effects, ["_level"], hot="sample").drop("_level")
    return df.fillna(0.0, list(map(_effect_column_name, categorical_cols)))
