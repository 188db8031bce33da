"""Equi-joins and temporal joins from large, skewed fact tables to dimensions."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from lossbook.operators.skew import IS_HOT, HotKeys, find_hot_keys
from lossbook.storage import estimated_bytes

_SALT_COLUMN = "_route"
_NUM_SALTS = 1024
_MAX_TASKS = 100_000

# Session config: target stored bytes per task for stages that hold several copies of their rows
# in memory. The default corresponds to about 200,000 installments.
TASK_BYTES_CONF = "spark.lossbook.taskBytes"
DEFAULT_TASK_BYTES = 2 << 20


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | Literal["sample"] = None,
) -> DataFrame:
    """Run an inner or left equi-join without sending all facts of a hot key to one task.

    A dimension within the session's broadcast threshold is broadcast. Without the hint, Spark may
    broadcast a narrow fact table instead and produce the output in the dimension's few tasks.

    Otherwise the keys in ``hot`` are salted by the facts' first column, which should be their id.
    With ``"sample"``, hot keys are detected by sampling the facts, unless the join is broadcast.
    Any remaining skew is left to adaptive query execution (AQE). AQE splits a skewed join only if
    both sides come directly from a shuffle and nothing downstream relies on its partitioning, so
    grouping by the key just before or after would silently disable it. Adding a hash of the key
    to the join keys prevents that and speeds up the sort.
    """
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    if hot == "sample":
        hot = find_hot_keys_if_large(facts, keys)
    facts, dimension = _salt_join_inputs(facts, dimension, keys, hot)
    return facts.join(dimension, [_SALT_COLUMN, *keys], how).drop(_SALT_COLUMN)


def skew_split_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], hot: HotKeys = None
) -> list[DataFrame]:
    """Inner join hot and non-hot keys separately, returning DataFrames for the caller to union.

    Intended for plans that then group or sort by the join keys. The first DataFrame has all
    non-hot keys and is partitioned by them, so those steps need no further shuffle. If ``hot`` is
    given, a second DataFrame has the hot keys, salted as in ``lookup``.

    The first DataFrame's partition count scales with the facts. AQE would size partitions by
    compressed input bytes, which are a small fraction of what the later steps hold in memory.
    """
    partition_args = [num_tasks] if (num_tasks := estimate_task_count(facts)) else []
    prepared_dimension = _broadcast_if_small(dimension)
    if num_tasks and not fits_broadcast(dimension):
        # A dimension that is already partitioned by the keys would impose its partition count.
        prepared_dimension = dimension.repartition(num_tasks, *keys)

    def repartition_and_join(df: DataFrame) -> DataFrame:
        return df.repartition(*partition_args, *keys).join(
            prepared_dimension, list(keys)
        )

    def filter_keys(df: DataFrame, is_hot: bool) -> DataFrame:
        return hot.flag(df).filter(col(IS_HOT) == is_hot).drop(IS_HOT)

    if hot is None:
        return [repartition_and_join(facts)]
    hot_df = lookup(
        filter_keys(facts, True), filter_keys(dimension, True), keys, "inner", hot
    )
    return [repartition_and_join(filter_keys(facts, False)), hot_df]


def semi_join(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``batch``.

    Filtering a large table this way before an outer join or aggregation avoids shuffling it
    whenever the batch is small enough for Spark to broadcast.
    """
    batch_keys = batch.select(*keys)
    if not fits_broadcast(batch_keys):
        batch_keys = batch_keys.distinct()
    return lookup(df, batch_keys, keys, "left_semi").select(*df.columns)


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    hot: HotKeys = None,
) -> DataFrame:
    """Left join each fact to the version of its key with ``start_col <= time_col < end_col``.

    No fact is dropped or duplicated: where ranges overlap, the one that ends last is used. Each
    fact is compared with every version of its key, which suits periodic snapshots. For long event
    histories use ``as_of_join``. Skew is handled as in ``lookup``.
    """
    attrs = [
        name for name in versions.columns if name not in {*keys, start_col, end_col}
    ]
    higher_priority_window = (
        Window.partitionBy(*keys)
        .orderBy(*(desc(name) for name in (end_col, start_col, *attrs)))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_versions = versions.filter(col(start_col) < col(end_col)).withColumn(
        end_col, least(end_col, F.min(start_col).over(higher_priority_window))
    )
    fact_ts = col(f"fact.{time_col}")
    conditions = [
        col(f"fact.{key}") == col(f"version.{key}") for key in (_SALT_COLUMN, *keys)
    ]
    conditions += [
        fact_ts >= col(f"version.{start_col}"),
        fact_ts < col(f"version.{end_col}"),
    ]
    left, right = _salt_join_inputs(facts, disjoint_versions, keys, hot)
    return (
        left.alias("fact")
        .join(right.alias("version"), conditions, "left")
        .select(
            *(f"fact.{name}" for name in facts.columns),
            *(f"version.{c}" for c in attrs),
        )
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_col: str,
    hot: HotKeys = None,
) -> DataFrame:
    """Left join each fact to its key's latest version starting on or before ``date_col``.

    ``versions`` must have at most one row per key and day. The distinct fact dates are unioned
    with the versions and forward filled, so a key's window is bounded by the number of calendar
    days and no range join is needed.
    """
    attrs = [name for name in versions.columns if name not in {*keys, start_col}]
    events = versions.select(
        *keys, col(start_col).alias(date_col), struct(*attrs).alias("_version")
    )
    fact_dates = (
        facts.select(*keys, date_col).distinct().withColumn("_asked", lit(True))
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_versions = (
        events.unionByName(fact_dates, allowMissingColumns=True)
        .filter(col(date_col).isNotNull())
        .withColumn(
            "_version", last("_version", ignorenulls=True).over(cumulative_window)
        )
        .filter("_asked")
        .select(*keys, date_col, "_version.*")
    )
    return lookup(facts, as_of_versions, [*keys, date_col], hot=hot).select(
        *facts.columns, *attrs
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimate_task_count(*inputs: DataFrame) -> int | None:
    """Estimate a task count from the input size; None if the size is small or unknown."""
    spark = inputs[0].sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES)))
    num_tasks = sum(map(estimated_bytes, inputs)) // bytes_per_task
    if not spark.sparkContext.defaultParallelism < num_tasks <= _MAX_TASKS:
        return None
    # A join would reshuffle an input with fewer partitions than spark.sql.shuffle.partitions.
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def find_hot_keys_if_large(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Run ``find_hot_keys`` on materialized data, skipping the job if it fits in one task."""
    return None if fits_broadcast(df) else find_hot_keys(df, keys)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def _salt_join_inputs(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides, an extra join key that determines each row's partition."""

    def with_salt(df: DataFrame, salt: Column | int = 0) -> DataFrame:
        string_keys = (col(key).cast("string") for key in keys)
        return df.withColumn(_SALT_COLUMN, F.hash(*string_keys).bitwiseXOR(salt))

    if fits_broadcast(dimension):
        return with_salt(facts), broadcast(with_salt(dimension))
    if hot is None:
        return with_salt(facts), with_salt(dimension)
    num_salts = when(col(IS_HOT), _NUM_SALTS).otherwise(1)
    salted_facts = with_salt(hot.flag(facts), pmod(F.hash(facts.columns[0]), num_salts))
    replicated = hot.flag(dimension).withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.drop(IS_HOT), with_salt(replicated, col(_SALT_COLUMN)).drop(
        IS_HOT
    )
