"""Incremental loading: selecting the next batch and upserting it into the target table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lossbook.functions.columns import any_of
from lossbook.functions.dates import timestamp_ntz_literal
from lossbook.operators.grids import union_by_name
from lossbook.operators.joins import fits_broadcast, lookup, semi_join
from lossbook.storage import estimated_bytes

# Optional tombstone flag in a batch: the row only identifies a key whose rows are to be deleted.
IS_DELETED = "_removed"

_TARGET_RANGES = 48
_MAX_RANGES = 2 * _TARGET_RANGES
_PREFIX_CHARS = 24
_SMALL_TABLE_BYTES = 1 << 20
_SAMPLE_FRACTION = 0.02


def get_lookback_batch(
    source: DataFrame, watermark: datetime | None, loaded_at_col: str, days: int
) -> DataFrame:
    """Return the source rows loaded strictly after ``watermark`` minus ``days``.

    ``watermark`` is the target's latest load time; if it is None, all rows are returned. The
    cutoff is a literal in the query plan, so the source scan can skip older files.
    """
    if watermark is None:
        return source
    return source.filter(
        col(loaded_at_col) > timestamp_ntz_literal(watermark - timedelta(days=days))
    )


def merge_upsert(
    target: DataFrame, batches: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Upsert the batches into the target, oldest first, replacing all rows with matching keys.

    Other rows are unchanged. New columns in a batch are appended to the schema and are null for
    older rows. Only the key columns of the batches take part in the joins.
    """
    inputs = [target, *batches]
    retained_dfs = []
    for index, df in enumerate(inputs):
        columns = [name for name in df.columns if name != IS_DELETED]
        retained_df = (
            df.filter(col(IS_DELETED).isNull()) if IS_DELETED in df.columns else df
        )
        if newer_batches := inputs[index + 1 :]:
            retained_df = lookup(
                retained_df, _distinct_keys(newer_batches, keys), keys, "left_anti"
            )
        retained_dfs.append(retained_df.select(*columns))
    return union_by_name(retained_dfs)


def with_tombstones(batch: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Append tombstones for ``keys_df``, so a merge deletes those keys that the batch lacks."""
    return union_by_name([batch, keys_df.withColumn(IS_DELETED, lit(True))])


def prune_by_key_ranges(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter the target to key ranges that cover the batch, so that the scan can skip the rest.

    Keys are grouped into ranges by the longest prefix length that keeps the range count small.
    Consecutive new ids therefore form one range, and a correction to an old record forms another
    with just that id. The prefix length is estimated from a sample; the range bounds are always
    computed from the whole batch.
    """
    if fits_broadcast(target):
        return target
    key_sql = f"string({key})"
    key_type = batch.schema[key].dataType
    count_exprs = (
        f"approx_count_distinct(left({key_sql}, {n}), 0.2)"
        for n in range(_PREFIX_CHARS)
    )
    sample = (
        batch.sample(_SAMPLE_FRACTION, 0)
        if estimated_bytes(batch) > _SMALL_TABLE_BYTES
        else batch
    )
    num_lengths = sum(
        count <= _TARGET_RANGES for count in sample.selectExpr(*count_exprs).first()
    )
    bounds = [agg_fn(key).cast("string") for agg_fn in (F.min, F.max)]
    for prefix_length in reversed(range(num_lengths)):
        prefix_groups = batch.groupBy(expr(f"left({key_sql}, {prefix_length})"))
        if (
            len(ranges := prefix_groups.agg(*bounds).take(_MAX_RANGES + 1))
            <= _MAX_RANGES
        ):
            break
    return target.filter(
        any_of(
            col(key).between(*(lit(bound).cast(key_type) for bound in row[1:]))
            for row in ranges
        )
    )


def affected_partitions_filter(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], partition_col: str
) -> Column:
    """Build a filter for the partitions in which a materialized batch inserts or replaces rows."""
    pruned = prune_by_key_ranges(target, batch, keys[0]).select(
        *keys, col(partition_col).alias("_value")
    )
    upserts = merge_upsert(batch, [], keys).select(col(partition_col).alias("_value"))
    affected = union_by_name([semi_join(pruned, batch, keys), upserts]).select(
        col("_value").cast("string")
    )
    values = {value for (value,) in affected.distinct().collect()}
    partition = col(partition_col).cast("string")
    return partition.isin(sorted(values - {None})) | (
        partition.isNull() & lit(None in values)
    )


def _distinct_keys(batches: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return union_by_name(batch.select(*keys) for batch in batches).distinct()
