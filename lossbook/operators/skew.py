"""Detection of hot keys, which have too many rows for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit, xxhash64

from lossbook.storage import checkpoint, estimated_bytes

# Session config: the row count above which a key is distributed across several tasks.
HOT_KEY_ROWS_CONF = "spark.lossbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

IS_HOT = "_is_hot"

_KEY_HASH = "_key_hash"
_SAMPLED_ROWS_AT_LIMIT = 100
# About four million stored hashes. Larger sets use a shuffle join instead of a broadcast.
_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class KeySet:
    """An arbitrarily large set of key values, stored as a checkpointed DataFrame of hashes."""

    keys: tuple[str, ...]
    hashes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeySet":
        return cls(tuple(keys), checkpoint(df.select(_hash_keys(keys)).distinct()))

    def flag(self, df: DataFrame) -> DataFrame:
        """Add the boolean column ``IS_HOT``, indicating whether the row's key is in the set."""
        hot_hashes = self.hashes.withColumn(IS_HOT, lit(True))
        if estimated_bytes(self.hashes) <= _BROADCAST_BYTES:
            hot_hashes = broadcast(hot_hashes)
        flagged_df = df.select("*", _hash_keys(self.keys)).join(
            hot_hashes, _KEY_HASH, "left"
        )
        return flagged_df.withColumn(IS_HOT, isnotnull(IS_HOT)).drop(_KEY_HASH)


# None if no key is hot. Hot keys affect only how work is partitioned, never the results.
HotKeys = KeySet | None


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys exceed the session's threshold. Triggers a Spark job."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / _get_hot_key_threshold(df))
    grouped = df.select(*keys).sample(fraction, 0).groupBy(*keys)
    return find_hot_keys_from_counts(
        grouped.agg((count("*") / fraction).alias("_rows")), keys, "_rows"
    )


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> HotKeys:
    """Find hot keys from precomputed row counts in ``count_col``. Triggers a Spark job."""
    hot_df = counts_df.filter(col(count_col) > _get_hot_key_threshold(counts_df))
    return None if hot_df.isEmpty() else KeySet.of(hot_df, keys)


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias(_KEY_HASH)


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
