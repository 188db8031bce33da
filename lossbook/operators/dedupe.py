"""Choosing one whole row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, struct, when


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each key's greatest row by ``order``, on a table or on a stream.

    Ties go to the greatest of the remaining columns, from left to right with null lowest, so
    neither row order nor a retried task changes the winner.

    As an aggregate it is reduced inside every input partition before the shuffle, however
    often one key is repeated. Grouping by the key's hash first gives the sort a prefix that
    discriminates; ids usually share their leading characters.

    Args:
        wanted: The columns to return besides the keys; by default all. Those to the right of the
            last one wanted cannot change the result, so they are neither read nor shuffled.
    """
    if wanted is not None and not wanted:
        return rows.select(*keys).distinct()
    returned = rows.columns if wanted is None else [*keys, *wanted]
    others = [name for name in rows.columns if name not in {*keys, *order}]
    while others and others[-1] not in returned:
        others.pop()
    winners = rows.groupBy(F.hash(*keys), *keys).agg(
        F.max(struct(*order, *others)).alias("_winner")
    )
    # Joins add a not-null filter on their key. Were it pushed below the aggregate, readers in
    # one plan would differ and each repeat the shuffle; reading the keys this way prevents that.
    kept = (when(isnotnull("_winner"), col(key)).alias(key) for key in keys)
    return winners.select(*kept, "_winner.*").select(*returned)


def latest_per_key_before_and_after(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], was_known: Column
) -> tuple[DataFrame, DataFrame]:
    """``latest_per_key`` of the rows that meet a condition, and of all rows.

    A plan that reads both shuffles the rows once.
    """
    row = struct(*order, *rows.drop(*keys, *order).columns)
    winners = rows.groupBy(F.hash(*keys), *keys).agg(
        F.max(when(was_known, row)).alias("_then"),
        F.max(when(was_known, None).otherwise(row)).alias("_since"),
    )
    now = greatest("_then", "_since")
    # Were an aggregate pruned from one result, the two would differ and each repeat the shuffle.
    then = when(now.isNotNull(), col("_then"))

    def unpacked(winner: Column) -> DataFrame:
        found = winners.select(*keys, winner.alias("_winner")).filter(
            isnotnull("_winner")
        )
        return found.select(*keys, "_winner.*").select(*rows.columns)

    return unpacked(then), unpacked(now)
