"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from lossbook.functions.columns import ColumnOrName, as_column
from lossbook.operators.joins import lookup
from lossbook.operators.skew import find_hot_keys_from_counts
from lossbook.storage import estimated_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Materialised tables up to this size are broadcast to avoid shuffling the texts.
BROADCAST_BYTES = 16 << 20

# Struct column in which ``filter_kept_rows`` preserves each input row while an operator runs.
ORIGINAL_ROW_COLUMN = "_original"


def whole_text(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), func)[0]


def word_windows(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words.

    ``words`` should be bound with ``bind_once``.
    """
    first_words = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    return transform(
        first_words,
        lambda word, start: combine(
            word, *(get(words, start + i) for i in range(1, width))
        ),
    )


def deterministic_uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a uniform number in [0, 1), so task retries give the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def composite_key(*columns: ColumnOrName) -> Column:
    """Combine several columns into a single null-safe join key."""
    return array(*(as_column(column).cast("string") for column in columns))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing existing columns of the same name.

    The struct goes through ``explode`` so that Spark evaluates it once per row instead of
    inlining the whole expression into every downstream filter.
    """
    packed_df = df.select(
        struct("*").alias("row"), explode(array(struct_col)).alias("added")
    )
    return _unpack_struct(packed_df)


def join_group_values(df: DataFrame, key: Column, groups_df: DataFrame) -> DataFrame:
    """Left join each row to its group's values, replacing existing columns of the same name.

    ``groups_df`` is a materialised table with a unique ``key``, the group size ``n_rows`` and the
    value columns. It is broadcast if small. Otherwise ``df`` is shuffled and hot keys are salted.
    """
    packed_df = df.select(struct("*").alias("row"), key.alias("key"))
    values_df = groups_df.select(
        "key", struct(*groups_df.drop("key", "n_rows").columns).alias("added")
    )
    if estimated_bytes(groups_df) <= BROADCAST_BYTES:
        return _unpack_struct(packed_df.join(broadcast(values_df), "key", "left"))
    salted_df = packed_df.select(xxhash64(col("row").cast("string")).alias("salt"), "*")
    return _unpack_struct(
        lookup(
            salted_df,
            values_df,
            ["key"],
            hot=find_hot_keys_from_counts(groups_df, ["key"], "n_rows"),
        )
    )


def filter_kept_rows(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``operator`` marks as ``kept``, with their original columns and values."""
    packed_df = df.withColumn(ORIGINAL_ROW_COLUMN, struct("*"))
    return operator(packed_df).filter("kept").select(f"{ORIGINAL_ROW_COLUMN}.*")


def _unpack_struct(packed_df: DataFrame) -> DataFrame:
    added_names = packed_df.schema["added"].dataType.names
    temp_name = f"added_{uuid.uuid4().hex}"
    unpacked_df = packed_df.select("row.*", col("added").alias(temp_name)).drop(
        *added_names
    )
    return unpacked_df.select("*", f"{temp_name}.*").drop(temp_name)
