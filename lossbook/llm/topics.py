"""Topic clustering with k-means on hashed word features, using only built-in Spark functions.

Each text is reduced to a sketch: the frequencies of its longer words in a few hash buckets. Short
words are mostly function words in any language, so no stop word list is needed. Texts are clustered
by the direction of their deviation from their language's mean, as the clusters would otherwise only
reflect language and length. Topics are numbered by descending size within each language, so topic 0
is the largest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from lossbook.functions.columns import ColumnOrName, as_column
from lossbook.llm.frames import (
    composite_key,
    bind_once,
    with_struct_fields,
    join_group_values,
)
from lossbook.storage import checkpoint

N_BUCKETS = 64
MIN_WORD_BYTES = 5


def build_word_sketch(words: Column) -> Column:
    """Return the fraction of long words in each hash bucket, ignoring case; null if there are none.

    Each word is encoded as twice its bucket index and sorted together with odd-numbered sentinels.
    The gaps between consecutive sentinel positions give the bucket counts.
    """

    def to_frequencies(sentinels: Column) -> Column:
        def bucket_frequency(pos: Column, i: Column) -> Column:
            return (
                (sentinels[i + 1] - pos - 1) / (sentinels[N_BUCKETS] - N_BUCKETS)
            ).cast("float")

        has_words = sentinels[N_BUCKETS] > N_BUCKETS
        return when(
            has_words, transform(F.slice(sentinels, 1, N_BUCKETS), bucket_frequency)
        )

    long_words = F.filter(words, lambda word: octet_length(word) >= MIN_WORD_BYTES)
    codes = transform(
        long_words, lambda word: pmod(F.hash(lower(word)), lit(N_BUCKETS)) * 2
    )
    ordered = sort_array(concat(codes, sequence(lit(-1), lit(2 * N_BUCKETS), lit(2))))
    return bind_once(
        array_compact(transform(ordered, lambda x, i: when(x % 2 != 0, i))),
        to_frequencies,
    )


def fit_topics(
    df: DataFrame,
    sketch: ColumnOrName,
    language: ColumnOrName,
    topics: int = 8,
    passes: int = 5,
) -> DataFrame:
    """Fit per-language topic centroids to the sketches and return them as a checkpointed table.

    Initial topics are assigned by hash, and each later pass reassigns every row to its nearest
    centroid. A language with few distinct texts gets fewer topics. Null is treated as a separate
    language, duplicate rows are all counted, and rows with a null sketch are ignored. ``df`` is
    scanned once per pass and aggregated before any shuffle, so it should be materialized.
    """
    if min(topics, passes) < 1:
        raise ValueError("topics and passes must be positive")
    points_df = df.select(
        as_column(language).alias("lang"), as_column(sketch).alias("sketch")
    )
    points_df = points_df.filter(isnotnull("sketch"))
    centroids_df = _compute_centroids(
        points_df.withColumn("topic", pmod(F.hash("sketch"), lit(topics)))
    )
    for _ in range(passes - 1):
        centroids_df = _compute_centroids(
            assign_topics(points_df, centroids_df, "sketch", "lang")
        )
    return centroids_df


def assign_topics(
    df: DataFrame, centroids_df: DataFrame, sketch: ColumnOrName, language: ColumnOrName
) -> DataFrame:
    """Add or replace ``topic``, the index of the nearest centroid. Ties go to the lowest index.

    The topic is null if the row's sketch is null or its language is not in ``centroids_df``.
    """

    def dot_product(centroid: Column) -> Column:
        return _sum_array(zip_with(centroid, as_column(sketch), lambda a, b: a * b))

    # The centroids are joined in as the "topic" column, which the assigned index then overwrites.
    scores = when(as_column(sketch).isNotNull(), transform("topic", dot_product))
    nearest = bind_once(
        scores, lambda values: array_position(values, array_max(values)) - 1
    )
    joined_df = join_group_values(df, composite_key(language), centroids_df)
    return with_struct_fields(joined_df, struct(nearest.cast("int").alias("topic")))


def _compute_centroids(points_df: DataFrame) -> DataFrame:
    """Return each language's ``key``, ``n_rows`` and cluster direction vectors (as ``topic``)."""
    # Integer sums are order-independent, so the topics do not depend on partitioning.
    sum_exprs = ", ".join(
        f"sum(bigint(sketch[{i}] * {2**24}))" for i in range(N_BUCKETS)
    )
    cluster_stats = expr(f"struct(count(*) as n_rows, array({sum_exprs}) as sums)")
    languages_df = (
        points_df.groupBy(composite_key("lang").alias("key"), "topic")
        .agg(cluster_stats.alias("cluster"))
        .groupBy("key")
        .agg(sort_array(collect_list("cluster"), asc=False).alias("by_size"))
    )
    clusters = col("by_size.sums")
    totals = transform(
        clusters[0], lambda _, i: _sum_array(transform(clusters, lambda c: c[i]))
    )

    def compute_directions(baseline: Column) -> Column:
        return transform(
            clusters, lambda sums: _direction_weights(_normalize(sums), baseline)
        )

    return checkpoint(
        languages_df.select(
            "key",
            _sum_array(col("by_size.n_rows")).alias("n_rows"),
            bind_once(_normalize(totals), compute_directions)
            .cast("array<array<float>>")
            .alias("topic"),
        )
    )


def _direction_weights(centroid: Column, baseline: Column) -> Column:
    """Return weights that project a sketch onto the direction from ``baseline`` to ``centroid``.

    Uses the chi-square distance, so that the most frequent words do not dominate.
    """

    def to_unit_norm(deviation: Column) -> Column:
        norm = sqrt(
            _sum_array(zip_with(deviation, baseline, lambda x, freq: x * x * freq))
        )
        return _divide_array(deviation, norm)

    return bind_once(
        zip_with(centroid, baseline, lambda a, b: zeroifnull(try_divide(a, b) - 1)),
        to_unit_norm,
    )


def _normalize(sums: Column) -> Column:
    return bind_once(sums, lambda values: _divide_array(values, _sum_array(values)))


def _divide_array(values: Column, divisor: Column) -> Column:
    return bind_once(
        divisor, lambda d: transform(values, lambda x: zeroifnull(try_divide(x, d)))
    )


def _sum_array(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
