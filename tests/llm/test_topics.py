"""Topic clustering tests. All topics, vocabularies and languages are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from lossbook.llm.frames import whole_text, split_words
from lossbook.llm.topics import N_BUCKETS, fit_topics, build_word_sketch, assign_topics
from lossbook.storage import checkpoint
from tests.llm.corpus import create_documents_df, generate_text


def with_sketch_column(documents):
    return checkpoint(
        documents.withColumn("sketch", build_word_sketch(split_words(whole_text())))
    )


def test_sketch_holds_hash_bucket_frequencies_of_long_words(spark):
    texts = ["Wuggle wuggle of the blicket daxing WUGGLE", "a few tiny ones", "", None]
    first, *others = (
        with_sketch_column(create_documents_df(spark, [*enumerate(texts)]))
        .orderBy("doc_id")
        .collect()
    )
    words = explode(lit(["wuggle"] * 3 + ["blicket", "daxing"])).alias("word")
    hashes = spark.range(1).select(words).select(F.hash("word")).collect()
    counts = Counter(value % N_BUCKETS for (value,) in hashes)
    assert first.sketch == pytest.approx(
        [counts[bucket] / 5 for bucket in range(N_BUCKETS)]
    )
    assert [row.sketch for row in others] == [None] * 3


def test_recovers_topics_per_language_without_vocabulary(spark):
    rng = random.Random(0)
    rows = [(-1, "", "xx", "none"), (-2, None, "zz", "none")]
    for doc_id in range(900):
        lang, true_topic = rng.choice(["xx", "ÿÿ", None]), rng.choice("aaabbc")
        topic_words = (f"{lang}{true_topic}word{rng.randrange(12)}" for _ in range(60))
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id)} {' '.join(topic_words)}",
                lang,
                true_topic,
            )
        )
    documents = with_sketch_column(create_documents_df(spark, rows))
    centroids = fit_topics(documents, "sketch", "lang")
    assigned = (
        assign_topics(documents, centroids, "sketch", "lang")
        .toPandas()
        .fillna({"lang": "null"})
    )
    assert assigned.topic.isna().equals(assigned.source == "none")
    by_topic = assigned.groupby(["lang", "topic"]).source
    assert (
        by_topic.agg(lambda true_topics: true_topics.value_counts().max()).sum()
        > 0.97 * 900
    )
    with pytest.raises(ValueError, match="positive"):
        fit_topics(documents, "sketch", "lang", topics=0)
