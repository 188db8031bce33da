"""Queries that run each corpus operator with production parameters on a folder of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    md5,
    sha2,
    size,
    struct,
    to_json,
)

from lossbook.llm import (
    decontamination,
    impact_search,
    licenses,
    line_rules,
    mixing,
    pieces,
    quality_classifier,
    simhash,
    token_counts,
    token_files,
    topics,
    toxicity,
)
from lossbook.llm.frames import bind_once, whole_text, with_struct_fields, split_words
from lossbook.storage import ScratchFolder, checkpoint, scratch_space

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Documents have no URL, so use source as the host and language as the path.
SITE_LEVELS = ("source", "lang")

# Sample half of the tokens. Sources are rebalanced the most and topics the least.
MIX_BUDGET_FRACTION = 0.5
MIX_TARGETS = (
    mixing.Marginal("topic", exponent=0.9),
    mixing.Marginal("lang", exponent=0.7),
    mixing.Marginal("source", exponent=0.3),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def mix_to_targets(documents: DataFrame, topic: str | None = None) -> DataFrame:
    """Sample documents to match ``MIX_TARGETS``, as in ``mixing.sample_mixture``.

    Also adds ``topic`` and a word count as ``n_tokens``. The texts are scanned twice and split
    into words once per scan.

    Args:
        topic: Name of the topic column. If None, topics are learned from the texts.
    """
    if topic is not None:
        mix_fields = struct(
            col(topic).alias("topic"), mixing.word_count().alias("n_tokens")
        )
        return mixing.sample_mixture(
            with_struct_fields(documents, mix_fields),
            MIX_TARGETS,
            "n_tokens",
            MIX_BUDGET_FRACTION,
        )

    # Store the sketch temporarily in an output column that the last step overwrites.
    sketch_col = "probability"

    def build_features(words: Column) -> Column:
        n_tokens = size(words) + 1
        return struct(
            n_tokens.alias("n_tokens"),
            topics.build_word_sketch(words).alias(sketch_col),
        )

    features_df = with_struct_fields(
        documents, bind_once(split_words(whole_text()), build_features)
    )
    with scratch_space(documents.sparkSession) as scratch:
        projected_df = scratch.hold(
            features_df.select("source", "lang", "n_tokens", sketch_col)
        )
        centroids = topics.fit_topics(projected_df, sketch_col, "lang")
        topics_df = topics.assign_topics(projected_df, centroids, sketch_col, "lang")
        rates = mixing.rake(topics_df, MIX_TARGETS, "n_tokens", MIX_BUDGET_FRACTION)
    return mixing.sample_at_rates(
        topics.assign_topics(features_df, centroids, sketch_col, "lang"),
        MIX_TARGETS,
        rates,
    )


def token_file_offsets(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    output = output or ScratchFolder(spark).uri
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output, tokenizer_file, END_ID
    )
    tokens_df = token_files.read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_posteriors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality given text, source and language."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    model = quality_classifier.fit_quality(documents, labels)
    evidence_df = quality_classifier.with_evidence(documents, model)
    projected_df = checkpoint(evidence_df.select("doc_id", *SITE_LEVELS, "evidence"))
    return quality_classifier.with_posteriors(
        projected_df, model.base_rate, *SITE_LEVELS
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ``doc_id`` in its component."""
    documents = read_table(spark, folder, "documents")
    components_df = simhash.assign_simhash_components(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability with the terms and examples that explain it."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, labels)
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (~col("kept")).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        to_json("neighbours").alias("neighbours"),
    )


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document metrics, filter results, removed line counts and clean text checksum."""
    return line_rules.clean_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        *line_rules.METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_navigation",
        "n_boilerplate",
        "n_punctuation",
        "lost_share",
        md5("clean_text").alias("clean_text_md5"),
    )


def piece_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = pieces.encode_pieces(
        read_table(spark, folder, "documents"), model_path, verify=True
    )
    return encoded_df.select("doc_id", "n_tokens", "ids", "round_trip")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    documents = read_table(spark, folder, "documents")
    return licenses.scan_licenses(documents, licenses.build_builtin_catalog(spark))


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word count and greedy word-piece token count."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    vocabulary = token_counts.WordPieces.from_sentencepiece(model_path)
    counts_df = token_counts.count_tokens(
        read_table(spark, folder, "documents"), vocabulary
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector, excluding itself."""
    vectors = impact_search.quantise(read_table(spark, folder, "embeddings"), scale=256)
    return impact_search.top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def raked_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target-mix sample with each document's stratum, size and sampling probability."""
    sampled_df = mix_to_targets(read_table(spark, folder, "documents")).filter("kept")
    return sampled_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document's 10-gram benchmark overlap: matched words, items and passages."""
    benchmark = decontamination.index_benchmark(
        read_table(spark, folder, "benchmark"), window=10
    )
    overlaps_df = decontamination.find_contamination(
        read_table(spark, folder, "documents"), benchmark
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("spans").cast("long").alias("n_passages"),
    )
