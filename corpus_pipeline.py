"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes the Spark session, the previous stage's output, and the directory of Parquet
tables from which the two classifiers read ``labels``. All stages but the last return a subset
of their input rows unchanged, preserving every column regardless of its name. Null texts are
treated as empty, texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossbook.llm import queries
from lossbook.llm.frames import ORIGINAL_ROW_COLUMN, filter_kept_rows
from lossbook.llm.pieces import encode_pieces
from lossbook.llm.quality_classifier import fit_quality, score_quality
from lossbook.llm.simhash import drop_near_duplicates
from lossbook.llm.stages import resume_stages, run_stages, get_stage_row_counts
from lossbook.llm.toxicity import fit_toxicity, score_toxicity
from lossbook.session import create_session
from lossbook.sources.tables import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a nearest-neighbor vote over the labelled examples.

    A score of exactly 0.5 drops the row. Duplicate rows get the same result. If the documents
    contain no toxic examples, all rows are kept.
    """
    model = fit_toxicity(docs, queries.read_table(spark, sf_dir, "labels"))
    return filter_kept_rows(docs, lambda df: score_toxicity(df, model))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as low quality based on their text, source and language.

    A null source or language forms its own group. A probability of exactly 0.5 keeps the row.
    """
    model = fit_quality(docs, queries.read_table(spark, sf_dir, "labels"))
    site_cols = queries.SITE_LEVELS
    required_cols = [ORIGINAL_ROW_COLUMN, *queries.SITE_LEVELS]
    return filter_kept_rows(
        docs, lambda df: score_quality(df, model, *site_cols, columns=required_cols)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to match the target proportions of sources, languages and learned topics.

    A null source or language is its own category, as is the null topic assigned to texts with
    only short words. Duplicate rows each count towards the proportions, and are kept or dropped
    together.
    """
    return filter_kept_rows(docs, queries.mix_to_targets)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids``, ``n_tokens`` and a ``round_trip`` check.

    Existing columns with those names are overwritten. Every row is encoded, including duplicates.
    """
    model_path = queries.tokenizer_path(queries.PIECE_MODEL)
    return encode_pieces(docs, model_path, verify=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by
    the next stage, after which the previous checkpoint is released.
    """
    return run_stages(spark, STAGES, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write each stage's output to a warehouse. A rerun resumes after the last completed stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of documents and labels as Parquet"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(arguments)
    warehouse = Warehouse(create_session(), args.warehouse)
    resume_stages(warehouse, STAGES, args.tables)
    get_stage_row_counts(warehouse, STAGES, args.tables).orderBy("step").show(
        truncate=False
    )
    print(f"piece ids: {warehouse[STAGES[-1][0]].folder()}")


if __name__ == "__main__":
    main()
