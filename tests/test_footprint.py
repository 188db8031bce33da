"""Tests for the disk usage, shuffle volume and per-task memory of jobs."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from lossbook import Book
from lossbook.analytics.queries import approx_insured_customers, loss_ratio_restatement
from lossbook.models import queries as models
from lossbook.operators.joins import TASK_BYTES_CONF, skew_split_join
from lossbook.operators.merge import prune_by_key_ranges
from lossbook.quality import queries as quality
from lossbook.quality.checks import count_violations
from lossbook.quality.suites import FACT_CHECKS, persist_and_check
from lossbook.session import INITIAL_PARTITIONS_CONF, session_defaults
from lossbook.storage import checkpoint, estimated_bytes
from tests.support import assert_matches_spec, session_conf, make_valid_book


def list_shuffle_files(spark) -> set[Path]:
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for root in block_manager.localDirsString()
        for file in Path(root).rglob("shuffle_*.data")
    }


def test_session_defaults_survive_overlapping_contexts_and_respect_explicit_conf(spark):
    key = "spark.lossbook.example"
    first_context = session_defaults(spark, {key: "default"})
    first_context.__enter__()
    with session_defaults(spark, {key: "default"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "default"
    assert spark.conf.get(key, None) is None
    with session_conf(spark, {key: "own"}), session_defaults(spark, {key: "default"}):
        assert spark.conf.get(key) == "own"


def parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def make_surrogate_keys(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=1).selectExpr("md5(string(id)) key")


def test_surrogate_keys_compress_to_near_sixteen_bytes(spark, warehouse, tmp_path):
    warehouse["keys"].replace(make_surrogate_keys(spark, 20_000))
    assert 0 < parquet_size_bytes(tmp_path) < 20_000 * 22


@pytest.fixture
def explained_writes(monkeypatch):
    def explain_and_write(writer, *args, original=DataFrameWriter.parquet, **kwargs):
        writer._df.explain()
        original(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


def test_build_steps_read_large_file_in_small_splits(spark, tiny_dir, warehouse):
    keys_df = warehouse["keys"].replace(make_surrogate_keys(spark, 1_200_000))
    partition_counts = []
    with session_conf(spark, {"spark.sql.files.minPartitionNum": 1}):
        book = Book.open(spark, tiny_dir)
        persist_and_check(
            book,
            ["dim_date"],
            lambda _: partition_counts.append(keys_df.rdd.getNumPartitions()),
            [],
        )
    assert partition_counts == [2]


def test_join_partition_size_stays_bounded_as_facts_grow(spark):
    def max_partition_size(num_rows):
        facts = checkpoint(
            spark.range(num_rows).selectExpr("id", "xxhash64(id) amount")
        )
        (joined,) = skew_split_join(facts, spark.range(num_rows), ["id"])
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == num_rows
        return max(sizes)

    base_rows = 2000 * spark.sparkContext.defaultParallelism
    with session_conf(spark, {TASK_BYTES_CONF: 10_000}):
        assert (
            max_partition_size(5 * base_rows)
            < 1.5 * max_partition_size(base_rows)
            < 3000
        )


def test_premium_fact_query_does_not_shuffle_surrogate_keys(
    spark, tiny_dir, explained_writes, capsys
):
    models.fct_premium_earned(spark, tiny_dir)
    post_shuffle, rebalance, pre_shuffle = capsys.readouterr().out.partition(
        "REBALANCE"
    )
    assert rebalance and "md5" in post_shuffle and "md5" not in pre_shuffle


def test_key_range_pruning_samples_large_batch_without_dropping_keys(
    spark, monkeypatch
):
    id_expr = "format_string('T%08d', id) id"
    sample_sizes = []
    corrections = spark.range(0, 3_000_000, 10_000)
    keys_df = corrections.union(spark.range(9_000_000, 9_100_000))
    batch = checkpoint(keys_df.selectExpr(id_expr, "md5(string(id)) payload"))

    def spy_select_expr(df, *columns, original=type(batch).selectExpr):
        if "approx_count_distinct" in columns[0]:
            sample_sizes.append(df.count())
        return original(df, *columns)

    monkeypatch.setattr(type(batch), "selectExpr", spy_select_expr)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert prune_by_key_ranges(batch, batch, "id").count() == 100_300
    assert 0 < sum(sample_sizes) < 10_000


def test_data_tests_materialize_only_required_earned_premium_columns(
    spark, monkeypatch
):
    book, stored_columns = make_valid_book(spark), {}

    def spy_use_stored(book, relation, df, original=Book.use_stored):
        stored_columns[relation] = df.columns
        original(book, relation, df)

    monkeypatch.setattr(Book, "use_stored", spy_use_stored)
    assert (
        quality.tests_intermediate(spark, book).filter("status = 'PASS'").count() == 21
    )
    assert stored_columns["premium_earned_monthly"] == [
        "premium_id",
        "calendar_month",
        "earned_premium",
    ]
    assert "written_premium" in book.premium_earned_monthly.columns


def test_restatement_scans_installments_once(spark, tiny_dir, capsys):
    with session_conf(spark, {"spark.sql.adaptive.enabled": False}):
        loss_ratio_restatement(spark, tiny_dir).explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema: struct<premium_id") == 1


def test_unique_check_shuffles_surrogate_keys_only_on_duplicate_hashes(
    spark, monkeypatch
):
    (check,) = (
        check for check in FACT_CHECKS if check.name.endswith("premium_month_sk.unique")
    )
    keys_df = make_surrogate_keys(spark, 100).toDF(check.subject)
    grouping_columns = []

    def spy_group_by(df, *columns, original=type(keys_df).groupBy):
        grouping_columns.extend(map(str, columns))
        return original(df, *columns)

    def count_duplicate_keys(df):
        return count_violations([check], {check.relation: df})[check]

    monkeypatch.setattr(type(keys_df), "groupBy", spy_group_by)
    assert count_duplicate_keys(keys_df.union(spark.range(2).selectExpr("null"))) == 0
    assert len(grouping_columns) == 1 and "xxhash64" in grouping_columns[0]
    assert count_duplicate_keys(keys_df.union(make_surrogate_keys(spark, 3))) == 3
    monkeypatch.setattr(F, "xxhash64", length)
    assert count_duplicate_keys(keys_df) == 0


def test_build_scales_shuffle_partitions_with_feed_size(spark, tiny_dir):
    book = Book.open(spark, tiny_dir)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    partition_counts = []

    def record_partition_count(_table):
        with book.in_small_tasks("stg_policies"):
            partition_counts.append(int(spark.conf.get(INITIAL_PARTITIONS_CONF)))

    with session_conf(
        spark, {TASK_BYTES_CONF: estimated_bytes(book["premiums"]) // num_tasks}
    ):
        persist_and_check(book, ["fct_premium_earned"], record_partition_count, [])
    assert (
        partition_counts[0] >= num_tasks
        and spark.conf.get(INITIAL_PARTITIONS_CONF, None) is None
    )


@pytest.fixture
def written_columns(monkeypatch) -> set[str]:
    columns = set()

    def spy_parquet(writer, *args, original=DataFrameWriter.parquet, **kwargs):
        columns.update(writer._df.columns)
        original(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return columns


def test_premium_fact_checkpoint_omits_surrogate_keys(spark, tiny_dir, written_columns):
    book = Book.open(spark, tiny_dir).checkpoint("fct_premium_earned")
    assert (
        "earned_premium" in written_columns
        and "premium_month_sk" not in written_columns
    )
    assert_matches_spec(book.fct_premium_earned, "fct_premium_earned", tiny_dir)


@pytest.fixture
def staging_splits(spark, monkeypatch) -> list[str]:
    """Record ``maxPartitionBytes`` for each write whose plan reads the premium feed."""
    split_sizes = []

    def spy_parquet(writer, *args, original=DataFrameWriter.parquet, **kwargs):
        if any("/premiums.parquet" in file for file in writer._df.inputFiles()):
            split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return split_sizes


def test_tie_out_stages_installments_in_small_splits(spark, tiny_dir, staging_splits):
    quality.marts_tie_out(spark, tiny_dir)
    assert staging_splits == ["16m"]


def test_fact_checks_do_not_write_premium_surrogate_keys(spark, written_columns):
    assert (
        quality.tests_facts(spark, make_valid_book(spark))
        .filter("status = 'PASS'")
        .count()
        == 29
    )
    assert (
        "earned_premium" in written_columns
        and "premium_month_sk" not in written_columns
    )


def test_earned_check_stages_installments_in_small_splits(
    spark, tiny_dir, staging_splits
):
    quality.check_earned_within_written(spark, tiny_dir)
    assert staging_splits == ["16m"]


def test_dimension_grouped_by_join_key_does_not_determine_partition_count(spark):
    num_rows = 10_000 * spark.sparkContext.defaultParallelism
    facts = checkpoint(
        spark.range(num_rows).selectExpr("string(id) id", "xxhash64(id) amount")
    )
    with session_conf(
        spark, {TASK_BYTES_CONF: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        (joined,) = skew_split_join(facts, facts.select("id").distinct(), ["id"])
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == num_rows and max(sizes) < 3000


def test_insured_customers_stages_installments_in_small_splits(
    spark, tiny_dir, staging_splits
):
    approx_insured_customers(spark, tiny_dir)
    assert staging_splits == ["16m"]


def test_reconciliation_stages_installments_in_small_splits(
    spark, tiny_dir, staging_splits
):
    quality.check_written_reconciles(spark, tiny_dir)
    assert staging_splits == ["16m"]
