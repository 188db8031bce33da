"""Scalability regression tests for physical plans, data skew handling and file pruning."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lossbook import Book, Warehouse
from lossbook.analytics import customers, outliers
from lossbook.analytics import queries as analytics
from lossbook.models import premiums
from lossbook.models import queries as models
from lossbook.models.lineage import TABLE_INPUTS
from lossbook.operators import graphs
from lossbook.operators.joins import lookup
from lossbook.operators.merge import get_lookback_batch
from lossbook.operators.skew import HOT_KEY_ROWS_CONF
from lossbook.plans import queries as plans
from lossbook.quality import checks
from lossbook.quality import queries as quality
from lossbook.storage import checkpoint
from tests.records import make_endorsement, policy
from tests.support import (
    assert_matches_spec,
    make_feeds,
    make_df,
    rows_read,
    session_conf,
    texts,
)

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df) -> float:
    """Return the largest fraction of the most frequent policy's rows held by one partition."""
    partitions_pdf = df.select(
        "policy_id", spark_partition_id().alias("task")
    ).toPandas()
    hot_policy_pdf = partitions_pdf[
        partitions_pdf.policy_id == partitions_pdf.policy_id.mode()[0]
    ]
    return hot_policy_pdf.task.value_counts(normalize=True).max()


@pytest.mark.parametrize("model", TABLE_INPUTS)
def test_model_is_fully_distributed(spark, tiny_dir, plan_of, model):
    with session_conf(spark, NO_BROADCAST_CONF):
        plan = plan_of(Book.open(spark, tiny_dir)[model])
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_dim_policy_reuses_timeline_shuffle(spark, tiny_dir, plan_of):
    book = Book.open(spark, tiny_dir)
    timeline_plan = plan_of(book.policy_timeline)
    dim_plan = plan_of(book.dim_policy)
    assert dim_plan.count("hashpartitioning") == timeline_plan.count("hashpartitioning")


def test_lookback_filter_is_pushed_down(spark, large_dir, plan_of):
    premiums_df = Book.open(spark, large_dir).feeds["premiums"]
    plan = plan_of(
        get_lookback_batch(premiums_df, datetime(2026, 1, 1), "_loaded_at", 3)
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(_loaded_at", plan)


def test_lookup_broadcasts_dimension_even_if_fact_size_estimate_is_smaller(
    spark, plan_of
):
    joined_df = lookup(spark.range(10), spark.range(1000), ["id"], "inner")
    assert "BroadcastHashJoin Inner BuildRight" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("rows_of", "limit"),
    [
        (lambda book: book.billed_installments, 1000),
        (lambda book: book.valid_claims, 100),
        (outliers.signals_of_book, 100),
    ],
    ids=["installments", "claims", "claims by customer"],
)
def test_master_policy_skew_is_mitigated_without_aqe(spark, small_dir, rows_of, limit):
    with session_conf(
        spark, NO_BROADCAST_CONF | {HOT_KEY_ROWS_CONF: limit, AQE_ENABLED_KEY: False}
    ):
        assert largest_task_share(rows_of(Book.open(spark, small_dir))) < 0.2


def test_policy_versions_join_mitigates_hot_policy_skew(spark):
    changes = [make_endorsement(f"E{i}", "2025-02-01") for i in range(800)]
    with session_conf(
        spark, NO_BROADCAST_CONF | {HOT_KEY_ROWS_CONF: 100, AQE_ENABLED_KEY: False}
    ):
        book = Book(make_feeds(spark, policies=[policy()], policy_changes=changes))
        assert largest_task_share(book.policy_versions) < 0.2


def test_lookup_detects_hot_keys_by_sampling(spark):
    fact_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) policy_id")
    with session_conf(
        spark, NO_BROADCAST_CONF | {HOT_KEY_ROWS_CONF: 100, AQE_ENABLED_KEY: False}
    ):
        joined_df = lookup(
            fact_df, spark.range(3000).toDF("policy_id"), ["policy_id"], hot="sample"
        )
        assert largest_task_share(joined_df) < 0.2


def test_staged_id_query_scans_only_id_column(spark, tiny_dir, plan_of):
    plan = plan_of(Book.open(spark, tiny_dir).staged("policies"))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<policy_id:string>"]


def test_payment_fact_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(Book.open(spark, tiny_dir).fct_claim_payments)
    assert not re.search("cause_of_loss|case_reserve|annual_premium", plan)


@pytest.mark.parametrize("model", ["fct_premium_earned", "loss_ratio_monthly"])
def test_model_scans_each_feed_once(spark, tiny_dir, plan_of, model):
    with session_conf(spark, {AQE_ENABLED_KEY: False}):
        scans = re.findall(
            r"ReadSchema: struct<(\w+)", plan_of(Book.open(spark, tiny_dir)[model])
        )
    assert "policy_id" in scans
    assert len(scans) == len(set(scans))


def test_quality_checks_avoid_explode_and_shuffle_parent_key_once(
    spark, plan_of, monkeypatch
):
    tables = {
        name: checkpoint(spark.range(9).toDF(name))
        for name in ("parent", "son", "daughter")
    }
    suite = [checks.Unique("parent", "parent")]
    suite += [
        checks.Relationship(name, name, "parent", "parent")
        for name in ("son", "daughter")
    ]
    suite += [checks.NotNull("son", "son"), checks.NonNegative("son", "son")]
    collected_dfs = []
    original_collect = type(tables["son"]).collect
    monkeypatch.setattr(
        type(tables["son"]),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    with session_conf(spark, {AQE_ENABLED_KEY: False}):
        assert not any(checks.count_violations(suite, tables).values())
    plan = "".join(map(plan_of, collected_dfs))
    assert "Generate" not in plan
    assert (
        plan.count("hashpartitioning") == plan.count("ReadSchema: struct<parent") == 1
    )


def test_merge_touches_only_affected_partitions_and_result_is_plain_scan(
    spark, plan_of
):
    table = Warehouse(spark, partition_by={"fact": "month"})["fact"]
    df = spark.range(24_000).selectExpr("id", "int(id / 1000) month", "0 amount")
    base_df = table.replace(df, ["id"])
    updates_df = make_df(
        spark, "id long, month int, amount int", [(5005, 6, 7), (23_999, 23, 8)]
    )
    with session_conf(spark, NO_BROADCAST_CONF), rows_read(spark) as read_counts:
        merged_df = table.merge(updates_df, ["id"])
    assert sum(read_counts) < 24_000 / 2
    rewritten_partitions = {
        file.split("/")[-2]
        for file in {*base_df.inputFiles()} - {*merged_df.inputFiles()}
    }
    assert rewritten_partitions == {"month=5", "month=23"}
    assert texts(merged_df.where("id = 5005 or amount > 0")) == texts(updates_df)
    assert merged_df.count() == 24_000

    plan = plan_of(table.read().where("month = 6"))
    assert not re.search("Join|Union|Exchange", plan)
    assert re.search(r"PartitionFilters: .*month.* = 6", plan)


def test_merge_rewrites_only_affected_files_within_partition(spark):
    table = Warehouse(spark, partition_by={"fact": "_month"})["fact"]
    with session_conf(spark, {"spark.sql.files.maxRecordsPerFile": 100}):
        base_df = table.replace(
            spark.range(1000).selectExpr("id", "int(id / 500) _month"), ["id"]
        )
    for batch in ([(250, 0), (1000, 1)], [(350, 1)]):
        merged_df = table.merge(make_df(spark, "id long, _month int", batch), ["id"])
    rewritten_files = {*base_df.inputFiles()} - {*merged_df.inputFiles()}
    assert len(base_df.inputFiles()) == 10 and len(rewritten_files) == 2
    unused_files = {tuple(path.split("/")[-3:]) for path in table.unused_paths()}
    assert unused_files == {tuple(file.split("/")[-3:]) for file in rewritten_files}
    assert texts(merged_df.groupBy("_month").count()) == [("0", "499"), ("1", "502")]


def test_files_are_clustered_by_key_regardless_of_input_order(spark, warehouse):
    table = warehouse["records"]
    with session_conf(spark, NO_BROADCAST_CONF | {AQE_ENABLED_KEY: False}):
        base_df = table.merge(spark.range(8000).repartition(8, "id"), ["id"])
        merged_df = table.merge(spark.range(7900, 8100), ["id"])
    assert len(base_df.inputFiles()) == 8
    assert len({*base_df.inputFiles()} - {*merged_df.inputFiles()}) == 1
    assert merged_df.count() == 8100


def test_key_lookup_skips_unrelated_files_when_batch_mixes_old_and_new_keys(
    spark, warehouse
):
    table = warehouse["records"]
    id_expr = "format_string('T%07d', id) id"
    table.replace(spark.range(0, 200_000, 1, 20).selectExpr(id_expr))
    batch_df = checkpoint(
        spark.range(200_000, 200_500).union(spark.range(7, 8)).selectExpr(id_expr)
    )
    with session_conf(spark, NO_BROADCAST_CONF), rows_read(spark) as read_counts:
        assert texts(table.rows_of(batch_df)) == [("T0000007",)]
    assert sum(read_counts) < 200_000 / 10


@pytest.mark.parametrize(
    "staged", [(), ("stg_premiums", "stg_policies", "premium_earned_monthly")]
)
def test_premium_fact_shares_one_shuffle_for_join_aggregate_and_window(
    spark, tiny_dir, capsys, staged
):
    with session_conf(spark, NO_BROADCAST_CONF | {AQE_ENABLED_KEY: False}):
        Book.open(spark, tiny_dir).checkpoint(*staged).fct_premium_earned.explain()
    premiums_plan = capsys.readouterr().out.partition("FileScan")[0]
    plan_nodes = re.findall(
        r"Window|SortMergeJoin|hashpartitioning\(\w+?_", premiums_plan
    )
    assert plan_nodes[:3] == ["Window", "SortMergeJoin", "hashpartitioning(policy_"]
    assert premiums_plan.count("Exchange") == (1 if staged else 2)


def test_premium_fact_mitigates_master_policy_skew(
    spark, small_dir, plan_of, monkeypatch
):
    captured_dfs = []
    original_prorate = premiums.premium_pieces

    def spy_prorate(installments, as_of):
        captured_dfs.append(installments)
        return original_prorate(installments, as_of)

    monkeypatch.setattr(premiums, "premium_pieces", spy_prorate)
    with session_conf(
        spark, NO_BROADCAST_CONF | {HOT_KEY_ROWS_CONF: 1000, AQE_ENABLED_KEY: False}
    ):
        fact_df = Book.open(spark, small_dir).fct_premium_earned
        regular_df, hot_df = captured_dfs
        assert regular_df.groupBy("policy_id").count().where("count > 1000").isEmpty()
        assert largest_task_share(hot_df) < 0.2
        assert plan_of(fact_df).count("ReadSchema: struct<premium_id") == 1
        assert_matches_spec(fact_df, "fct_premium_earned", small_dir)


def test_customer_analytics_mitigate_email_cluster_and_margin_skew(spark, monkeypatch):
    max_partition_shares = []

    def spy_lookup(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id()).toPandas().task
        )
        max_partition_shares.append(partition_ids.value_counts(normalize=True).max())
        return joined_df

    monkeypatch.setattr(customers, "lookup", spy_lookup)
    # Synthetic customers and emails. Two thirds share one address and have no earned premium.
    customers_df = spark.range(3000).selectExpr(
        "format_string('C%04d', id) customer_id",
        "concat(if(id % 3 > 0, 'office', string(id)), '@example.com') email",
        "'A' first_name",
        "string(id) last_name",
        "date '1990-01-01' date_of_birth",
        "'INDIVIDUAL' customer_type",
        "if(id % 3 > 0, 0, id + 1) earned_premium",
        *(f"0 {name}" for name in ("policy_count", "claim_count", "incurred_loss")),
    )
    with session_conf(
        spark, NO_BROADCAST_CONF | {AQE_ENABLED_KEY: False, HOT_KEY_ROWS_CONF: 100}
    ):
        clusters_df = customers.customer_identity_clusters(customers_df).where(
            "cluster_size > 1"
        )
        assert texts(clusters_df.groupBy("cluster_id", "cluster_size").count()) == [
            ("C0001", "2000", "2000")
        ]
        zero_margin_df = customers.customer_profitability(customers_df).where(
            "margin = 0"
        )
        assert texts(zero_margin_df.groupBy("margin_rank").count()) == [
            ("1001", "2000")
        ]
    assert len(max_partition_shares) == 3 and max(max_partition_shares) < 0.2


def test_lookup_allows_aqe_skew_join_where_plain_join_does_not(spark, plan_of):
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) k", "id x"
    )
    dim_df = (
        spark.range(90_000).groupBy(col("id").alias("k")).agg(F.max("id").alias("y"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    def uses_skew_join(joined_df):
        aggregated_df = (
            joined_df.groupBy("k")
            .agg((F.sum("x") < F.max("y")).alias("odd"))
            .where("odd")
        )
        aggregated_df.collect()
        return "skew=true" in plan_of(aggregated_df)

    with session_conf(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert uses_skew_join(lookup(fact_df, dim_df, ["k"]))
        assert not uses_skew_join(fact_df.join(dim_df, "k", "left"))


@pytest.mark.parametrize(
    "query",
    [
        models.policy_versions,
        models.fct_claims,
        models.fct_premium_earned,
        models.loss_ratio_monthly,
        analytics.renewal_chains,
        analytics.customer_profitability,
        analytics.catastrophe_events,
        quality.coverage_verification,
        quality.excluded_records,
        quality.duplicate_payments,
        quality.staging_test_failures,
    ],
)
def test_query_matches_spec_on_large_data_code_paths(spark, awkward_dir, query):
    skew_conf = {
        HOT_KEY_ROWS_CONF: 1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_conf(spark, NO_BROADCAST_CONF | skew_conf):
        assert_matches_spec(query(spark, awkward_dir), query.__name__, awkward_dir)


def test_connected_components_mitigates_high_degree_node_skew(spark, monkeypatch):
    max_partition_shares = []

    def spy_lookup(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        partition_ids = (
            joined_df.select("smallest", spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
        max_partition_shares.append(partition_ids.value_counts(normalize=True).max())
        return joined_df

    monkeypatch.setattr(graphs, "lookup", spy_lookup)
    edges_df = spark.range(2000).select("id", lit(1000).cast("long").alias("hub"))
    with session_conf(
        spark, {**NO_BROADCAST_CONF, AQE_ENABLED_KEY: False, HOT_KEY_ROWS_CONF: 100}
    ):
        components = graphs.connected_components(edges_df).collect()
    assert sorted(components) == [(node, 0) for node in range(1, 2000)]
    assert max(max_partition_shares) < 0.25
