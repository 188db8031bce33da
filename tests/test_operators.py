import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from lossbook.operators import sequences
from lossbook.operators.dedupe import latest_per_key
from lossbook.operators.graphs import compute_chain_positions, connected_components
from lossbook.operators.joins import as_of_join, lookup, point_in_time_join
from lossbook.operators.merge import get_lookback_batch, merge_upsert, with_tombstones
from lossbook.operators.proration import prorate_by_month
from lossbook.operators.scd2 import Scd2
from lossbook.operators.skew import HOT_KEY_ROWS_CONF, IS_HOT, find_hot_keys
from lossbook.storage import checkpoint
from tests.support import assert_same_rows, make_df, session_conf, texts


class TestLatestPerKey:
    @pytest.mark.parametrize("wanted", [[], ["t"], ["x"], ["y"], ["z", "x"]])
    def test_column_subset_selects_same_row(self, spark, wanted):
        rows = [
            ("a", 2, 1, 9, 9),
            ("a", 2, 2, 1, 9),
            ("a", 2, 2, 2, 1),
            ("a", 1, 9, 9, 9),
        ]
        versions_df = make_df(spark, "k string, t int, x int, y int, z int", rows)
        latest_df = latest_per_key(versions_df, ["k"], ["t"])
        assert texts(latest_per_key(versions_df, ["k"], ["t"], wanted)) == texts(
            latest_df, "k", *wanted
        )

    @pytest.mark.parametrize("partitions", [1, 5])
    def test_keeps_entire_latest_row_and_breaks_ties_by_greatest_value(
        self, spark, partitions
    ):
        rows = [
            ("a", 1, "z", 9),
            ("a", 2, None, 9),
            ("a", 2, "b", None),
            ("a", 2, "B", 5),
        ]
        rows += [(None, 1, "x", 1), (None, 1, "x", 1)]
        versions_df = make_df(
            spark, "k string, t int, x string, y int", rows
        ).repartition(partitions)
        assert texts(latest_per_key(versions_df, ["k"], ["t"])) == [
            (None, "1", "x", "1"),
            ("a", "2", "b", None),
        ]


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_lookup_matches_plain_join(self, spark, how):
        fact_df = make_df(spark, "k int, x int", [(1, 1), (1, 2), (2, 3), (None, 4)])
        dim_df = make_df(spark, "k bigint, y int", [(1, 10), (3, 30), (None, 40)])
        assert texts(lookup(fact_df, dim_df, ["k"], how)) == texts(
            fact_df.join(dim_df, "k", how)
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_lookup_matches_plain_join(self, spark, how):
        rows = [(n, ["known", "unknown", None][n % 3]) for n in range(90)] + [
            (90, "rare")
        ]
        fact_df = make_df(spark, "id int, k string", rows)
        dim_df = make_df(
            spark, "k string, y int", [("known", 1), ("rare", 2), (None, 3)]
        )
        with session_conf(
            spark, {HOT_KEY_ROWS_CONF: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            salted_df = lookup(
                fact_df, dim_df, ["k"], how, find_hot_keys(fact_df, ["k"])
            )
            assert texts(salted_df) == texts(fact_df.join(dim_df, "k", how))

    @pytest.fixture
    def facts(self, spark):
        days = [
            "2024-12-31",
            "2025-01-01",
            "2025-02-28",
            "2025-03-01",
            "2025-06-01",
            None,
        ]
        return make_df(
            spark,
            "n int, k string, day date",
            [(n, "a", d) for n, d in enumerate(days)],
        )

    @pytest.mark.parametrize(
        "first_end", ["2025-03-01", "2025-05-01"], ids=["abutting", "overlap"]
    )
    def test_point_in_time_join_matches_at_most_one_version_per_fact(
        self, spark, facts, first_end
    ):
        versions_df = make_df(
            spark,
            "k string, since date, until date, v string",
            [
                ("a", "2025-01-01", first_end, "old"),
                ("a", "2025-03-01", "2025-06-01", "new"),
                ("a", "2025-02-01", "2025-01-01", "reversed"),
                ("b", "2020-01-01", "2030-01-01", "other"),
            ],
        )
        joined_df = point_in_time_join(
            facts, versions_df, ["k"], "day", "since", "until"
        )
        assert [v for _, v in texts(joined_df, "n", "v")] == [
            None,
            "old",
            "old",
            "new",
            None,
            None,
        ]

    def test_as_of_join_uses_latest_version_even_if_value_is_null(self, spark, facts):
        rows = [
            ("a", "2025-01-01", "old"),
            ("a", "2025-03-01", "new"),
            ("a", "2025-04-01", None),
        ]
        versions_df = make_df(
            spark, "k string, since date, v string", [*rows, ("a", None, "undated")]
        )
        joined_df = as_of_join(facts, versions_df, ["k"], "day", "since")
        assert [v for _, v in texts(joined_df, "n", "v")] == [
            None,
            "old",
            "old",
            "new",
            None,
            None,
        ]


class TestScan:
    @pytest.fixture
    def rows(self):
        rng = random.Random(3)
        keys = ["hot"] * 5 + [None] * 3 + list("abcdefg")
        values = [None] * 30 + [0, 5, -3]
        return [
            (rng.choice(keys), position, rng.choice(values)) for position in range(600)
        ]

    @staticmethod
    def one_by_one(rows):
        results = []
        for i, (_, position, _) in enumerate(rows):
            seen = [value for _, _, value in rows[: i + 1] if value is not None]
            prev_position = rows[i - 1][1] if i else None
            next_position = rows[i + 1][1] if i + 1 < len(rows) else None
            sum_and_last = (sum(seen), seen[-1]) if seen else (None, None)
            results.append(
                (
                    position,
                    i + 1,
                    *sum_and_last,
                    -3 in seen,
                    prev_position,
                    next_position,
                )
            )
        return results

    @pytest.mark.parametrize(
        ("keys", "hot_key_rows"),
        [(["k"], 10_000), (["k"], 80), (["k"], 1), ([], 10_000)],
    )
    def test_matches_sequential_reference_implementation(
        self, spark, rows, keys, hot_key_rows
    ):
        window_ops = {
            "number": sequences.row_number(),
            "sum": sequences.running_total("x"),
            "x": sequences.forward_fill("x"),
            "flag": sequences.cumulative_any(col("x") < 0),
            "before": sequences.previous_row("t"),
            "after": sequences.next_row("t"),
        }
        conf = {
            HOT_KEY_ROWS_CONF: hot_key_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        df = make_df(spark, "k string, t int, x int", rows)
        output_cols = ("t", "number", "sum", "x", "flag", "before.t", "after.t")
        with session_conf(spark, conf):
            actual = (
                sequences.scan(df, keys, ["t"], window_ops)
                .select(*output_cols)
                .collect()
            )
        groups = [
            [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
        ]
        expected = [
            row
            for group in (groups if keys else [rows])
            for row in self.one_by_one(group)
        ]
        assert Counter(map(tuple, actual)) == Counter(expected)

    def test_only_keys_above_threshold_are_hot(self, spark, rows):
        with session_conf(spark, {HOT_KEY_ROWS_CONF: 80}):
            assert (
                find_hot_keys(
                    make_df(spark, "k string, t int, x int", rows), ["k"]
                ).hashes.count()
                == 2
            )

    def test_detects_and_scans_thousands_of_hot_keys(self, spark):
        df = spark.range(7503).selectExpr("if(id < 7500, id % 2500, id) k", "id t")
        with session_conf(spark, {HOT_KEY_ROWS_CONF: 2}):
            hot_keys = find_hot_keys(df, ["k"])
        assert hot_keys.flag(df).filter(IS_HOT).count() == 7500
        numbered_df = sequences.scan(
            df, ["k"], ["t"], {"n": sequences.row_number()}, hot_keys
        )
        assert numbered_df.filter("n = if(t < 7500, t div 2500 + 1, 1)").count() == 7503


class TestProration:
    @pytest.mark.parametrize(
        ("row", "pieces"),
        [
            (("310.00", "2025-01-15", "2025-02-15", None), ["170.00", "140.00"]),
            (("310.00", "2025-03-01", "2025-04-01", "2025-03-10"), ["90.00"]),
            (("2.01", "2025-04-16", "2025-05-16", None), ["1.01", "1.00"]),
            (("-2.01", "2025-04-16", "2025-05-16", None), ["-1.01", "-1.00"]),
            (
                ("90.00", "2025-01-15", "2025-04-15", None),
                ["17.00", "28.00", "31.00", "14.00"],
            ),
            (("310.00", "2025-12-15", "2026-01-15", "2026-01-01"), ["170.00", "0.00"]),
            (("310.00", "2025-03-01", "2025-04-01", "2024-01-01"), ["0.00"]),
            ((None, "2025-01-15", "2025-02-15", None), [None, None]),
            (("5.00", "2025-03-01", "2025-01-01", None), [None]),
            (("5.00", "2025-03-01", "2025-03-01", None), [None]),
            (("5.00", None, "2025-03-01", None), [None]),
        ],
    )
    def test_prorates_amount_by_month(self, spark, row, pieces):
        df = make_df(
            spark, "amount decimal(18,2), start date, end date, stop date", [row]
        )
        prorated_df = prorate_by_month(df, "amount", "start", "end", col("stop"))
        assert [
            amount for _, amount in texts(prorated_df, "calendar_month", "prorated")
        ] == pieces


class TestMerge:
    def test_applies_upserts_and_deletes_in_order_with_schema_evolution(self, spark):
        target_df = make_df(
            spark, "x int, k string", [(1, "kept"), (1, "twice"), (1, "gone")]
        )
        first_batch = make_df(spark, "x int, k string", [(2, "twice"), (2, "new")])
        second_batch = with_tombstones(
            make_df(spark, "y int, x int, k string", [(9, 3, "twice")]),
            make_df(spark, "k string", [("gone",), ("twice",)]),
        )
        merged_df = merge_upsert(
            target_df, [first_batch, second_batch, second_batch], ["k"]
        )
        assert merged_df.columns == ["x", "k", "y"]
        assert texts(merged_df) == [
            ("1", "kept", None),
            ("2", "new", None),
            ("3", "twice", "9"),
        ]

    def test_lookback_is_exclusive_and_loads_all_rows_without_watermark(self, spark):
        timestamps = [("2025-03-07 12:00:00",), ("2025-03-07 12:00:00.000001",)]
        source_df = make_df(spark, "t timestamp_ntz", timestamps)
        assert (
            texts(get_lookback_batch(source_df, datetime(2025, 3, 10, 12), "t", 3))
            == timestamps[1:]
        )
        assert texts(get_lookback_batch(source_df, None, "t", 3)) == timestamps


class TestScd2:
    RULES = Scd2(("k",), ("x",), "changed", "seen")
    SCHEMA = "k string, x int, note string, changed timestamp_ntz, seen date"

    def state(self, spark, month, **values):
        rows = [
            (
                key,
                x,
                f"note {month}",
                f"2025-{month:02}-10 00:00:00",
                date(2025, month, 28),
            )
            for key, x in values.items()
        ]
        return make_df(spark, self.SCHEMA, rows)

    def test_replay_matches_incremental_apply(self, spark):
        rng = random.Random(5)
        snapshots = []
        for month in range(1, 7):
            values = {key: rng.choice([None, 1, 2]) for key in rng.sample("abcdef", 4)}
            snapshots.append(self.state(spark, month, **values))
        history_df = self.RULES.start(snapshots[0])
        all_snapshots_df = snapshots[0]
        for snapshot_df in snapshots[1:]:
            history_df = checkpoint(self.RULES.apply(history_df, snapshot_df))
            all_snapshots_df = all_snapshots_df.union(snapshot_df)
        assert_same_rows(self.RULES.replay(all_snapshots_df), history_df)

    def test_ignores_untracked_columns_missing_keys_and_duplicate_or_stale_snapshots(
        self, spark
    ):
        history_df = self.RULES.start(self.state(spark, 2, a=None, b=1))
        for month, values in ((3, {"a": None}), (2, {"b": 1}), (1, {"b": 7})):
            assert self.RULES.changes(
                history_df, self.state(spark, month, **values)
            ).isEmpty()

    def test_same_day_changes_get_distinct_version_ids(self, spark):
        history_df = self.RULES.start(self.state(spark, 2, a=1))
        for x in (2, 1):
            history_df = checkpoint(
                self.RULES.apply(history_df, self.state(spark, 2, a=x))
            )
        assert history_df.select("version_id").distinct().count() == 3
        current_df = self.RULES.ranges(history_df, "seen").filter("is_current")
        assert texts(current_df, "version_number", "x") == [("3", "1")]


class TestGraphs:
    def test_connected_components_on_path_star_and_random_graphs(self, spark):
        rng = random.Random(11)
        path = rng.sample(range(150), 150)
        edges = list(zip(path, path[1:], strict=False))
        edges += [(999, leaf) for leaf in range(800, 900)] + [(700, 700)]
        edges += [
            (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)
        ]
        components = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
        expected = [
            (node, min(nodes))
            for node, nodes in components.items()
            if node != min(nodes)
        ]
        actual = connected_components(make_df(spark, "a int, b int", edges)).collect()
        assert sorted(map(tuple, actual)) == sorted(expected)

    def test_chain_positions(self, spark):
        lengths = {0: 2, 100: 3, 200: 37}
        expected = [
            (root + n, root, n)
            for root, length in lengths.items()
            for n in range(1, length)
        ]
        edges_df = make_df(
            spark,
            "node int, previous int",
            [(node, node - 1) for node, _, _ in expected],
        )
        actual = (
            compute_chain_positions(edges_df).select("node", "root", "depth").collect()
        )
        assert sorted(map(tuple, actual)) == expected
