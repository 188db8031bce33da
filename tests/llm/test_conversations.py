"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately malformed."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from lossbook.llm.conversations import (
    repair_conversations,
    build_repair_report,
    build_repaired_turns,
)
from lossbook.llm.role_viterbi import (
    CLOSED,
    OPENING,
    EditCosts,
    ViterbiSearch,
    row_choices,
)
from lossbook.operators.skew import HOT_KEY_ROWS_CONF
from lossbook.storage import checkpoint
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, session_conf, texts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}
ROW_STRATEGY = st.tuples(
    st.sampled_from("suua?"), st.sampled_from([None, None, "truncated", "blank"])
)


def brute_force_min_edits(rows, costs=EditCosts()):
    """Return the minimum cost, edits and resulting role codes for ``(role_code, fault)`` pairs.

    Tries every edit at every row and validates only the resulting role sequence, using a regex.
    """

    @cache
    def solve(i, roles):
        if not re.fullmatch("s?(ua)*u?", roles) or len(roles) > 2 * i + 2:
            return None
        options = [("I", role, costs.insert) for role in "ua"]
        if i < len(rows):
            (role_code, fault), penalty = rows[i], costs.truncated * (
                rows[i][1] == "truncated"
            )
            options.append(("D", "", costs.delete))
            if fault in (None, "truncated"):
                options += [
                    ("K", role_code, penalty),
                    *(("R", r, costs.rerole + penalty) for r in "ua"),
                ]
        candidates = (
            [(0, "", roles)]
            if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles)
            else []
        )
        for edit, role, cost in options:
            if subpath := solve(i + (edit != "I"), roles + role):
                candidates.append((cost + subpath[0], edit + subpath[1], subpath[2]))
        return min(candidates, default=None)

    return solve(0, "")


def brute_force_report(conv_id, rows):
    """Compute the expected report for one conversation from its ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:i]]
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        faults.append(next((name for name in checks if checks[name]), None))
    role_codes = [role[:1] or "?" for _, role, _ in rows]
    cost, edits, repaired_roles = brute_force_min_edits(
        list(zip(role_codes, faults, strict=True))
    )
    lines = []
    row_iter = iter(rows)
    role_iter = iter(repaired_roles)
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(row_iter)
        if edit != "D":
            new_role = ROLE_NAMES.get(next(role_iter))
            lines.append(f"{role if edit == 'K' else new_role}:{text}")
    turns = {turn for turn, _, _ in rows} - {None}
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def run_search(rows, costs=EditCosts()):
    """Return the moves that the Viterbi search emits after each row."""
    search = ViterbiSearch(OPENING, costs.margin)
    end_states = [None] * (len(rows) - 1) + [CLOSED]
    return [
        search.step(row_choices(costs, *row, end))
        for row, end in zip(rows, end_states, strict=True)
    ]


def cost_and_edits(rows, costs=EditCosts()):
    moves = [move for emitted in run_search(rows, costs) for move in emitted]
    return sum(move.cost for move in moves), "".join(move.edits for move in moves)


def generate_random_turns(conv_id, size):
    rng = random.Random(conv_id)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "agent", "User", "", None]
    endings = [".", "!", "? \n", ".", "", ". "]
    messages = [
        f"{generate_text(rng.randrange(size), 10)[:-1]}{rng.choice(endings)}"
        for _ in range(size)
    ]
    return [
        (conv_id, rng.choice([None, i, i, i, i, 2 * i]), rng.choice(roles), text)
        for i, text in enumerate(
            rng.choices([*messages, *messages, None, " \t"], k=size)
        )
    ]


def test_search_matches_brute_force_on_all_short_conversations():
    row_types = [*product("sua?", [None, "truncated"]), ("u", "duplicate")]
    for rows in (
        rows for size in (1, 2, 3) for rows in product(row_types, repeat=size)
    ):
        assert cost_and_edits(rows) == brute_force_min_edits(rows)[:2]


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(ROW_STRATEGY, min_size=4, max_size=25),
    st.tuples(*[st.integers(1, 5)] * 4) | st.just(()),
)
def test_search_matches_brute_force_with_arbitrary_costs(rows, costs):
    assert (
        cost_and_edits(rows, EditCosts(*costs))
        == brute_force_min_edits(rows, EditCosts(*costs))[:2]
    )


def test_search_emits_edits_with_low_lag():
    rng = random.Random(0)
    rows = [("ua"[i % 2], None) for i in range(20_000) if rng.random() > 0.05]
    assert max(map(len, run_search([("s", None), *rows]))) < 50


def test_tie_resolved_at_last_row_backtracks_to_first_row():
    assert cost_and_edits([("u", None)] * 5000) == (5000, "KR" * 2500)
    assert cost_and_edits([("u", None)] * 5001) == (5002, "KI" + "KR" * 2500)


def test_repair_produces_alternating_turns(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "What is a wug?"),
        (1, "user", "What is a wug?"),
        (2, "user", "A small blue bird."),
        (3, "user", "Can it"),
        (4, "assistant", "It can."),
        (6, "assistant", " "),
        (7, "user", "Thanks!"),
    ]
    repairs_df = checkpoint(
        repair_conversations(make_df(spark, TURNS_SCHEMA, [(1, *row) for row in turns]))
    )
    assert build_repair_report(repairs_df).first()[:-1] == (
        1,
        1,
        1,
        1,
        1,
        4,
        11,
        "KKDRKKDKI",
    )
    assert [row[1:] for row in texts(build_repaired_turns(repairs_df))] == [
        ("0", "system", "Be brief."),
        ("1", "user", "What is a wug?"),
        ("2", "assistant", "A small blue bird."),
        ("3", "user", "Can it"),
        ("4", "assistant", "It can."),
        ("5", "user", "Thanks!"),
        ("6", "assistant", ""),
    ]


def test_edge_case_conversations_match_brute_force_across_batches(spark, capsys):
    rows = [
        row
        for conv_id in range(150)
        for row in generate_random_turns(conv_id, conv_id % 14)
    ]
    rows += [(None, None, None, None)] * 2 + [
        (-1, 5, "user", generate_text(1, 70_000))
    ] * 2
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)).withColumn(
        "position", lit("own")
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        repairs_df = repair_conversations(turns_df)
        repairs_df.explain()
        actual = build_repair_report(
            repairs_df, spark.range(150).toDF("conv_id")
        ).collect()
    assert capsys.readouterr().out.count("Exchange") == 1
    turns_by_id = {
        key: [row[1:] for row in group]
        for key, group in groupby(rows, lambda row: row[0])
    }
    conv_ids = [*range(-1, 150), None]
    assert len(actual) == len(conv_ids)
    assert set(map(tuple, actual)) == {
        brute_force_report(key, turns_by_id.get(key, [])) for key in conv_ids
    }


def test_skewed_conversation_is_split_across_tasks_with_same_result(spark):
    rows = (
        generate_random_turns(1, 900)
        + generate_random_turns(2, 9)
        + [(3, 0, "user", "Again.")] * 300
    )
    rows += [(None, turn, "user", f"Turn {turn}.") for turn in range(401)]
    turns_df = make_df(spark, TURNS_SCHEMA, rows)
    expected = repair_conversations(turns_df).orderBy("conv_id", "position").collect()
    with session_conf(
        spark, {HOT_KEY_ROWS_CONF: 100, "spark.sql.adaptive.enabled": False}
    ):
        repairs_df = repair_conversations(turns_df, segment_rows=13)
        actual_df = checkpoint(repairs_df.withColumn("task", spark_partition_id()))
    assert actual_df.drop("task").orderBy("conv_id", "position").collect() == expected
    partition_ids = actual_df.where("conv_id = 1").toPandas().task
    assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_empty_input_returns_no_rows_and_zero_edit_cost_is_rejected(spark):
    assert build_repair_report(
        repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
