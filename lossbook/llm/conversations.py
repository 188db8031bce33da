"""Conversation repair: remove invalid turns and enforce alternating roles.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text`` columns. Window functions detect each
row's fault, and a streaming Viterbi search over the sorted rows selects the edits. This requires
one shuffle.

A conversation that is too large for one task is split into segments. For each segment, the
transition cost is computed for every pair of start and end states. The same search, run over those
transitions, resolves the states at the segment boundaries. The segments are then repaired in
parallel, with the same result as an unsplit repair.
"""

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    split,
    struct,
    substring,
    transform,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.llm.frames import WORD_PATTERN, whole_text
from lossbook.llm.role_viterbi import (
    BLANK,
    CLOSED,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    OPENING,
    STATES,
    TRUNCATED,
    EditCosts,
    Move,
    ViterbiSearch,
    row_choices,
)
from lossbook.llm.workers import prepare_workers
from lossbook.operators.sequences import next_row, previous_row, row_number, scan
from lossbook.operators.skew import IS_HOT, HotKeys, find_hot_keys

# Allowed pairs of consecutive roles, identified by their initials.
LEGAL_ROLE_TRANSITIONS = ("su", "ua", "au")

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SORT_COLUMNS = ("turn", "role", "text", "sighting")
_DIAGNOSIS_COLUMNS = (
    "conv_id",
    "position",
    "turn",
    "role",
    "text",
    "fault",
    "is_illegal",
    "gap",
)
_EDITS_SCHEMA = pa.schema(
    {"edits": pa.string(), "roles": pa.string(), "cost": pa.int64()}
)
_BATCH_ROWS = 1024


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 50_000
) -> DataFrame:
    """Return each row with its diagnostics and its edits in the conversation's minimum-cost repair.

    * ``position``: the 1-based position, ordered by turn (nulls first), then role and text;
    * ``fault``: the first that applies of ``blank`` (whitespace only), ``duplicate`` (same role and
      text as an earlier row) and ``truncated`` (no sentence-ending punctuation), or null;
    * ``is_illegal``: whether the transition from the previous role is invalid, based on initials;
    * ``gap``: the number of turn numbers missing immediately before the row;
    * ``edits``: the row's Keep, Rerole or Delete operation, plus any Inserts of empty turns before
      it and, for the last row, after it. Blank and duplicate rows are always deleted;
    * ``turns``: the ``role`` and ``text`` of the resulting turns;
    * ``cost``: the cost of the row's edits.

    Cost ties are broken by the lexicographically smallest edit string. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are compared in
    full. Repeated rows are duplicates, other columns are ignored, and empty input gives empty output.

    Args:
        segment_rows: Rows per segment for conversations that exceed the session's per-key row
            limit. It does not affect the result.
    """
    prepare_workers(df.sparkSession)
    text_columns = (whole_text(name).alias(name) for name in ("role", "text"))
    turns_df = df.select("conv_id", col("turn").cast("long"), *text_columns)
    hot_keys = find_hot_keys(turns_df, ["conv_id"])
    unskewed_df = (
        hot_keys.flag(turns_df).where(~col(IS_HOT)).drop(IS_HOT)
        if hot_keys
        else turns_df
    )
    diagnosed_df = _diagnose_turns(
        unskewed_df.repartition("conv_id"), None
    ).withColumns({"start": lit(OPENING), "end": when(col("is_last"), CLOSED)})
    edits_df = _compute_edits(
        diagnosed_df.sortWithinPartitions("conv_id", *_SORT_COLUMNS), costs
    )
    if hot_keys:
        skewed_df = _diagnose_turns(
            hot_keys.flag(turns_df).where(IS_HOT).drop(IS_HOT), hot_keys
        )
        edits_df = edits_df.unionByName(
            _compute_edits(_split_into_segments(skewed_df, costs, segment_rows), costs)
        )
    return edits_df.withColumn("turns", _build_output_turns()).drop("roles")


def build_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` into repaired turns, renumbered from 0."""
    turns_df = repairs_df.select(
        "conv_id", "position", posexplode("turns").alias("step", "new")
    )
    numbered_df = scan(
        turns_df, ["conv_id"], ["position", "step"], {"number": row_number()}
    )
    return numbered_df.select("conv_id", (col("number") - 1).alias("turn"), "new.*")


def build_repair_report(
    repairs_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``repair_conversations`` output into counts, edits and a hash per conversation.

    The counts are ``gaps``, one per fault type, ``illegal`` and ``cost``. ``audit`` lists the edits
    in order, and ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines. The hash
    cannot be computed in parallel, so a single task streams each conversation and keeps only its
    audit string in memory.

    Args:
        expected_df: Rows whose ``conv_id`` must be reported even if it has no turns. Such
            conversations get zero counts, no edits and the hash of the empty string.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    counts = (
        col("gap"),
        *(col("fault").eqNullSafe(f) for f in FAULTS),
        col("is_illegal"),
    )
    row_stats_df = repairs_df.select(
        "conv_id",
        "position",
        "edits",
        array_join(lines, "\n").cast("binary").alias("lines"),
        array(*(count.cast("long") for count in (*counts, col("cost")))).alias(
            "counts"
        ),
    )
    if expected_df is not None:
        row_stats_df = row_stats_df.unionByName(
            expected_df.select("conv_id").distinct(), allowMissingColumns=True
        )
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    report_fields = StructType.fromDDL(
        f"{counts_ddl}, audit string, repaired_sha256 string"
    )
    schema = StructType([row_stats_df.schema["conv_id"], *report_fields])
    sorted_df = row_stats_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(_iter_report_rows(batches), schema), schema
    )


def _diagnose_turns(turns_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    # Identical rows are interchangeable, so the non-deterministic tiebreaker does not affect the result.
    helper_columns = {
        "digest": sha2("text", 256),
        "copy": monotonically_increasing_id(),
    }
    dedup_keys = ["conv_id", "role", "digest"]
    occurrence_number = {"sighting": row_number()}
    numbered_df = scan(
        turns_df.withColumns(helper_columns),
        dedup_keys,
        ["turn", "copy"],
        occurrence_number,
        hot_keys,
    )
    window_functions = {
        "position": row_number(),
        "previous": previous_row("turn", "initial"),
        "next": next_row("turn"),
    }
    initial = substring("role", 1, 1)
    with_initial_df = numbered_df.withColumn(
        "initial", when(initial.isin(*"sua"), initial).otherwise("?")
    )
    fault = (
        when(~col("text").rlike(WORD_PATTERN), BLANK)
        .when(col("sighting") > 1, DUPLICATE)
        .when(~col("text").rlike(_SENTENCE_END_PATTERN), TRUNCATED)
    )
    transition = concat("previous.initial", "initial")
    return scan(
        with_initial_df.drop(*helper_columns),
        ["conv_id"],
        _SORT_COLUMNS,
        window_functions,
        hot_keys,
    ).withColumns(
        {
            "fault": fault,
            "is_illegal": transition.isNotNull()
            & ~transition.isin(*LEGAL_ROLE_TRANSITIONS),
            "gap": greatest(try_subtract("turn", "previous.turn") - 1, lit(0)),
            "is_last": isnull("next"),
        }
    )


def _split_into_segments(
    diagnosed_df: DataFrame, costs: EditCosts, segment_rows: int
) -> DataFrame:
    """Split diagnosed rows into sorted segments and add each one's ``start`` and ``end`` states."""
    segment_number = expr(f"(position - 1) div {segment_rows:d}").alias("number")
    segmented_df = diagnosed_df.withColumn("segment", struct("conv_id", segment_number))
    boundary_schema = StructType(
        [segmented_df.schema["segment"], *StructType.fromDDL("start int, end int")]
    )
    transition_schema = StructType(
        [*boundary_schema, *StructType.fromDDL("rank int, cost long")]
    )

    def compute_transitions(segment: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(
                _compute_segment_transitions(segment, costs), transition_schema
            )
        )

    boundaries_df = (
        segmented_df.select("segment", "position", "initial", "fault", "is_last")
        .groupBy("segment")
        .applyInArrow(compute_transitions, transition_schema)
        .repartition("segment.conv_id")
        .sortWithinPartitions("segment", "start", "rank")
        .mapInArrow(
            lambda batches: _to_record_batches(
                _resolve_boundary_states(batches, costs), boundary_schema
            ),
            boundary_schema,
        )
    )
    is_segment_end = col("is_last") | (col("position") % segment_rows == 0)
    joined_df = segmented_df.join(boundaries_df, "segment").withColumn(
        "end", when(is_segment_end, col("end"))
    )
    return joined_df.repartition("segment").sortWithinPartitions("segment", "position")


def _compute_segment_transitions(
    segment: pa.Table, costs: EditCosts
) -> Iterator[tuple]:
    """Yield a segment's transitions with their costs, ranked by edit string per start state."""
    batches = (
        segment.sort_by("position").select(["initial", "fault", "is_last"]).to_batches()
    )
    choices_by_row = [
        row_choices(costs, *row, CLOSED if is_last else None)
        for *row, is_last in _iter_rows(batches)
    ]
    for start in STATES:
        search = ViterbiSearch(start, costs.margin)
        for choices in choices_by_row:
            search.step(choices)
        for rank, (end, (cost, _)) in enumerate(search.survivors.items()):
            yield segment["segment"][0].as_py(), start, end, rank, cost


def _resolve_boundary_states(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[tuple]:
    """Yield each segment's start and end state in its conversation's minimum-cost repair."""
    for _, conv_transitions in groupby(
        _iter_rows(batches), lambda row: row[0]["conv_id"]
    ):
        search = ViterbiSearch(OPENING, costs.margin)
        pending_segments = deque()
        for segment, transitions in groupby(conv_transitions, itemgetter(0)):
            moves = [
                Move("", "", start, end, cost) for _, start, end, _, cost in transitions
            ]
            pending_segments.append(segment)
            for move in search.step(
                [[m for m in moves if m.source == state] for state in STATES]
            ):
                yield pending_segments.popleft(), move.source, move.target


def _compute_edits(sorted_df: DataFrame, costs: EditCosts) -> DataFrame:
    input_df = sorted_df.select(*_DIAGNOSIS_COLUMNS, "initial", "start", "end")
    schema = StructType(
        [
            *input_df.select(*_DIAGNOSIS_COLUMNS).schema,
            *from_arrow_schema(_EDITS_SCHEMA),
        ]
    )
    return input_df.mapInArrow(partial(_append_edit_columns, costs), schema)


def _append_edit_columns(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the edit columns, buffering each row only until the search finalises its move."""
    search, pending_batches = None, []
    for batch in batches:
        moves, search_inputs = [], batch.select(["initial", "fault", "start", "end"])
        for initial, fault, start, end in _iter_rows([search_inputs]):
            search = search or ViterbiSearch(start, costs.margin)
            moves += search.step(row_choices(costs, initial, fault, end))
            search = search if end is None else None
        buffered_rows = pa.Table.from_batches(
            [*pending_batches, batch.select(_DIAGNOSIS_COLUMNS)]
        )
        resolved_rows = buffered_rows[: len(moves)]
        pending_batches = buffered_rows[len(moves) :].to_batches()
        for field in _EDITS_SCHEMA:
            values = pa.array([getattr(move, field.name) for move in moves], field.type)
            resolved_rows = resolved_rows.append_column(field, values)
        yield from resolved_rows.to_batches()


def _build_output_turns() -> Column:
    def build_turn(edit: Column, initial: Column) -> Column:
        role_name = when(initial == "u", "user").otherwise("assistant")
        role = when(edit == KEEP, col("role")).otherwise(role_name)
        text = when(edit == INSERT, "").otherwise(col("text"))
        return when(edit != DELETE, struct(role.alias("role"), text.alias("text")))

    return array_compact(zip_with(split("edits", ""), split("roles", ""), build_turn))


def _iter_report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(_iter_rows(batches), itemgetter(0)):
        totals = [0] * len(_COUNT_COLUMNS)
        audit = bytearray()
        hasher = hashlib.sha256()
        separator = b""
        for _, _, edits, lines, counts in conv_rows:
            if edits:
                totals = list(map(sum, zip(totals, counts, strict=True)))
                audit += edits.encode()
            if lines:
                hasher.update(separator + lines)
                separator = b"\n"
        yield conv_id, *totals, audit.decode(), hasher.hexdigest()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            list(zip(*batch_rows, strict=True)), schema=to_arrow_schema(schema)
        )
