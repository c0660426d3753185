"""Repair conversations so that user and assistant turns alternate after an optional system message.

Spark sorts the rows and detects defects, then `edit_lattice` picks the minimum-cost edits from one symbol per row.
Conversations too large for one task are split into segments. Each segment is solved for every possible pair of
entry and exit states, and a tree reduction over the results finds the boundary states of the globally optimal path.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lit,
    make_valid_utf8,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from boomerang.errors import ModelError
from boomerang.llm import edit_lattice
from boomerang.llm.edit_lattice import END, OTHER_ROLE, START, UNUSABLE, EditCosts
from boomerang.llm.frames import map_batches, row_udf, stage
from boomerang.operators.joins import lookup
from boomerang.operators.ordered import running_totals

REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
ROW_ORDER = ("turn", "role", "text")
# Per-row overhead added to the text size. This also bounds the number of rows in a segment.
ROW_BYTES = 1024
FAN_OUT = 64

TRANSITIONS_TYPE = "array<array<long>>"
STEPS_TYPE = "array<struct<edit: string, cost: long, row: int, role: string>>"


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = 1 << 20
) -> DataFrame:
    """Apply minimum-cost repairs to conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per conversation, with `is_whole` set to true. Conversations larger than `segment_bytes` instead
    get one row per `segment`, numbered in ascending order; splitting does not affect the edits. `messages` holds the
    repaired turn, role and text. `audit` encodes the edits by initial (Keep, Rerole, Delete, Insert), with cost ties
    resolved to the first string in ASCII order. `cost` is the total edit cost.

    Defect counts cover missing turn numbers (`gaps`), invalid role transitions between adjacent rows (`illegal`),
    and each row's first match among `blank`, `duplicate` (same role and text as an earlier row) and `truncated`
    (no final `.`, `!` or `?`). Blank and duplicate rows are always deleted. Inserted messages have no turn or text.

    Roles are compared by their first letter. A null role or text is treated as empty. Rows are sorted by turn (nulls
    first), role and text, and repeated rows count as duplicates. Rows with a null ID form one conversation. Texts
    are never split or truncated, and `gaps` is null on 64-bit overflow. Other columns are ignored, and empty input
    produces empty output.
    """
    if min(costs) < 1:
        raise ModelError("Every edit must cost something.")
    normalized_df = turns_df.select(
        to_json(array("conv_id")).alias("key"),
        "conv_id",
        col("turn").cast("long"),
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    ).withColumn(
        "weight", expr(f"{ROW_BYTES}L + octet_length(role) + octet_length(text)")
    )
    sizes_df = normalized_df.groupBy("key").agg(F.sum("weight").alias("size"))
    oversized_keys_df = stage(
        sizes_df.filter(col("size") > segment_bytes).select("key")
    )
    segments = _whole_conversations(
        lookup(normalized_df, oversized_keys_df, "key", "left_anti")
    )
    if not oversized_keys_df.isEmpty():
        oversized_df = lookup(normalized_df, oversized_keys_df, "key", "left_semi")
        segments = segments.unionByName(
            _split_conversations(oversized_df, costs, segment_bytes)
        )
    return _apply_edits(segments, costs)


def repair_report(repairs_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, `audit` and the `repaired_sha256` of its `role:text` lines.

    Hashing is sequential, so the segments of a split conversation are streamed through one task, which buffers
    only the audit. Unsplit conversations are not shuffled.
    """
    lines_sql = "array_join(transform(messages, message -> message.role || ':' || message.text), '\\n')"
    whole_df = repairs_df.filter("is_whole").selectExpr(
        "conv_id",
        *REPAIR_METRICS,
        "audit",
        f"sha2({lines_sql}, 256) AS repaired_sha256",
    )
    split_df = repairs_df.filter("NOT is_whole").selectExpr(
        "conv_id", *REPAIR_METRICS, "audit", f"{lines_sql} AS lines", "segment"
    )
    sorted_df = (
        split_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .drop("segment")
    )
    return whole_df.unionByName(
        map_batches(sorted_df, _merge_segments, whole_df.schema.simpleString())
    )


def _whole_conversations(turns_df: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single segment using one shuffle."""
    distinct_df = (
        turns_df.repartition("key")
        .groupBy(turns_df.columns)
        .agg(count("*").alias("copies"))
    )
    turn_window = Window.partitionBy("key").orderBy(*ROW_ORDER)
    annotated_df = distinct_df.withColumns(
        {
            "segment": lit(0).cast("long"),
            "seen": row_number().over(
                Window.partitionBy("key", "role", "text").orderBy("turn")
            )
            > 1,
            "previous_turn": lag("turn").over(turn_window),
            "previous_role": lag("role").over(turn_window),
            "in_last_segment": lit(True),
        }
    )
    return _aggregate_segments(annotated_df).withColumns(
        {"is_whole": lit(True), "entry": lit(START), "leave": lit(START)}
    )


def _split_conversations(
    turns_df: DataFrame, costs: EditCosts, segment_bytes: int
) -> DataFrame:
    """Split conversations of any length into segments with the same columns as `_whole_conversations`.

    No step collects an entire conversation, or all copies of a row, in one task.
    """
    distinct_df = stage(
        turns_df.groupBy(turns_df.columns).agg(count("*").alias("copies"))
    )
    cumulative_df = running_totals(
        distinct_df, ["key"], ROW_ORDER, ["weight"], previous=["turn", "role"]
    )
    cumulative_df = stage(
        cumulative_df.withColumn(
            "content", sha2(to_json(array("key", "role", "text")), 256)
        )
    )
    first_occurrences_df = cumulative_df.groupBy("content").agg(
        F.min("running_weight").alias("first")
    )
    annotated_df = lookup(
        cumulative_df, stage(first_occurrences_df), "content"
    ).selectExpr(
        "*",
        f"(running_weight - weight) div {segment_bytes} AS segment",
        "running_weight > first AS seen",
        "running_weight = total_weight AS in_last_segment",
    )
    segments = stage(_aggregate_segments(annotated_df))
    transitions_udf = row_udf(
        partial(edit_lattice.passages, costs=costs), TRANSITIONS_TYPE
    )
    states_df = _boundary_states(
        segments.select("key", "segment", transitions_udf("symbols").alias("passages"))
    )
    return segments.withColumn("is_whole", lit(False)).join(
        states_df, ["key", "segment"]
    )


def _aggregate_segments(annotated_df: DataFrame) -> DataFrame:
    """Aggregate each segment into its sorted distinct `rows`, their `symbols` and defect counts."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    defect = when(last_char == "", "blank").when(col("seen"), "duplicate")
    classified_df = annotated_df.withColumn(
        "fault", defect.when(~last_char.isin(*".!?"), "truncated").otherwise("none")
    )
    role_initial = (
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}')"
    )
    symbol_sql = f"CASE fault WHEN 'none' THEN {role_initial} WHEN 'truncated' THEN upper({role_initial}) ELSE '{UNUSABLE}' END"
    is_illegal = "left(previous_role, 1) || left(role, 1) NOT IN ('su', 'ua', 'au')"
    agg_exprs = (
        "try_cast(sum(greatest(CAST(turn AS decimal(20)) - previous_turn - 1, 0)) AS long) AS gaps",
        "sum(if(fault = 'blank', copies, 0)) AS blank",
        "sum(CASE fault WHEN 'blank' THEN 0 WHEN 'duplicate' THEN copies ELSE copies - 1 END) AS duplicate",
        "count_if(fault = 'truncated') AS truncated",
        f"count_if({is_illegal}) + sum(copies - 1) AS illegal",
        "sum(copies - 1) AS further_copies",
        f"sort_array(collect_list(struct({', '.join(ROW_ORDER)}, copies, {symbol_sql} AS symbol))) AS rows",
        f"if(bool_or(in_last_segment), '{END}', '') AS ending",
    )
    segments = classified_df.groupBy("key", "conv_id", "segment").agg(
        *map(expr, agg_exprs)
    )
    return segments.withColumn("symbols", expr("array_join(rows.symbol, '') || ending"))


def _boundary_states(transitions_df: DataFrame) -> DataFrame:
    """Find each segment's `entry` and `leave` states on the optimal path from the transitions in `passages`."""
    parents_df = transitions_df.groupBy(
        "key", expr(f"segment div {FAN_OUT}").alias("parent")
    )
    parents_df = stage(
        parents_df.agg(
            sort_array(collect_list(struct("segment", "passages"))).alias("children")
        )
    )
    parents_df = parents_df.withColumnRenamed("parent", "segment")
    if parents_df.filter("segment > 0").isEmpty():
        resolved_df = parents_df.withColumns({"entry": lit(START), "leave": lit(START)})
    else:
        compose_udf = row_udf(
            lambda children: list(edit_lattice.compose_transitions(children)),
            TRANSITIONS_TYPE,
        )
        states_df = _boundary_states(
            parents_df.select(
                "key", "segment", compose_udf("children.passages").alias("passages")
            )
        )
        resolved_df = parents_df.join(states_df, ["key", "segment"])
    resolve_udf = row_udf(
        _resolve_segment_states, "array<struct<segment: long, entry: int, leave: int>>"
    )
    return stage(
        resolved_df.select(
            "key",
            inline(
                resolve_udf("children.segment", "children.passages", "entry", "leave")
            ),
        )
    )


def _resolve_segment_states(
    segments: list[int], passages: list, entry: int, leave: int
) -> list[tuple[int, int, int]]:
    [states] = (
        states
        for transition, states in edit_lattice.compose_transitions(passages).items()
        if transition[:2] == (entry, leave)
    )
    return [
        (segment, *state_pair)
        for segment, state_pair in zip(segments, pairwise(states))
    ]


def _apply_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute and apply the edits. Extra copies of a row are deleted immediately after it, since D sorts before I."""
    steps_udf = row_udf(partial(_compute_edit_steps, costs=costs), STEPS_TYPE)
    row_sql = "get(rows, step.row)"
    message_sql = f"struct({row_sql}.turn AS turn, nvl(step.role, {row_sql}.role) AS role, nvl({row_sql}.text, '') AS text)"
    return segments.withColumn(
        "steps", steps_udf("symbols", "entry", "leave")
    ).selectExpr(
        "conv_id",
        "segment",
        "is_whole",
        *REPAIR_METRICS[:-1],
        f"aggregate(steps, further_copies * {costs.delete}, (total, step) -> total + step.cost) AS cost",
        f"array_join(transform(steps, step -> step.edit || repeat('D', nvl({row_sql}.copies, 1) - 1)), '') AS audit",
        f"transform(filter(steps, step -> step.edit != 'D'), step -> {message_sql}) AS messages",
    )


def _compute_edit_steps(
    symbols: str, entry: int, leave: int, costs: EditCosts
) -> list[tuple]:
    row_indices = iter(range(len(symbols)))
    moves = edit_lattice.cheapest_moves(symbols, entry, leave, costs)
    return [
        (
            move.edit,
            move.cost,
            None if move.edit == "I" else next(row_indices),
            move.role,
        )
        for move in moves
    ]


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = ((batch.schema, row) for batch in batches for row in batch.to_pylist())
    for (schema, conv_id), group in groupby(
        segments, lambda segment: (segment[0], segment[1]["conv_id"])
    ):
        totals, audits, digest, separator = (
            [0] * len(REPAIR_METRICS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, row in group:
            totals = [
                None if None in (total, row[name]) else total + row[name]
                for total, name in zip(totals, REPAIR_METRICS)
            ]
            audits.append(row["audit"])
            if row["lines"]:
                digest.update(separator + row["lines"].encode())
                separator = b"\n"
        metrics = (
            total if total is not None and total < 1 << 63 else None for total in totals
        )
        values = (conv_id, *metrics, "".join(audits), digest.hexdigest())
        yield pa.record_batch([[value] for value in values], schema).rename_columns(
            {"lines": "repaired_sha256"}
        )
