"""Test conversation repair against an exhaustive search of edit scripts. All chat turns are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise, product

import pytest

from boomerang.errors import ModelError
from boomerang.llm import conversation_repair, jobs
from boomerang.llm.conversation_repair import repair_conversations, repair_report
from boomerang.llm.edit_lattice import START, EditCosts, find_min_cost_edits
from tests.llm.support import with_conflicting_columns
from tests.support import read_sample_rows

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")
LEGAL_SO_FAR = re.compile("s?(ua)*u?")


def enumerate_edit_scripts(
    symbols: str, costs: EditCosts, roles: str = "", inserts: int = 0
) -> Iterator[tuple[int, str]]:
    """Yield the cost and audit string of every valid edit script with at most two consecutive inserts."""
    if not LEGAL_SO_FAR.fullmatch(roles):
        return
    options = [("I", costs.insert, role) for role in "ua"] * (inserts < 2)
    if symbols:
        penalty = costs.truncated * symbols[0].isupper()
        options.append(("D", costs.delete, ""))
        if symbols[0] != "x":
            options += [
                ("K", penalty, symbols[0].lower()),
                *(("R", costs.rerole + penalty, role) for role in "ua"),
            ]
    elif LEGAL.fullmatch(roles):
        yield 0, ""
    for edit, cost, role in options:
        for suffix_cost, suffix in enumerate_edit_scripts(
            symbols[edit != "I" :], costs, roles + role, (inserts + 1) * (edit == "I")
        ):
            yield cost + suffix_cost, edit + suffix


def reference_report(rows: list[tuple]) -> tuple:
    """Recursively compute the expected metrics, audit string and digest for a conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    defects = []
    for index, (_, role, text) in enumerate(rows):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        defects.append(
            "blank"
            if not last_char
            else "duplicate" if is_duplicate else "truncated" * (last_char not in ".!?")
        )

    @cache
    def find_best_repair(index: int, prev_role: str, inserts: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(rows) and prev_role in "a"
            else [(10**9, "", ())]
        )
        options = [("I", 3, role, "") for role in ("user", "assistant")] * (inserts < 2)
        if index < len(rows):
            cost, audit, lines = find_best_repair(index + 1, prev_role, 0)
            candidates.append((cost + 4, "D" + audit, lines))
            (_, original_role, text), penalty = rows[index], 3 * (
                defects[index] == "truncated"
            )
            if defects[index] in ("", "truncated"):
                options += [
                    ("K", penalty, original_role, text),
                    *(("R", 3 + penalty, r, text) for r in ("user", "assistant")),
                ]
        for edit, edit_cost, role, text in options:
            if role and prev_role + role[0] in ("s", "u", "su", "ua", "au"):
                cost, audit, lines = find_best_repair(
                    index + (edit != "I"), role[0], (inserts + 1) * (edit == "I")
                )
                candidates.append(
                    (cost + edit_cost, edit + audit, (f"{role}:{text}", *lines))
                )
        return min(candidates)

    cost, audit, lines = find_best_repair(0, "", 0)
    turns = {row[0] for row in rows} - {None}
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            first[1][:1] + second[1][:1] not in ("su", "ua", "au")
            for first, second in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple]) -> dict:
    return {
        key: reference_report([row[1:] for row in rows if row[0] == key])
        for key in {row[0] for row in rows}
    }


def collect_by_id(report_df) -> dict:
    rows = report_df.collect()
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: tuple(row)[1:] for row in rows}


def make_random_rows(
    rng: random.Random, conv_id: int | None, n_turns: int
) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
    texts = [
        None,
        "",
        " \t\v",
        "Yes.",
        "\xa0",
        "Done!\n",
        *(f"Part {n}{end}" for n in range(n_turns) for end in "..?,"),
    ]
    rows = [
        (conv_id, rng.choice([None, *range(n_turns)]), *map(rng.choice, (roles, texts)))
        for _ in range(n_turns)
    ]
    return rows + rng.sample(rows, n_turns // 4)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(5, 2, 1, 2)]
)
def test_min_cost_edits_match_exhaustive_search(costs):
    rng = random.Random(1)
    short_sequences = (
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoxSUA", repeat=length)
    )
    for symbols in [
        *short_sequences,
        *("".join(rng.choices("suuaaoxSUAO", k=5)) for _ in range(15)),
    ]:
        cost, audit = find_min_cost_edits(symbols + "$", START, START, costs)
        assert (cost, audit[:-1]) == min(
            enumerate_edit_scripts(symbols, costs)
        ), symbols


def test_repairs_conversation_with_multiple_defects(spark):
    texts = ["Be brief.", "Hello!", "Hello!", "Are you there?", " ", "Yes, and"]
    rows = list(
        zip(
            [7] * 6,
            [0, 1, 2, 4, 5, 6],
            ["system", "user", "user", "user", "assistant", "assistant"],
            texts,
        )
    )
    [repair] = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(repair)[:-1] == (7, 0, True, 1, 1, 1, 1, 3, 14, "KKDIKDK")
    assert [tuple(message) for message in repair.messages[1:4]] == [
        (1, "user", "Hello!"),
        (None, "assistant", ""),
        (4, "user", "Are you there?"),
    ]


def test_random_and_edge_case_conversations_match_reference(spark):
    rng = random.Random(2)
    rows = [
        row
        for key in (None, -(2**63), *range(150))
        for row in make_random_rows(rng, key, rng.randint(1, 9))
    ]
    rows += [
        (200, 0, "user", "long " * 50_000),
        (200, 1, "assistant", "é🙂."),
        (201, None, None, None),
    ]
    turns = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS key", "2 AS weight", "3 AS audit"
    )
    assert collect_by_id(
        repair_report(repair_conversations(turns))
    ) == reference_reports(rows)


def test_segmenting_long_conversations_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "FAN_OUT", 4)
    rng = random.Random(3)
    rows = [
        row
        for key in (None, *range(30))
        for row in make_random_rows(rng, key, rng.choice([2, 12, 70]))
    ]
    rows += [(40, 1, "user", "Again.")] * 50 + [
        (41, 0, "user", "long " * 5000),
        (41, 9, "user", "Well?"),
    ]
    repairs = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), segment_bytes=3000
    )
    assert (
        repairs.selectExpr(
            "max(size(filter(messages, message -> message.text != '')))"
        ).first()[0]
        <= 3
    )
    assert collect_by_id(repair_report(repairs)) == reference_reports(rows)


def test_handles_extreme_turn_numbers_and_empty_input_and_rejects_zero_cost_edits(
    spark,
):
    extremes_df = spark.createDataFrame(
        [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")], SCHEMA
    )
    assert [
        (row.gaps, row.audit) for row in repair_conversations(extremes_df).collect()
    ] == [(None, "KK")]
    assert repair_report(repair_conversations(extremes_df.limit(0))).collect() == []
    with pytest.raises(ModelError):
        repair_conversations(extremes_df, EditCosts(insert=0))


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_rows("conversations")]
    assert collect_by_id(
        jobs.conversation_repair(spark, sample_dir)
    ) == reference_reports(rows)
