"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from centroidal.llm import edit_paths
from centroidal.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from centroidal.llm.queries import conversation_repair
from centroidal.session import create_local_dataframe
from centroidal.sources.store import Table
from tests.llm.samples import sorted_rows


def find_min_cost_repair(rows: list[tuple]) -> tuple:
    """Find a valid repair of (role, text, fault) rows by uniform-cost search. Ties go to the smallest audit string."""
    queue, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials[-1:]) in seen:
            continue
        seen.add((position, initials[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            edits.append((2, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = 5 if fault else 0
                edits += [
                    (penalty + 1, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, [(role, text)]))
        for edit_cost, edit_code, n_consumed, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + n_consumed,
                    (*turns, *new_turns),
                ),
            )


def expected_report(conv_id: int | None, rows: list[tuple]) -> tuple:
    conv_rows = [
        (turn, *(" " if value is None else value for value in rest))
        for i, turn, *rest in rows
        if i == conv_id
    ]
    conv_rows.sort(
        key=lambda row: (row[0] is not None, row[0], row[1].encode(), row[2].encode())
    )
    classified, seen = [], set()
    for _, role, text in conv_rows:
        stripped = text.strip(" \t\n\v\f\r")
        faults = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in tuple(".!?"),
        }
        classified.append(
            (role, text, next((name for name, found in faults.items() if found), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in conv_rows} - {None}
    cost, audit, turns = find_min_cost_repair(classified)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[2] == name for row in classified)
            for name in ("blank", "duplicate", "truncated")
        ),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(classified)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in turns).encode()
        ).hexdigest(),
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    return sorted_rows(
        expected_report(conv_id, rows) for conv_id in {row[0] for row in rows}
    )


def turns_frame(spark, rows: list[tuple]):
    turns = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)
    return turns.withColumns(
        {
            name: lit(name)
            for name in ("chunk", "rows", "count", "state", "place", "copy")
        }
    )


def make_malformed_conversations() -> list[tuple]:
    rng, rows = random.Random(7), []
    for conv_id, n_turns in [*enumerate(list(range(1, 9)) * 8), (None, 9), (-1, 150)]:
        for turn in range(n_turns):
            role = rng.choice(
                [["user", "assistant"][turn % 2]] * 9
                + ["user", "system", "tool", "User", "", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 6
                + [f"é {turn}?\n\x0b", f"cut {turn}", "Again!", " \t", "", None]
            )
            rows += [
                (conv_id, rng.choice([turn] * 8 + [turn + 3, None]), role, text)
            ] * rng.choice([1] * 9 + [2])
    rows += [(-2, turn, "user", f"Only me {turn}.") for turn in range(21)]
    rows += [
        (-3, 0, "user", "Hello?"),
        *[(-3, 1, "user", "Echo.")] * 20,
        (-3, 2, "assistant", "Long. " * 300_000),
    ]
    return [*rows, (-4, None, None, None), (-5, 4, "system", "Alone.")]


def test_trace_matches_brute_force_cost_and_audit_for_all_short_sequences():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for symbols in (
        "".join(case) for size in range(5) for case in product("suaoSUAx", repeat=size)
    ):
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        rows = [
            (roles[symbol.lower()], "", fault) for symbol, fault in zip(symbols, faults)
        ]
        assert (
            edit_paths.trace(symbols, edit_paths.END_COSTS, edit_paths.START, True)[:2]
            == find_min_cost_repair(rows)[:2]
        )


def test_recompute_costs_stops_early_when_vectors_differ_by_constant():
    assumed_costs = edit_paths.END_COSTS
    actual_costs = (2, 2, 0, 2)
    assert (
        edit_paths.recompute_costs(
            "never read" + "ua" * 10, assumed_costs, actual_costs
        )
        is None
    )
    expected = edit_paths.normalise_costs(
        edit_paths.backward_costs("x" * 20, actual_costs)[0]
    )
    assert edit_paths.recompute_costs("x" * 20, assumed_costs, actual_costs) == expected


@pytest.mark.parametrize("chunk_rows, relay", [(1000, 4096), (1, 4096), (3, 4)])
def test_repairs_match_brute_force_regardless_of_chunking(spark, chunk_rows, relay):
    rows = make_malformed_conversations()
    chunks = repair_conversations(turns_frame(spark, rows), chunk_rows, relay)
    assert sorted_rows(repair_report(chunks)) == brute_force(rows)


def test_repaired_turns_include_source_turn_and_edit_code(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 2, "user", "Hello."),
        (2, 0, "system", "Be kind."),
    ]
    turns = repaired_turns(repair_conversations(turns_frame(spark, rows))).orderBy(
        "conv_id", "chunk", "place"
    )
    assert turns.drop("chunk", "place").collect() == [
        (1, 0, "system", "Be brief.", "K"),
        (1, 1, "user", "Hi.", "K"),
        (1, 2, "assistant", "Hello.", "R"),
    ]


def test_job_writes_turns_consistent_with_report(spark, tmp_path):
    rows = [row for row in make_malformed_conversations() if row[0] in range(64)]
    turns_frame(spark, rows).write.parquet(f"{tmp_path}/conversations.parquet")
    report = conversation_repair(spark, str(tmp_path), str(tmp_path)).collect()
    assert sorted_rows(report) == brute_force(rows)
    stored_turns = (
        Table(spark, tmp_path / "repaired_turns")
        .read()
        .orderBy("chunk", "place")
        .collect()
    )
    for row in report:
        lines = [
            f"{turn.role}:{turn.text}"
            for turn in stored_turns
            if turn.conv_id == row.conv_id
        ]
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        assert (
            hashlib.sha256("\n".join(lines).encode()).hexdigest() == row.repaired_sha256
        )


def test_empty_table(spark):
    report = repair_report(repair_conversations(turns_frame(spark, [])))
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 7 + ["string"] * 2
    assert report.count() == 0
