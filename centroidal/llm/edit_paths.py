"""Viterbi recurrence and traceback for the minimum-cost edits that make conversation turns alternate.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
A four-state automaton recognises this. Each row is encoded as one symbol: `s`, `u` or `a` for its role's initial and
`o` for any other role, in upper case if its text is truncated, or `FORCED_DELETE_SYMBOL` if it must be deleted.
A cost vector holds the remaining cost of completing the conversation from each state.
"""

from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FORCED_DELETE_SYMBOL = "x"

REROLE_COST = 1
DELETE_COST = 2
INSERT_COST = 5
TRUNCATION_COST = 5
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)

# Indexed by state: the role assigned to an inserted or relabelled turn, and the resulting state.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

Costs = tuple[int, ...]


class Path(NamedTuple):
    cost: int
    audit: str
    turns: list[
        tuple
    ]  # one per output turn: (edit code, source row index or None, new role or None)
    state: int


def _list_row_edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Return the edits that consume a row, as (edit code, cost, next state) tuples."""
    edits = [("D", DELETE_COST, state)]
    if symbol != FORCED_DELETE_SYMBOL:
        role_initial = symbol.lower()
        penalty = TRUNCATION_COST * symbol.isupper()
        edits.append(("R", REROLE_COST + penalty, _NEXT_STATE[state]))
        if role_initial == _EXPECTED_ROLE[state][0]:
            edits.append(("K", penalty, _NEXT_STATE[state]))
        if role_initial == "s" and state == START:
            edits.append(("K", penalty, AFTER_SYSTEM))
    return edits


_ROW_EDITS = {
    symbol: [_list_row_edits(symbol, state) for state in STATES]
    for symbol in f"suaoSUAO{FORCED_DELETE_SYMBOL}"
}


def step_back(symbol: str, next_costs: Costs) -> Costs:
    """Compute the costs before a row from those after it. A third consecutive insertion would only undo the second."""
    direct_costs = [
        min(cost + next_costs[next_state] for _, cost, next_state in edits)
        for edits in _ROW_EDITS[symbol]
    ]
    return tuple(
        min(
            direct_costs[state],
            INSERT_COST + direct_costs[_NEXT_STATE[state]],
            2 * INSERT_COST + direct_costs[_NEXT_STATE[_NEXT_STATE[state]]],
        )
        for state in STATES
    )


def backward_costs(symbols: str, end_costs: Costs) -> list[Costs]:
    """Return the cost vector before each row, followed by `end_costs`."""
    costs = [end_costs]
    for symbol in reversed(symbols):
        costs.append(step_back(symbol, costs[-1]))
    return costs[::-1]


def normalise_costs(costs: Costs) -> Costs:
    """Subtract the minimum, so vectors that differ only by a constant (and so choose the same edits) are equal."""
    min_cost = min(costs)
    return tuple(cost - min_cost for cost in costs)


def recompute_costs(symbols: str, assumed: Costs, actual: Costs) -> Costs | None:
    """Recompute the costs before a chunk using `actual` instead of `assumed` end costs. Return None if unchanged.

    Both vectors are propagated backwards together, stopping once they differ by a constant, as they then always will.
    """
    for symbol in reversed(symbols):
        assumed = normalise_costs(step_back(symbol, assumed))
        actual = normalise_costs(step_back(symbol, actual))
        if assumed == actual:
            return None
    return actual


def trace(symbols: str, end_costs: Costs, state: int, is_last_chunk: bool) -> Path:
    """Return the minimum-cost edit path through a chunk from `state`, breaking ties alphabetically by edit code.

    Insertions at a chunk boundary belong to the later chunk.
    """
    costs = backward_costs(symbols, end_costs)
    row = 0
    total_cost = 0
    edit_codes = []
    turns = []
    while row < len(symbols) or (is_last_chunk and END_COSTS[state]):
        candidates = [
            (
                INSERT_COST + costs[row][_NEXT_STATE[state]],
                "I",
                INSERT_COST,
                _NEXT_STATE[state],
            )
        ]
        for code, cost, next_state in (
            _ROW_EDITS[symbols[row]][state] if row < len(symbols) else ()
        ):
            candidates.append(
                (cost + costs[row + 1][next_state], code, cost, next_state)
            )
        _, code, cost, next_state = min(candidates)
        if code != "D":
            turns.append(
                (
                    code,
                    None if code == "I" else row,
                    None if code == "K" else _EXPECTED_ROLE[state],
                )
            )
        edit_codes.append(code)
        row = row + (code != "I")
        total_cost = total_cost + cost
        state = next_state
    return Path(total_cost, "".join(edit_codes), turns, state)
