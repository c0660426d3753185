"""Find the minimum-cost edits that make a conversation's role sequence valid, using bidirectional Dijkstra.

Valid sequences match `(s?(ua)+)?` over the initials of system, user and assistant. A lattice node is the number
of rows consumed and a state of that pattern's automaton. An edge keeps a row, changes its role, deletes it or
inserts one. A path's edit script is the string of its edit codes (K, R, D, I).

Each row is encoded as one symbol: its role's initial or `o` for any other role, uppercased if its text is
truncated, or `x` if it must be deleted. `$` ends the conversation and returns to the start state.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import product
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"

Node = tuple[int, int]
# A path through a segment of rows: (entry state, exit state, cost).
Transition = tuple[int, int, int]


class EditCosts(NamedTuple):
    """Positive integer cost of each edit. Keeping a row is free, but retaining a truncated row adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Move(NamedTuple):
    """An edge of the lattice. `role` is the role it assigns to a row, if any."""

    edit: str
    source: int
    target: int
    cost: int
    role: str | None = None


def find_min_cost_edits(
    symbols: str, entry: int, leave: int, costs: EditCosts
) -> tuple[float, str]:
    """Return the minimum cost and edit script for consuming `symbols` between two states, with ties in ASCII order.

    The search continues while the two heap minimums sum to at most the best known cost. After that, every shortest
    path has an edge from a forward-settled node to a backward-settled one. The cost is inf if no path exists.
    """
    forward = _ForwardSearch(symbols, costs, (0, entry))
    backward = _BackwardSearch(symbols, costs, (len(symbols), leave))
    best = (inf, "")
    while (
        forward.heap
        and backward.heap
        and forward.heap[0][0] + backward.heap[0][0] <= best[0]
    ):
        active, opposite = (
            (forward, backward)
            if len(forward.settled) <= len(backward.settled)
            else (backward, forward)
        )
        for node, cost, script in active.settle_nearest():
            if node in opposite.settled:
                remaining_cost, remaining_script = opposite.settled[node]
                best = min(
                    best, (cost + remaining_cost, active.join(script, remaining_script))
                )
    return best


@lru_cache(maxsize=1024)
def cheapest_moves(
    symbols: str, entry: int, leave: int, costs: EditCosts
) -> tuple[Move, ...]:
    """Return the moves for `find_min_cost_edits`, excluding the end move. The edit script determines the roles."""
    path, position, state = [], 0, entry
    for edit in find_min_cost_edits(symbols, entry, leave, costs)[1].removesuffix(END):
        path.append(
            next(
                move
                for move in _outgoing_moves(symbols[position], costs)
                if move[:2] == (edit, state)
            )
        )
        position, state = position + (edit != "I"), path[-1].target
    return tuple(path)


def passages(symbols: str, costs: EditCosts) -> list[Transition]:
    """Return a segment's minimum-cost transition for each reachable pair of states, sorted by edit script.

    Inserts belong to the following row, so none of a segment's scripts is a prefix of another. Full scripts can
    therefore be compared by the ranks of their parts in these lists.
    """
    paths = (
        (*find_min_cost_edits(symbols, *endpoints, costs), endpoints)
        for endpoints in product(STATES, STATES)
    )
    return [
        (*endpoints, cost)
        for cost, _, endpoints in sorted(paths, key=lambda path: path[1])
        if cost < inf
    ]


def compose_transitions(
    segments: Sequence[Sequence[Transition]],
) -> dict[Transition, tuple[int, ...]]:
    """Compose the transitions of consecutive segments (see `passages`), mapping each result to its boundary states."""
    best = {(state, state): (0, (), (state,)) for state in STATES}
    for segment in segments:
        extended = {}
        for ((first, last), (total_cost, ranks, states)), (
            rank,
            (entry, leave, cost),
        ) in product(best.items(), enumerate(segment)):
            if entry == last:
                candidate = (total_cost + cost, (*ranks, rank), (*states, leave))
                extended[first, leave] = min(
                    candidate, extended.get((first, leave), candidate)
                )
        best = extended
    return {
        (*ends, cost): states
        for ends, (cost, _, states) in sorted(best.items(), key=lambda item: item[1][1])
    }


@cache
def _outgoing_moves(symbol: str, costs: EditCosts) -> tuple[Move, ...]:
    """Return the outgoing edges of every state when `symbol` is the next input."""
    moves = []
    penalty = costs.truncated * symbol.isupper()
    for state in STATES:
        role, target = (
            ("assistant", AFTER_ASSISTANT)
            if state == AFTER_USER
            else ("user", AFTER_USER)
        )
        moves.append(Move("I", state, target, costs.insert, role))
        if symbol == END:
            moves += [Move(END, state, START, 0)] * (state in (START, AFTER_ASSISTANT))
            continue
        moves.append(Move("D", state, state, costs.delete))
        if symbol != UNUSABLE:
            moves.append(Move("R", state, target, costs.rerole + penalty, role))
        if symbol.lower() == role[0]:
            moves.append(Move("K", state, target, penalty))
    if symbol.lower() == "s":
        moves.append(Move("K", START, AFTER_SYSTEM, penalty))
    return tuple(moves)


class _ForwardSearch:
    """Dijkstra search from the start node. A label is a cost and the smallest edit script with that cost."""

    def __init__(self, symbols: str, costs: EditCosts, root: Node):
        self.moves = [*(_outgoing_moves(symbol, costs) for symbol in symbols), ()]
        self.origin = root[0]
        self.heap = [(0, 0, "", root)]
        self.settled: dict[Node, tuple[int, str]] = {}

    def settle_nearest(self) -> Iterator[tuple[Node, int, str]]:
        """Settle the node at the top of the heap and yield tentative labels for its neighbours."""
        cost, _, script, node = heapq.heappop(self.heap)
        if node in self.settled:
            return
        self.settled[node] = cost, script
        for neighbour, move in self.edges(node):
            new_cost = cost + move.cost
            new_script = self.join(script, move.edit)
            if neighbour not in self.settled:
                # Zero-cost edges lead away from the origin, so all tied labels are queued before a node is settled.
                heapq.heappush(
                    self.heap,
                    (new_cost, abs(neighbour[0] - self.origin), new_script, neighbour),
                )
            yield neighbour, new_cost, new_script

    def edges(self, node: Node) -> list[tuple[Node, Move]]:
        """Return a node's (neighbour, move) pairs in the search direction."""
        pos, state = node
        return [
            ((pos + (move.edit != "I"), move.target), move)
            for move in self.moves[pos]
            if move.source == state
        ]

    @staticmethod
    def join(script: str, extension: str) -> str:
        """Extend an edit script in the search direction."""
        return script + extension


class _BackwardSearch(_ForwardSearch):
    """Dijkstra search from the end node over reversed edges."""

    def edges(self, node: Node) -> list[tuple[Node, Move]]:
        pos, state = node
        inserts = [(pos, move) for move in self.moves[pos] if move.edit == "I"]
        non_inserts = (
            [(pos - 1, move) for move in self.moves[pos - 1] if move.edit != "I"]
            if pos
            else []
        )
        return [
            ((prev_pos, move.source), move)
            for prev_pos, move in inserts + non_inserts
            if move.target == state
        ]

    @staticmethod
    def join(script: str, extension: str) -> str:
        return extension + script
