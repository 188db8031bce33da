"""Streaming Viterbi search for the minimum-cost edits that make conversation roles alternate.

A valid conversation is either empty or an optional system turn followed by user/assistant turn
pairs, which is modelled as a four-state automaton. The search keeps one survivor path per state,
stored as the leaves of a backpointer tree. Unreferenced nodes are pruned, and the prefix shared
by all survivors is final and is emitted. The tree therefore holds only the rows that are still
undecided.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

STATES = OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Sentinel end state that marks the end of the conversation.
CLOSED = -1

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Indexed by state: (initial of the expected role, next state).
_EXPECTED_TRANSITIONS = (
    ("u", AFTER_USER),
    ("u", AFTER_USER),
    ("a", AFTER_ASSISTANT),
    ("u", AFTER_USER),
)
# Indexed by state: number of turns still required to complete the conversation.
_TURNS_TO_COMPLETE = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but any retained truncated row adds a penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated row at least 0"
            )

    @property
    def margin(self) -> int:
        """Upper bound on the extra cost of continuing from one state rather than another."""
        return 2 * self.insert + self.delete


class Move(NamedTuple):
    """A transition from ``source`` to ``target``, with its edits and resulting role initials."""

    edits: str
    roles: str
    source: int
    target: int
    cost: int

    def then(self, edits: str, roles: str, target: int, cost: int) -> "Move":
        return Move(
            self.edits + edits,
            self.roles + roles,
            self.source,
            target,
            self.cost + cost,
        )


# Outgoing moves for each state, sorted by edit string.
MovesByState = Sequence[Sequence[Move]]


class _Node:
    """A backpointer tree node holding one move. ``children`` acts as its reference count."""

    __slots__ = ("children", "move", "parent")

    def __init__(self, parent: "_Node | None", move: Move | None) -> None:
        self.parent = parent
        self.move = move
        self.children = []
        if parent is not None:
            parent.children.append(self)


class ViterbiSearch:
    """Viterbi search that breaks cost ties by the lexicographically smallest edit sequence.

    Survivors are kept sorted by their full sequence of undecided edits. No survivor's sequence is
    a prefix of another's, so this order and the order of the next moves resolve every later tie
    exactly, regardless of how early two paths diverged.

    Args:
        margin: Pruning threshold. A survivor within this cost of the best path may still tie with
            it. Costlier survivors are pruned; otherwise the path that deletes every row would
            stay undecided indefinitely.

    Attributes:
        survivors: Maps each reachable state to the cost and last node of its path.
    """

    def __init__(self, start: int, margin: int) -> None:
        self._root = _Node(None, None)
        self._margin = margin
        self.survivors = {start: (0, self._root)}

    def step(self, moves_by_state: MovesByState) -> list[Move]:
        """Extend the survivors by one move and return the newly finalised moves."""
        best_by_target: dict[int, tuple[int, _Node, Move]] = {}
        for state, (cost, node) in self.survivors.items():
            for move in moves_by_state[state]:
                if (
                    move.target not in best_by_target
                    or cost + move.cost < best_by_target[move.target][0]
                ):
                    best_by_target.pop(move.target, None)
                    best_by_target[move.target] = (cost + move.cost, node, move)
        max_cost = min(cost for cost, _, _ in best_by_target.values()) + self._margin
        previous_survivors = self.survivors.values()
        self.survivors = {
            state: (cost, _Node(node, move))
            for state, (cost, node, move) in best_by_target.items()
            if cost <= max_cost
        }
        for _, node in previous_survivors:
            while not node.children:
                node.parent.children.remove(node)
                node = node.parent

        finalised_moves = []
        while len(self._root.children) == 1:
            self._root = self._root.children.pop()
            self._root.parent = None
            finalised_moves.append(self._root.move)
        return finalised_moves


@cache
def row_choices(
    costs: EditCosts, initial: str, fault: str | None, end: int | None
) -> MovesByState:
    """Return the cheapest move between each pair of states for one row, including any inserts.

    Args:
        initial: First letter of the row's role.
        end: Required state after the row, ``CLOSED`` to end the conversation, or None to allow
            any state.
    """

    def append_inserts(move: Move, n_turns: int) -> Move:
        for _ in range(n_turns):
            move = move.then(INSERT, *_EXPECTED_TRANSITIONS[move.target], costs.insert)
        return move

    def consume_row(move: Move) -> Iterable[Move]:
        yield move.then(DELETE, "-", move.target, costs.delete)
        if fault in (BLANK, DUPLICATE):
            return
        (expected_role, next_state), penalty = _EXPECTED_TRANSITIONS[
            move.target
        ], costs.truncated * (fault == TRUNCATED)
        yield move.then(REROLE, expected_role, next_state, costs.rerole + penalty)
        if initial == expected_role:
            yield move.then(KEEP, expected_role, next_state, penalty)
        if initial == "s" and move.target == OPENING:
            yield move.then(KEEP, initial, AFTER_SYSTEM, penalty)

    def find_best_moves(state: int) -> list[Move]:
        empty_move = Move("", "", state, state, 0)
        moves = [
            move
            for n_turns in range(3)
            for move in consume_row(append_inserts(empty_move, n_turns))
        ]
        if end == CLOSED:
            moves = [
                append_inserts(move, _TURNS_TO_COMPLETE[move.target])._replace(
                    target=CLOSED
                )
                for move in moves
            ]
        worst_first = sorted(
            moves, key=lambda move: (move.cost, move.edits), reverse=True
        )
        best_by_target = {
            move.target: move for move in worst_first if end in (None, move.target)
        }
        return sorted(best_by_target.values())

    return tuple(map(find_best_moves, STATES))
