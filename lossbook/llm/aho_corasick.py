"""A word-level Aho-Corasick automaton, held in flat arrays that can be saved and memory-mapped.

Each word ID is one symbol, so a ten-word pattern needs at most ten 17-byte states, compared with
about sixty nodes in a character trie (Aho and Corasick, "Efficient String Matching", 1975).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Symbols per lane. The input is split into lanes that advance together in vectorised steps.
_LANE = 128


@dataclass(frozen=True)
class Automaton:
    """Aho-Corasick automaton with states numbered breadth-first from the root (state 0).

    Symbol 0 is reserved and never occurs in a pattern.

    Attributes:
        firsts: The root's transition for each symbol: a child state, or the root itself.
        edges: The incoming edge of each state, encoded as ``parent * alphabet_size + symbol``.
            Sorted in ascending order.
        failures: The failure link of each state, i.e. the state of its longest proper suffix.
        outputs: For each state, the final state of the longest pattern that is a suffix of it, or 0.
        depths: The number of symbols on the path from the root to each state.
    """

    firsts: np.ndarray
    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton from slices of ``symbols``; also return each pattern's final state."""
        alphabet_size = int(symbols.max(initial=0)) + 1
        root = np.zeros(1, np.int32)
        depths = np.zeros(1, np.min_scalar_type(lengths.max(initial=0)))
        automaton = cls(
            np.zeros(alphabet_size, np.int32), np.zeros(1, np.int64), root, root, depths
        )
        states = np.zeros(len(starts), np.int64)
        for depth in range(1, lengths.max(initial=0) + 1):
            is_active = lengths >= depth
            edge_keys = (
                states[is_active] * alphabet_size
                + symbols[starts[is_active] + depth - 1]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            new_states = len(automaton.edges) + np.arange(len(edges))
            failures = automaton.advance(
                automaton.failures[edges // alphabet_size], edges % alphabet_size
            )
            outputs = automaton.outputs[failures]
            final_indices = edge_indices[lengths[is_active] == depth]
            states[is_active], outputs[final_indices] = (
                new_states[edge_indices],
                new_states[final_indices],
            )
            if depth == 1:
                automaton.firsts[edges] = new_states
            automaton = cls(
                automaton.firsts,
                np.append(automaton.edges, edges),
                np.append(automaton.failures, failures),
                np.append(automaton.outputs, outputs),
                np.append(automaton.depths, np.full(len(edges), depth, depths.dtype)),
            )
        return automaton, states

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, following failure links as needed."""
        next_states = self.firsts[symbols]
        pending = np.flatnonzero((states > 0) & (symbols > 0))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * len(self.firsts) + symbols[pending]
            children = self.edges.searchsorted(edge_keys, "right") - 1
            has_edge = self.edges[children] == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            states = self.failures[states] * ~has_edge
            pending = pending[states > 0]
            states = states[states > 0]
        return next_states

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the final state of the longest pattern ending at each position, or 0 if none.

        A state depends on at most as many symbols as the longest pattern has. Each lane starts
        from the root that many symbols early, so its state is correct when it reaches its own range.
        """
        overlap = int(self.depths[-1])
        padded = np.pad(symbols, (overlap, _LANE - len(symbols) % _LANE))
        symbols_by_step = np.ascontiguousarray(
            sliding_window_view(padded, overlap + _LANE)[::_LANE].T
        )
        states = np.zeros(
            (len(symbols_by_step) + 1, symbols_by_step.shape[1]), np.int32
        )
        for i, step_symbols in enumerate(symbols_by_step):
            states[i + 1] = self.advance(states[i], step_symbols)
        return self.outputs[states[overlap + 1 :].T.reshape(-1)[: len(symbols)]]

    def nested(self, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices into ``ends``, states) for the given matches and all their suffix matches."""
        indices = np.arange(len(ends))
        while len(indices):
            yield indices, ends
            ends = self.outputs[self.failures[ends]]
            indices, ends = indices[ends > 0], ends[ends > 0]
