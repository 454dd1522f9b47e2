"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with
a self-loop for each base symbol, and applies one gadget per merge ``(left, right)`` in rank order:

* wherever a ``left`` arc is followed by a ``right`` arc, add a ``merged`` arc spanning both;
* redirect ``left`` arcs to a clone of their target state that has no ``right`` arc.

All arcs with the same label share a target, so a state is fully described by its missing labels.
Labels are numbered so that each gadget removes one contiguous interval, including later merges. The
transition table therefore stores a few intervals per state instead of a cell per state and token.

Each word matches exactly one accepted path, whose labels are the word's tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tripcast.llm.words import counts_to_offsets

START_STATE = 0
NONE = -1

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class LabelTrie:
    """A trie over the labels' symbols, used to find candidate arcs at a position in a word.

    Edge ``i`` has the key ``node * alphabet + symbol`` and leads to node ``i + 1``.
    """

    alphabet: int
    edges: pd.Index
    node_tokens: np.ndarray
    lengths: np.ndarray
    next_shorter: np.ndarray

    @classmethod
    def of(
        cls, base_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
    ) -> LabelTrie:
        token_symbols = {token: (symbol,) for symbol, token in enumerate(base_tokens)}
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]

        edge_to_node: dict[int, int] = {}
        node_to_token: dict[int, int] = {}
        lengths = np.zeros(vocab_size, np.int64)
        next_shorter = np.full(vocab_size, NONE)
        for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
            node, prefix_token = 0, NONE
            for symbol in token_symbols[token]:
                prefix_token = node_to_token.get(node, prefix_token)
                node = edge_to_node.setdefault(
                    node * len(base_tokens) + symbol, len(edge_to_node) + 1
                )
            node_to_token[node], lengths[token], next_shorter[token] = (
                token,
                len(token_symbols[token]),
                prefix_token,
            )
        node_tokens = np.full(len(edge_to_node) + 1, NONE)
        node_tokens[list(node_to_token)] = list(node_to_token.values())
        return cls(
            len(base_tokens),
            pd.Index(list(edge_to_node)),
            node_tokens,
            lengths,
            next_shorter,
        )

    def longest(self, symbols: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the longest matching token at each position, without crossing word boundaries."""
        matches = np.full(len(symbols), NONE)
        positions = np.arange(len(symbols))
        nodes, depth = np.zeros_like(positions), 0
        while len(positions):
            nodes = (
                self.edges.get_indexer(
                    nodes * self.alphabet + symbols[positions + depth]
                )
                + 1
            )
            tokens = self.node_tokens[nodes]
            matches[positions[tokens != NONE]] = tokens[tokens != NONE]
            depth += 1
            is_active = (nodes > 0) & (positions + depth < word_ends[positions])
            positions = positions[is_active]
            nodes = nodes[is_active]
        return matches


@dataclass(frozen=True)
class Automaton:
    """A BPE DFA. ``gaps`` holds the bounds of empty ranges in its row-major transition table."""

    targets: np.ndarray
    columns: np.ndarray
    gaps: np.ndarray
    spellings: LabelTrie

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or ``NONE`` if there is no arc."""
        cell_indices = (states * len(self.columns) + self.columns[tokens]).astype(
            self.gaps.dtype
        )
        is_missing = np.searchsorted(self.gaps, cell_indices, "right") % 2 == 1
        return np.where(is_missing, NONE, self.targets[tokens])

    def encode(
        self, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning the tokens and per-word token offsets.

        The search is vectorized across words. Each follows the longest matching arc and backtracks
        at a dead end. At most one path reaches any position, so this runs in linear time.
        """
        lengths = self.spellings.lengths
        next_shorter = self.spellings.next_shorter
        candidates = self.spellings.longest(
            symbols, np.repeat(word_offsets[1:], np.diff(word_offsets))
        )
        states = np.full(len(symbols), START_STATE)
        backpointers = np.zeros(len(symbols), np.int64)
        on_path = np.zeros(len(symbols), bool)
        positions = word_offsets[:-1].copy()
        word_ends = word_offsets[1:]
        while len(positions):
            tokens = candidates[positions]
            next_states = np.where(
                tokens == NONE, NONE, self.step(states[positions], tokens)
            )
            positions = np.where(tokens == NONE, backpointers[positions], positions)
            can_advance = next_states != NONE
            on_path[positions] = can_advance
            candidates[positions[~can_advance]] = next_shorter[
                candidates[positions[~can_advance]]
            ]

            next_positions = positions + can_advance * lengths[tokens]
            is_active = next_positions < word_ends
            update_mask = can_advance & is_active
            states[next_positions[update_mask]] = next_states[update_mask]
            backpointers[next_positions[update_mask]] = positions[update_mask]
            positions = next_positions[is_active]
            word_ends = word_ends[is_active]
        return candidates[on_path], counts_to_offsets(on_path)[word_offsets]


def _assign_label_intervals(
    base_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Assign each token an interval covering its right extensions in rank order, then itself."""
    widths = [1] * vocab_size
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    starts = [0] * vocab_size
    next_free = [0] * vocab_size
    for token, start in zip(
        base_tokens,
        counts_to_offsets([widths[token] for token in base_tokens]).tolist(),
    ):
        starts[token] = next_free[token] = start
    for left, _, merged in merges:
        starts[merged] = next_free[merged] = next_free[left]
        next_free[left] += widths[merged]
    return starts, next_free


def _table_gaps(states: np.ndarray, gadgets: np.ndarray, vocab_size: int) -> np.ndarray:
    """Merge each state's own and inherited missing-label intervals into disjoint cell ranges."""
    index_dtype = np.min_scalar_type(len(states) * vocab_size)
    starts = [np.zeros(0, index_dtype)]
    ends = [np.zeros(0, index_dtype)]
    row_offsets = np.arange(len(states)) * vocab_size
    while (is_clone := states != START_STATE).any():
        row_offsets = row_offsets[is_clone]
        states, low, high = gadgets[states[is_clone] - 1].T
        starts.append((row_offsets + low).astype(index_dtype))
        ends.append((row_offsets + high).astype(index_dtype))
    starts = np.sort(np.concatenate(starts))
    ends = np.sort(np.concatenate(ends))
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]]).ravel()


def compile_merges(
    base_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> Automaton:
    """Compile ``(left, right, merged)`` token id triples into an automaton.

    All ids must be below ``vocab_size``. Symbol ``s`` has id ``base_tokens[s]``.
    """
    trie = LabelTrie.of(base_tokens, merges, vocab_size)
    pending_starts, columns = _assign_label_intervals(base_tokens, merges, vocab_size)
    targets = [START_STATE] * vocab_size
    gadgets: list[tuple[int, int, int]] = []

    def get_next_state(state: int, token: int) -> int:
        column = columns[token]
        while state > START_STATE:
            state, low, high = gadgets[state - 1]
            if low <= column < high:
                return NONE
        return NONE if state == NONE else targets[token]

    for left, right, merged in merges:
        targets[merged] = get_next_state(targets[left], right)
        if targets[merged] != NONE:
            # The cloned state has no arc for `right`, nor for later merges that extend it.
            gadgets.append((targets[left], pending_starts[right], columns[right] + 1))
            targets[left] = len(gadgets)
        pending_starts[left] = columns[merged] + 1
    reachable_states, renumbered_states = np.unique(
        [NONE, START_STATE, *targets], return_inverse=True
    )
    gaps = _table_gaps(reachable_states[1:], np.array(gadgets), vocab_size)
    return Automaton(renumbered_states[2:] - 1, np.array(columns), gaps, trie)
