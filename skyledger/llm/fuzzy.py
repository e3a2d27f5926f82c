"""Vectorized fuzzy matching of words against a lexicon.

A word's Levenshtein automaton accepts all strings within a given edit distance of it. When intersected with the
lexicon's trie, its states are (trie node, edit count) pairs (Schulz and Mihov, "Fast string correction with
Levenshtein automata", 2002). All words advance one character at a time, words with a common prefix share their
states, and a word is pruned as soon as it has no active states.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    flatten_bytes,
    mark_run_starts,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Minimum term lengths, in characters, at which one and two edits are allowed.
EDIT_LENGTHS = (4, 10)

# Parallel arrays holding each state's word prefix id, trie node and edit count.
States = tuple[np.ndarray, np.ndarray, np.ndarray]


class Trie:
    """An array-backed character trie of distinct terms, with each node's children stored contiguously."""

    def __init__(
        self, terms: Sequence[str], edit_lengths: Sequence[int] = EDIT_LENGTHS
    ):
        prefixes = sorted(
            {"", *(term[:end] for term in terms for end in range(1, len(term) + 1))}
        )
        prefixes.sort(key=len)
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self.max_edits = len(edit_lengths)
        self.character = np.array([ord(prefix[-1:] or "\0") for prefix in prefixes])
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self.child_count = np.bincount(parents, minlength=len(prefixes))
        self.first_child = 1 + lengths_to_offsets(self.child_count)[:-1]
        self.term = np.full(len(prefixes), -1)
        self.allowed = np.searchsorted(
            edit_lengths, [len(prefix) for prefix in prefixes], "right"
        )
        # Maximum edit distance allowed by any term in each node's subtree.
        self.budget = np.zeros(len(prefixes), np.int64)
        for term_id, term in enumerate(terms):
            self.term[node_by_prefix[term]] = term_id
            path = [node_by_prefix[term[:end]] for end in range(len(term) + 1)]
            self.budget[path] = np.maximum(
                self.budget[path], self.allowed[node_by_prefix[term]]
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word indices, term indices and edit distances of all pairs within the term's edit limit."""
        text = flatten_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        active_words = np.arange(len(words))
        prefix_ids = np.zeros(len(words), np.int64)
        n_prefixes = 1
        states = self._settle([(np.zeros(1, np.int64),) * 3])
        matches = [np.empty((3, 0), np.int64)]
        depth = 0
        while len(active_words):
            state_prefix_ids, nodes, edits = states
            state_counts = np.bincount(state_prefix_ids, minlength=n_prefixes)
            state_offsets = lengths_to_offsets(state_counts)

            at_end = offsets[active_words] + depth == offsets[active_words + 1]
            end_states = concat_ranges(
                state_offsets[prefix_ids[at_end]], state_counts[prefix_ids[at_end]]
            )
            is_accepting = (self.term[nodes[end_states]] >= 0) & (
                edits[end_states] <= self.allowed[nodes[end_states]]
            )
            word_ids = np.repeat(active_words[at_end], state_counts[prefix_ids[at_end]])
            matches.append(
                np.stack([word_ids, self.term[nodes[end_states]], edits[end_states]])[
                    :, is_accepting
                ]
            )

            is_active = ~at_end & (state_counts[prefix_ids] > 0)
            active_words = active_words[is_active]
            prefix_ids = prefix_ids[is_active]
            next_chars = code_points[offsets[active_words] + depth]
            unique_idx, next_prefix_ids = distinct((prefix_ids << 21) | next_chars)
            parent_states = concat_ranges(
                state_offsets[prefix_ids[unique_idx]],
                state_counts[prefix_ids[unique_idx]],
            )
            states = self._step(
                (
                    parent_indices(state_counts[prefix_ids[unique_idx]]),
                    nodes[parent_states],
                    edits[parent_states],
                ),
                next_chars[unique_idx],
            )
            prefix_ids = next_prefix_ids
            n_prefixes = len(unique_idx)
            depth = depth + 1
        return tuple(np.concatenate(matches, axis=1))

    def _step(self, states: States, next_chars: np.ndarray) -> States:
        """Consume one character, either as an insertion or as a match or substitution at a child node."""
        prefix_ids, children, edits = self._children(states)
        insertions = (states[0], states[1], states[2] + 1)
        return self._settle(
            [
                insertions,
                (
                    prefix_ids,
                    children,
                    edits + (self.character[children] != next_chars[prefix_ids]),
                ),
            ]
        )

    def _children(self, states: States) -> States:
        prefix_ids, nodes, edits = states
        counts = self.child_count[nodes]
        return (
            np.repeat(prefix_ids, counts),
            concat_ranges(self.first_child[nodes], counts),
            np.repeat(edits, counts),
        )

    def _within(self, states: States, spare: int = 0) -> States:
        within_budget = np.flatnonzero(states[2] + spare <= self.budget[states[1]])
        return tuple(values[within_budget] for values in states)

    def _settle(self, candidates: list[States]) -> States:
        """Add states reachable by deletions and keep the lowest-cost state per prefix and node, sorted by prefix."""
        layers = [tuple(map(np.concatenate, zip(*map(self._within, candidates))))]
        for _ in range(self.max_edits):
            prefix_ids, children, edits = self._children(
                self._within(layers[-1], spare=1)
            )
            layers.append(self._within((prefix_ids, children, edits + 1)))
        prefix_ids, nodes, edits = map(np.concatenate, zip(*layers))
        state_keys, edits = np.divmod(
            np.sort(((prefix_ids << 24) | nodes) * (self.max_edits + 1) + edits),
            self.max_edits + 1,
        )
        min_cost_idx = np.flatnonzero(mark_run_starts(state_keys))
        return (
            state_keys[min_cost_idx] >> 24,
            state_keys[min_cost_idx] & 0xFFFFFF,
            edits[min_cost_idx],
        )


class ShardedTrie:
    """Terms sharded into tries of at most ``size`` terms, which bounds the states held in memory during matching."""

    def __init__(self, terms: Sequence[str], size: int = 2_000):
        self.shards = {
            offset: Trie(terms[offset : offset + size])
            for offset in range(0, len(terms) or 1, size)
        }

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run `Trie.match` on every shard and combine the results."""
        matches = [
            np.stack(trie.match(words)) + [[0], [offset], [0]]
            for offset, trie in self.shards.items()
        ]
        return tuple(np.concatenate(matches, axis=1))
