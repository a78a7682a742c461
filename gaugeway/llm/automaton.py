"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state with a self-loop for every base token. Each merge (u, v)
adds an arc uv wherever u followed by v could be read, and redirects the arcs labelled u to a new
copy of their target state that has no arc for v.

All arcs with the same label share a target state, and the transition table is nearly full. It is
therefore stored as one target per label, plus the forbidden label ranges of each state.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from gaugeway.llm.lattice import PieceTrie
from gaugeway.llm.texts import sizes_to_offsets

# Token ids of a BPE merge rule: (left, right, merged).
Merge = tuple[int, int, int]


class TokenAutomaton:
    """A BPE tokenization DFA over token ids below ``size``, built from merges in priority order.

    Tokens that are not produced by any merge form the base alphabet.
    """

    def __init__(self, size: int, merges: Sequence[Merge]):
        base_tokens = _base_tokens(size, merges)
        labels, range_ends = _assign_token_labels(size, base_tokens, merges)
        token_symbols = {token: (token,) for token in base_tokens}
        # Each state is represented as an array of its forbidden label ranges.
        start_state = np.empty((0, 2), np.int32)
        target_states = dict.fromkeys(base_tokens, start_state)
        for left, right, merged in merges:
            if (
                left in target_states
                and right in target_states
                and _has_arc(target_states[left], labels[right])
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                target_states[merged] = target_states[right]
                forbidden_range = np.array(
                    [[labels[right], range_ends[right]]], np.int32
                )
                target_states[left] = np.concatenate(
                    [target_states[left], forbidden_range]
                )
            range_ends[left] = labels[merged]

        # State 0 is the start state. In the flattened table, state i's row starts at i * size.
        restricted_tokens = [
            token for token, state in target_states.items() if len(state)
        ]
        index_dtype = np.min_scalar_type((len(restricted_tokens) + 1) * size)
        self._labels = np.array(labels, index_dtype)
        self._target_rows = np.zeros(size, index_dtype)
        self._target_rows[restricted_tokens] = (
            np.arange(1, len(restricted_tokens) + 1) * size
        )
        gaps = [
            self._target_rows[t]
            + _range_union_boundaries(target_states[t]).astype(index_dtype)
            for t in restricted_tokens
        ]
        self._gaps = np.concatenate([np.empty(0, index_dtype), *gaps])
        self._trie = PieceTrie(token_symbols, size)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE tokenization of a single word.

        Assumes that BPE can produce each individual token.
        """
        tokens = np.asarray(tokens, int)
        return bool(self._have_arcs(self._target_rows[tokens[:-1]], tokens[1:]).all())

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the non-empty words delimited by ``offsets``; return tokens and token offsets.

        Every prefix of a word has exactly one accepting path. Among the tokens that end at a
        given symbol, exactly one therefore has an arc from the state at its start position.
        """
        lattice = self._trie.lattice(symbols, offsets)
        state_rows = np.zeros(lattice.nodes, self._target_rows.dtype)
        backpointers = np.zeros(lattice.nodes, np.int64)
        for nodes, edges in lattice.levels():
            is_allowed = self._have_arcs(
                state_rows[lattice.sources[edges]], lattice.pieces[edges]
            )
            backpointers[nodes] = edges.start + np.flatnonzero(is_allowed)
            state_rows[nodes] = self._target_rows[lattice.pieces[backpointers[nodes]]]

        backtrack_steps = []
        token_counts = np.zeros(len(offsets) - 1, np.int64)
        word_indices = np.arange(len(token_counts))
        nodes = lattice.word_ends
        while len(word_indices):
            token_counts[word_indices] += 1
            backtrack_steps.append((word_indices, lattice.pieces[backpointers[nodes]]))
            nodes = lattice.sources[backpointers[nodes]]
            word_indices = word_indices[nodes > 0]
            nodes = nodes[nodes > 0]
        token_offsets = sizes_to_offsets(token_counts)
        tokens = np.empty(token_offsets[-1], np.int32)
        for offset_from_end, (word_indices, step_tokens) in enumerate(
            backtrack_steps, 1
        ):
            tokens[token_offsets[word_indices + 1] - offset_from_end] = step_tokens
        return tokens, token_offsets

    def _have_arcs(self, state_rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._gaps, state_rows + self._labels[tokens], "right") % 2
            == 0
        )


def _base_tokens(size: int, merges: Sequence[Merge]) -> list[int]:
    merge_ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    for rank, (left, right, merged) in enumerate(merges):
        if (
            merge_ranks[merged] != rank
            or max(merge_ranks.get(left, -1), merge_ranks.get(right, -1)) >= rank
        ):
            raise ValueError(f"merge {rank} must make a new token from earlier ones")
    return [token for token in range(size) if token not in merge_ranks]


def _assign_token_labels(
    size: int, base_tokens: list[int], merges: Sequence[Merge]
) -> tuple[list, list]:
    """Return each token's label and the exclusive end of its subtree's label range.

    A token's subtree holds the tokens built by extending it to the right. A state that forbids v
    also forbids all later tokens in v's subtree. Numbering these directly after v, latest first,
    means that each merge forbids a single contiguous range.
    """
    subtree_sizes = defaultdict(lambda: 1)
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    labels, next_label = [0] * size, 0
    for token in base_tokens:
        labels[token], next_label = next_label, next_label + subtree_sizes[token]
    unassigned_ends = {
        token: labels[token] + subtree_sizes[token] for token in base_tokens
    }
    for left, _, merged in merges:
        unassigned_ends[merged] = unassigned_ends[left]
        unassigned_ends[left] = labels[merged] = (
            unassigned_ends[left] - subtree_sizes[merged]
        )
    return labels, [labels[token] + subtree_sizes[token] for token in range(size)]


def _has_arc(state: np.ndarray, label: int) -> bool:
    return not ((state[:, 0] <= label) & (label < state[:, 1])).any()


def _range_union_boundaries(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges and return their alternating starts and ends."""
    starts = np.sort(ranges[:, 0])
    ends = np.sort(ranges[:, 1])
    has_gap = starts[1:] > ends[:-1]
    return np.sort(
        np.concatenate([starts[:1], starts[1:][has_gap], ends[:-1][has_gap], ends[-1:]])
    )
