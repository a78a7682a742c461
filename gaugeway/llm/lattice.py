"""Batched lattices representing every segmentation of words into vocabulary pieces."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from gaugeway.llm.texts import sizes_to_offsets, positions_in_segments

# Approximate limit on the total number of symbols in the words batched into one lattice.
MAX_LATTICE_SYMBOLS = 1 << 16


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice for a batch of words.

    Node 0 is the shared start node, every other node follows one symbol, and each edge is a
    piece. Nodes are ordered by depth within their word, and edges by target node, so each
    dynamic programming step advances all words by one symbol in a single vectorized operation.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    first_edges: np.ndarray
    first_nodes: np.ndarray
    word_ends: np.ndarray

    @property
    def nodes(self) -> int:
        return int(self.first_nodes[-1])

    def levels(self) -> Iterator[tuple[slice, slice]]:
        """Iterate over depths, giving the slices of each depth's nodes and their incoming edges."""
        nodes = self.first_nodes.tolist()
        edges = self.first_edges[self.first_nodes].tolist()
        return zip(map(slice, nodes, nodes[1:]), map(slice, edges, edges[1:]))

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning the log total weight of the paths to each node."""
        log_alpha = np.zeros(self.nodes)
        edge_log_weights = log_weights[self.pieces]
        for nodes, edges in self.levels():
            path_scores = log_alpha[self.sources[edges]] + edge_log_weights[edges]
            log_alpha[nodes] = np.logaddexp.reduceat(
                path_scores, self.first_edges[nodes] - edges.start
            )
        return log_alpha

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log total weight of all segmentations of each word."""
        return self.forward(log_weights)[self.word_ends]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count when segmentations are sampled by their weights."""
        log_alpha = self.forward(log_weights)
        edge_flows = np.exp(
            log_alpha[self.sources] + log_weights[self.pieces] - log_alpha[self.targets]
        )
        node_flows = np.zeros(self.nodes)
        node_flows[self.word_ends] = word_counts
        for _, edges in reversed(list(self.levels())):
            edge_flows[edges] *= node_flows[self.targets[edges]]
            np.add.at(node_flows, self.sources[edges], edge_flows[edges])
        return np.bincount(self.pieces, edge_flows, len(log_weights))


class PieceTrie:
    """Finds the pieces that end at each symbol. Every individual symbol must itself be a piece."""

    def __init__(
        self, symbols_by_piece: Mapping[int, Sequence[int]], alphabet_size: int
    ):
        arcs: dict[int, int] = {}
        piece_by_node = {}
        for piece, symbols in symbols_by_piece.items():
            node = -1
            for symbol in reversed(symbols):
                node = arcs.setdefault(node * alphabet_size + symbol, len(arcs))
            piece_by_node[node] = piece
        self._alphabet = alphabet_size
        self._arcs = pd.Index(np.fromiter(arcs, np.int64))
        self._pieces = np.full(len(arcs), -1, np.int32)
        self._pieces[list(piece_by_node)] = list(piece_by_node.values())

    def lattice(self, symbols: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice for the words delimited by ``offsets``. Words must be non-empty."""
        depths = positions_in_segments(offsets)
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        node_after = np.empty_like(depth_order)
        node_after[depth_order] = np.arange(1, len(symbols) + 1)
        node_before = np.where(depths > 0, np.roll(node_after, 1), 0)

        edge_batches = []
        positions = depth_order
        targets = node_after[depth_order]
        states = np.full(len(symbols), -1)
        while len(positions):
            states = self._arcs.get_indexer(
                states * self._alphabet + symbols[positions]
            )
            pieces = self._pieces[states]
            sources = node_before[positions]
            matched = np.flatnonzero((states >= 0) & (pieces >= 0))
            edge_batches.append((sources[matched], targets[matched], pieces[matched]))
            active = np.flatnonzero((states >= 0) & (sources > 0))
            positions = positions[active] - 1
            targets = targets[active]
            states = states[active]

        sources, targets, pieces = map(np.concatenate, zip(*edge_batches))
        order = np.argsort(targets, kind="stable")
        return Lattice(
            sources[order],
            targets[order],
            pieces[order],
            first_edges=sizes_to_offsets(np.bincount(targets)),
            first_nodes=sizes_to_offsets(np.bincount(depths)) + 1,
            word_ends=node_after[offsets[1:] - 1],
        )
