"""In-memory connectivity algorithms for edge sets that fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugeway.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LABEL_SCHEMA = "id bigint, label bigint"


def lowest_connected(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Label each id with the minimum-hash id connected to it, per chunk of up to ``limit`` edges.

    Batches must contain ``src`` and ``dst`` and their hashes, ``src_lot`` and ``dst_lot``.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), limit):
            chunk = batch.slice(start, limit)
            if buffered_rows + len(chunk) > limit:
                yield _label_connected_components(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += len(chunk)
    if buffer:
        yield _label_connected_components(pa.Table.from_batches(buffer))


def label_cycles(edges: pa.Table) -> pa.Table:
    """Label each id with a representative of its strongly connected component.

    This is the NumPy version of the search that Spark runs on larger graphs. Vertices are ranked
    randomly. If a vertex's lowest-ranked ancestor is also its lowest-ranked descendant, the two
    share a component. An edge whose endpoints have different minimums cannot be on a cycle.
    """
    endpoint_ids = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    ids, edge_index = np.unique(endpoint_ids, return_inverse=True)
    labels = ids.copy()
    edge_index = edge_index.reshape(2, -1)
    rng = np.random.default_rng(0)
    ranks = np.empty(len(ids), int)
    while edge_index.size:
        vertex_by_rank = rng.permutation(np.unique(edge_index))
        ranks[vertex_by_rank] = np.arange(len(vertex_by_rank))
        src, dst = ranks[edge_index]
        upstream = _find_min_ancestors(src, dst, len(vertex_by_rank))
        downstream = _find_min_ancestors(dst, src, len(vertex_by_rank))
        is_resolved = upstream == downstream
        labels[vertex_by_rank[is_resolved]] = ids[vertex_by_rank[upstream[is_resolved]]]
        edge_index = edge_index[
            :,
            (upstream[src] == upstream[dst])
            & (downstream[src] == downstream[dst])
            & ~is_resolved[src],
        ]
    return pa.table({"id": ids, "label": labels})


def _label_connected_components(edges: pa.Table) -> pa.RecordBatch:
    ids = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    hashes = np.concatenate([edges["src_lot"].to_numpy(), edges["dst_lot"].to_numpy()])
    # Index vertices in hash order, so the minimum index corresponds to the minimum hash.
    _, first_seen, edge_index = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    ids = ids[first_seen]
    edge_index = edge_index.reshape(2, -1)
    parent = np.arange(len(ids))
    while edge_index.size:
        np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
        parent = _find_roots(parent)
        edge_index = parent[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    return pa.record_batch({"id": ids, "label": ids[parent]})


def _find_min_ancestors(
    src: np.ndarray, dst: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the minimum vertex that can reach each vertex, including itself.

    Pointer jumping keeps the number of iterations low on long chains.
    """
    min_ancestors = np.arange(num_vertices)
    while (min_ancestors[src] < min_ancestors[dst]).any():
        np.minimum.at(min_ancestors, dst, min_ancestors[src])
        min_ancestors = _find_roots(min_ancestors)
    return min_ancestors


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return parent
