"""Partition documents into balanced shards that co-locate linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents start evenly
distributed. In each iteration they propose a move to the shard that holds most of their
neighbours, and a quota per shard pair accepts as many moves as the capacities allow. Unlinked
documents never affect the edge cut, so they skip the iterations and balance the shards at the end.

Only aggregates per shard and per shard pair are collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.graph.model import lot, expand_edge_pairs, to_undirected
from gaugeway.llm.layout import find_range_index, with_prefix_sum
from gaugeway.operators.joins import lookup_join, prepared_join
from gaugeway.plans.reuse import StateCheckpointer, materialize, materialize_with


@dataclass(frozen=True)
class _ShardCapacity:
    """Bounds on a shard's final size, and the total size of unlinked documents (``filler``)."""

    low: float
    high: float
    filler: int

    def quotas(self, demand: np.ndarray, loads: np.ndarray) -> np.ndarray:
        """Return the size allowed to move from each source shard (row) to each target (column).

        Opposite flows cancel out and are always allowed. The net flow must leave no shard above
        ``high``, and no larger total deficit below ``low`` than ``filler`` can cover. Either of
        two rules ensures this: cap outflow at the excess over ``low``, or inflow at the deficit.
        """
        swapped = np.minimum(demand, demand.T)
        net_demand = demand - swapped
        deficit = (self.low - loads).clip(0)
        headroom = (self.high - loads).clip(0)
        spare_filler = max(self.filler - deficit.sum(), 0) / len(loads)

        def cap_flows(max_out: np.ndarray, max_in: np.ndarray) -> np.ndarray:
            ratios = max_out / net_demand.sum(axis=1).clip(1), max_in / net_demand.sum(
                axis=0
            ).clip(1)
            return swapped + net_demand * np.minimum.outer(*ratios).clip(max=1)

        outflow_capped = cap_flows((loads - self.low).clip(0) + spare_filler, headroom)
        return max(
            outflow_capped,
            cap_flows(loads, np.minimum(deficit + spare_filler, headroom)),
            key=np.sum,
        )


def shard_documents(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    slack: float = 0.01,
    iterations: int = 12,
) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, in pseudo-random order.

    ``links`` holds pairs of document ids as ``src`` and ``dst``. By default every document is
    linked to the lowest id with identical text. A document's ``size`` is its UTF-8 byte length
    plus 1, and ``text_crc32`` is the checksum of those bytes; null text is treated as empty. Final
    shard sizes are within ``slack`` of the mean, give or take a few documents, so a linked group
    larger than a shard is split.

    All rows are returned. Rows with the same id, or with a null id, share a shard. Links to
    unknown ids are ignored, and ties are broken by id hashes, so the result is deterministic.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = materialize(
        docs.select(
            "doc_id",
            (F.length(text_bytes).cast("long") + 1).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.sha2(text_bytes, 224)).alias("digest"),
        )
    )
    vertices = doc_stats.groupBy(F.col("doc_id").alias("id")).agg(
        F.sum("size").alias("size")
    )
    links = _link_exact_duplicates(doc_stats) if links is None else links
    assignments = balanced_partition(vertices, links, shards, slack, iterations)
    sharded = doc_stats.join(assignments, F.col("doc_id").eqNullSafe(F.col("id")))
    sharded = sharded.drop("id", "digest").withColumn("lot", lot("doc_id", -2))
    return with_prefix_sum(materialize(sharded), F.lit(1), "slot", ["shard"]).drop(
        "lot"
    )


def balanced_partition(
    vertices: DataFrame, links: DataFrame, shards: int, slack: float, iterations: int
) -> DataFrame:
    """Assign each distinct ``id`` a ``shard``, balancing ``size`` in at most ``iterations``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    edges = materialize(
        expand_edge_pairs(to_undirected(links), ("src", "dst"), ("dst", "src"))
    )
    linked_ids = (
        edges.select(F.col("src").alias("id"))
        .distinct()
        .withColumn("linked", F.lit(True))
    )
    is_unlinked = F.col("linked").isNull()
    flagged, size_stats = materialize_with(
        vertices.join(linked_ids, "id", "left"),
        total=F.zeroifnull(F.sum("size")),
        free=F.zeroifnull(F.sum(F.when(is_unlinked, F.col("size")))),
        mean=F.zeroifnull(F.avg("size")),
    )
    target_size = size_stats["total"] / shards
    capacity = _ShardCapacity(
        (1 - slack) * target_size, (1 + slack) * target_size, size_stats["free"]
    )
    initial_state = _fill_smallest_shards(
        flagged.filter(~is_unlinked), np.zeros(shards)
    )
    assignments = _propagate_shard_labels(
        initial_state, edges, shards, capacity, iterations
    )
    # Assign small documents last to even out the imbalance left by the large ones.
    is_large = F.col("size") > size_stats["mean"]
    for size_filter in (is_large, ~is_large):
        batch = _fill_smallest_shards(
            flagged.filter(is_unlinked & size_filter),
            _compute_shard_loads(assignments, shards),
        )
        assignments = assignments.union(materialize(batch))
    return assignments.select("id", "shard")


def _link_exact_duplicates(doc_stats: DataFrame) -> DataFrame:
    groups = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("copies")
    )
    members = doc_stats.select("digest", F.col("doc_id").alias("src"))
    return lookup_join(members, groups.filter("copies > 1"), ["digest"])


def _propagate_shard_labels(
    initial_state: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: _ShardCapacity,
    iterations: int,
) -> DataFrame:
    state_checkpointer = StateCheckpointer()
    move_checkpointer = StateCheckpointer()
    state, _ = state_checkpointer.advance(initial_state)
    with prepared_join(edges, ["dst"]) as join_edges:
        for iteration in range(iterations):
            proposals, metrics = move_checkpointer.advance(
                _propose_moves(state, join_edges), rows=F.count("*")
            )
            if not metrics["rows"]:
                break
            candidates, _ = move_checkpointer.advance(
                _resolve_move_conflicts(proposals, join_edges, iteration)
            )
            moves = _apply_move_quotas(
                candidates, capacity, _compute_shard_loads(state, shards)
            ).select("id", "target")
            next_state = state.join(moves, "id", "left")
            next_state = next_state.withColumn("shard", F.coalesce("target", "shard"))
            state, metrics = state_checkpointer.advance(
                next_state, moves=F.count("target")
            )
            state = state.drop("target")
            if not metrics["moves"]:
                break
    return state


def _propose_moves(
    state: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the vertices that have more neighbours in a ``target`` shard than in their own."""
    neighbour_shards = join_edges(state.selectExpr("id AS dst", "shard AS target"))
    best_target = F.max_by("target", F.struct("count", F.xxhash64("id", "target")))
    counts_by_shard = F.map_from_entries(F.collect_list(F.struct("target", "count")))
    targets = (
        neighbour_shards.groupBy(F.col("src").alias("id"), "target")
        .count()
        .groupBy("id")
        .agg(best_target.alias("target"), counts_by_shard.alias("pulls"))
    )
    gain = F.expr("pulls[target] - zeroifnull(try_element_at(pulls, shard))")
    return (
        state.join(targets, "id")
        .withColumn("gain", gain)
        .filter("gain > 0")
        .drop("pulls")
    )


def _resolve_move_conflicts(
    proposals: DataFrame, join_edges: Callable[[DataFrame], DataFrame], seed: int
) -> DataFrame:
    """Keep the proposals whose random key (``lot``) is lower than that of any proposing neighbour.

    Neighbours then never move in the same iteration, so every move reduces the cut by its gain.
    """
    keyed = proposals.withColumn("lot", lot("id", seed))
    conflicts = join_edges(keyed.selectExpr("id AS dst", "lot"))
    conflicts = conflicts.groupBy(F.col("src").alias("id")).agg(
        F.min("lot").alias("rival")
    )
    return (
        keyed.join(conflicts, "id", "left")
        .filter("rival IS NULL OR lot < rival")
        .drop("rival")
    )


def _apply_move_quotas(
    candidates: DataFrame, capacity: _ShardCapacity, loads: np.ndarray
) -> DataFrame:
    """Keep the moves that fit their shard pair's quota, prioritising higher gain per byte."""
    demand = np.zeros((len(loads), len(loads)))
    shard, target, requested = (
        candidates.groupBy("shard", "target").sum("size").toArrow().columns
    )
    pairs = shard.to_numpy(), target.to_numpy()
    demand[pairs] = requested.to_numpy()
    allowed = capacity.quotas(demand, loads)
    if (allowed >= demand).all():
        return candidates
    quotas = pa.table({"shard": shard, "target": target, "quota": allowed[pairs]})
    ranked = candidates.withColumn(
        "cost", F.floor(F.log2(F.col("size") / F.col("gain")))
    )
    cumulative = with_prefix_sum(
        ranked, F.col("size"), "ahead", ["shard", "target"], ["cost"]
    )
    cumulative = cumulative.join(
        candidates.sparkSession.createDataFrame(quotas), ["shard", "target"]
    )
    return cumulative.filter("ahead + size <= quota")


def _fill_smallest_shards(vertices: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign vertices in random order so that the least loaded shards reach an equal load."""
    total_size = vertices.agg(F.zeroifnull(F.sum("size"))).first()[0]
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = (
        np.cumsum(np.maximum(target_load - loads, 0))[:-1].round().astype(int).tolist()
    )
    keyed = vertices.select("id", "size", lot("id", -1).alias("lot"))
    cumulative = with_prefix_sum(keyed, F.col("size"), "ahead")
    midpoints = cumulative.withColumn("middle", F.col("ahead") + F.col("size") / 2)
    return midpoints.select(
        "id", "size", find_range_index("middle", bounds).alias("shard")
    )


def _compute_shard_loads(assignments: DataFrame, shards: int) -> np.ndarray:
    size_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return np.array([size_by_shard.get(shard, 0) for shard in range(shards)], float)
