"""Shortest path algorithms with no limit on the number of hops."""

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.graph.model import (
    degrees,
    lot,
    reverse_edges,
    to_undirected,
    join_vertex_attributes,
)
from gaugeway.operators.joins import fanout_join, prepared_join
from gaugeway.plans.reuse import (
    STEPS_PER_CHECKPOINT,
    StateCheckpointer,
    materialize,
    materialize_with,
)
from gaugeway.plans.sizing import get_shuffle_partitions

# A search that has not converged after this many checkpoints is likely traversing long chains.
STATES_BEFORE_SHORTCUTS = 8

# The frontier is considered sparse when it holds less than this fraction of the known paths.
THIN_FRONTIER = 0.02


def relax(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to each ``id``, with ties to fewest ``legs``.

    ``seeds`` must contain ``id``, ``origin`` and an initial ``cost``. ``edges`` must be
    materialized, with distinct ``src`` and ``dst`` pairs and a non-negative ``weight``. Edges are
    relaxed until no path improves, with no iteration limit.
    """

    def prepare_edge_join(edges_df):
        # Include the flag in the join key so that only improved vertices match any edges.
        return prepared_join(
            edges_df.withColumn("improved", F.lit(True)), ["src", "improved"], "left"
        )

    state = seeds.selectExpr(
        "id", "origin", "bigint(cost) AS cost", "0 AS legs", "true AS improved"
    )
    weighted_edges = edges.selectExpr(
        "src", "dst", "bigint(weight) AS weight", "1 AS hops"
    )
    checkpointer = StateCheckpointer()
    is_frontier_sparse = False
    with ExitStack() as exit_stack:
        join_edges = exit_stack.enter_context(prepare_edge_join(weighted_edges))
        for num_checkpoints in count(1):
            state = _advance_hops(state, join_edges, frontier_only=is_frontier_sparse)
            state, metrics = checkpointer.advance(
                state, improved=F.count_if("improved"), known=F.count("*")
            )
            if not metrics["improved"]:
                return state.drop("improved")
            is_frontier_sparse = metrics["improved"] < THIN_FRONTIER * metrics["known"]
            if num_checkpoints == STATES_BEFORE_SHORTCUTS:
                exit_stack.close()
                join_edges = exit_stack.enter_context(
                    prepare_edge_join(add_shortcut_edges(weighted_edges))
                )


def _advance_hops(
    state: DataFrame, follow: Callable[[DataFrame], DataFrame], frontier_only: bool
) -> DataFrame:
    """Run ``STEPS_PER_CHECKPOINT`` relaxation steps and return the next state to checkpoint.

    With ``frontier_only``, paths that did not improve are included only in the last step, which
    avoids shuffling them on every hop. Until then the frontier may revisit known vertices, which
    is cheap only while it is sparse. The resulting paths are the same either way.
    """
    is_deferred = ~F.col("improved") if frontier_only else F.lit(False)
    active_paths = state.filter(~is_deferred)
    for _ in range(STEPS_PER_CHECKPOINT - 1):
        active_paths = _one_hop_further(active_paths, follow)
    return _one_hop_further(active_paths.unionByName(state.filter(is_deferred)), follow)


def _one_hop_further(
    state: DataFrame, follow: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extend newly improved paths by one edge and keep the best path per ``id`` and ``origin``.

    False sorts first, so a candidate that ties with the current path is not marked as improved.
    """
    current_fields = "src, cost, legs, false"
    candidate_fields = "dst, cost + weight, legs + hops, true"
    return (
        follow(state.withColumnRenamed("id", "src"))
        .selectExpr(
            "origin",
            f"stack(2, {current_fields}, {candidate_fields}) AS (id, cost, legs, improved)",
        )
        .filter("id IS NOT NULL")
        .groupBy("id", "origin")
        .agg(F.min(F.struct("cost", "legs", "improved")).alias("best"))
        .select("id", "origin", "best.*")
    )


def add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Add shortcut edges so that a chain of n vertices can be traversed in about log n steps.

    Each level contracts a random independent set of inner chain vertices. A shortcut carries the
    weight and hop count of the path it represents, so results are unchanged. Each vertex adds at
    most two shortcuts.
    """
    all_edges = edges
    chains = materialize(_find_chain_edges(edges))
    for level in count():
        chains, metrics = materialize_with(
            _contract_chains(chains, level), leaps=F.count_if("is_leap")
        )
        if not metrics["leaps"]:
            return materialize(all_edges)
        all_edges = all_edges.unionByName(
            chains.filter("is_leap").select(*edges.columns)
        )


def _find_chain_edges(edges: DataFrame) -> DataFrame:
    """Return edges incident to a degree-2 vertex, flagged with ``src_inner`` or ``dst_inner``."""
    inner_vertices = (
        degrees(to_undirected(edges))
        .filter("degree = 2")
        .select("id", F.lit(True).alias("inner"))
    )
    flagged_edges = join_vertex_attributes(
        edges.filter("src != dst"), materialize(inner_vertices), "left"
    )
    return flagged_edges.filter("src_inner OR dst_inner")


def _contract_chains(chains: DataFrame, level: int) -> DataFrame:
    """Replace each inner vertex that hashes lower than its inner neighbours with shortcut edges."""
    both_directions_expr = (
        "stack(2, src, src_inner, dst, dst_inner, dst, dst_inner, src, src_inner)"
    )
    neighbour_has_lower_hash = F.col("rival_inner") & (
        lot("rival", level) < lot("id", level)
    )
    contracted_vertices = (
        chains.selectExpr(
            f"{both_directions_expr} AS (id, is_inner, rival, rival_inner)"
        )
        .filter("is_inner")
        .groupBy("id")
        .agg((F.count_if(neighbour_has_lower_hash) == 0).alias("passed"))
        .filter("passed")
    )
    flagged_edges = join_vertex_attributes(
        chains, materialize(contracted_vertices), "left"
    )
    incoming = flagged_edges.filter("dst_passed").selectExpr(
        "src", "src_inner", "dst AS via", "weight", "hops"
    )
    outgoing = flagged_edges.filter("src_passed").selectExpr(
        "src AS via", "dst", "dst_inner", "weight AS more_weight", "hops AS more_hops"
    )
    endpoint_columns = ["src", "dst", "src_inner", "dst_inner"]
    shortcuts = incoming.join(outgoing, "via").selectExpr(
        *endpoint_columns,
        "weight + more_weight AS weight",
        "hops + more_hops AS hops",
        "true AS is_leap",
    )
    unaffected_edges = flagged_edges.filter("src_passed IS NULL AND dst_passed IS NULL")
    retained_edges = unaffected_edges.selectExpr(
        *endpoint_columns, "weight", "hops", "false AS is_leap"
    )
    return retained_edges.unionByName(shortcuts.filter("src != dst"))


def top_sources_by_out_degree(links: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` ids by out-degree, with ties going to the smaller id.

    ``links`` must already be deduplicated.
    """
    ranked = links.groupBy("src").count().orderBy(F.desc("count"), "src")
    return ranked.limit(n).select(F.col("src").alias("id"))


def shortest_paths_from(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Run `relax` with each ``id`` in ``sources`` as an ``origin``."""
    return relax(
        sources.select("id", F.col("id").alias("origin"), F.lit(0).alias("cost")), links
    )


def miles_from_hub(edges: DataFrame) -> DataFrame:
    """Return the shortest distance in ``miles`` from the vertex with the most destinations.

    ``legs`` is the fewest hops that achieve that distance. Edges with a null or negative
    ``distance`` are ignored.
    """
    valid_edges = edges.filter(F.col("distance") >= 0)
    weighted_edges = materialize(
        valid_edges.groupBy("src", "dst").agg(F.min("distance").alias("weight"))
    )
    paths = shortest_paths_from(
        top_sources_by_out_degree(weighted_edges, 1), weighted_edges
    )
    return paths.select("id", F.col("cost").alias("miles"), "legs")


def legs_to_hubs(edges: DataFrame, num_hubs: int = 3) -> DataFrame:
    """Return the minimum number of ``legs`` from each id to each reachable ``hub_id``.

    Hubs are the vertices with the most distinct sources. A single multi-source search runs from
    all hubs over the reversed edges.
    """
    reversed_edges = reverse_edges(edges).select("src", "dst", F.lit(1).alias("weight"))
    distinct_edges = materialize(reversed_edges.distinct())
    paths = shortest_paths_from(
        top_sources_by_out_degree(distinct_edges, num_hubs), distinct_edges
    )
    return paths.select("id", F.col("origin").alias("hub_id"), "legs")


def find_one_stop_connections(edges: DataFrame) -> DataFrame:
    """Return the number of one-stop routes, and the shortest, for id pairs with no direct edge.

    Edges are deduplicated to one per id pair before the self-join. Repartitioning by the first leg
    spreads a hub's combinations across tasks, where they are partially aggregated.
    """
    is_not_self_loop = F.col("src") != F.col("dst")
    direct_edges = materialize(
        edges.filter(is_not_self_loop)
        .groupBy("src", "dst")
        .agg(F.min("distance").alias("distance"))
    )
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    first_legs = direct_edges.toDF("src", "stop", "first_leg").repartition(
        num_partitions, "src", "stop"
    )
    second_legs = direct_edges.toDF("stop", "dst", "second_leg")
    miles = (F.col("first_leg").cast("bigint") + F.col("second_leg")).alias("miles")
    return (
        fanout_join(first_legs, second_legs, ["stop"])
        .filter(is_not_self_loop)
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("stop_count"),
            F.min(F.struct(miles, "stop")).alias("best"),
        )
        .join(direct_edges, ["src", "dst"], "left_anti")
        .select(
            "src",
            "dst",
            "stop_count",
            F.col("best.stop").alias("best_stop"),
            "best.miles",
        )
    )
