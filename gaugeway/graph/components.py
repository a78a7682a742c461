"""Connected and strongly connected components.

During the search, each group of vertices is identified by a ``label``, which is one of its ids.
The label is chosen by a hash that is reseeded in every iteration, so convergence does not depend
on how the vertices are numbered.
"""

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.graph import in_task
from gaugeway.graph.model import (
    get_edge_endpoints,
    lot,
    reverse_edges,
    to_undirected,
    join_vertex_attributes,
    with_group_size,
)
from gaugeway.graph.paths import relax
from gaugeway.operators.joins import lookup_join
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import StateCheckpointer, materialize, materialize_with
from gaugeway.plans.sizing import task_edges


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return each vertex with the minimum id and size of its weakly connected component.

    Pass ``vertices`` to include isolated vertices.
    """
    ids = (
        get_edge_endpoints(edges)
        if vertices is None
        else get_edge_endpoints(edges).union(vertices.select("id"))
    )
    return _add_component_stats(
        _relabel(_init_singleton_labels(ids), _label_by_contraction(edges))
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex with the minimum id and size of its strongly connected component (SCC).

    Bidirectional edges are contracted first. In a route network, this leaves only a small graph
    for the slower directed cycle search.
    """
    bidirectional_edges = (
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst", "src < dst AS up"
        )
        .groupBy("src", "dst")
        .agg((F.min("up") != F.max("up")).alias("both_ways"))
        .filter("both_ways")
    )
    labels = materialize(_label_by_contraction(bidirectional_edges))
    contracted_edges = _relabel_edges(edges, labels).filter("src != dst").distinct()
    members = _relabel(_init_singleton_labels(get_edge_endpoints(edges)), labels)
    return _add_component_stats(
        _relabel(members, _label_directed_cycles(contracted_edges))
    )


def _label_by_contraction(edges: DataFrame) -> DataFrame:
    """Assign each ``id`` a ``label`` that identifies its connected component.

    Each iteration relabels every vertex with the nearby vertex that has the minimum hash, then
    rewrites the edges to use the new labels. Checking direct neighbours is enough to remove a
    constant fraction of the vertices in any graph, so the number of iterations is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    checkpointer = StateCheckpointer()
    label_mappings = []
    active_edges, metrics = checkpointer.advance(
        to_undirected(edges), links=F.count("*")
    )
    while metrics["links"]:
        # Larger partitions let each task contract more edges, reducing the number of iterations.
        coalesced = active_edges.coalesce(
            math.ceil(metrics["links"] / task_edges(active_edges.sparkSession))
        )
        label_mappings.append(
            materialize(_find_local_min_hash(coalesced, len(label_mappings)))
        )
        contracted_edges = to_undirected(
            _relabel_edges(active_edges, label_mappings[-1])
        )
        active_edges, metrics = checkpointer.advance(
            contracted_edges, links=F.count("*")
        )
    labels = (
        label_mappings.pop() if label_mappings else active_edges.toDF("id", "label")
    )
    while label_mappings:
        labels = materialize(_relabel(label_mappings.pop(), labels))
    return labels


def _find_local_min_hash(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each vertex with the minimum-hash vertex in its task-local components.

    Each task traverses whichever edges it reads, so hubs need no special handling.
    """
    label_partition = partial(
        in_task.lowest_connected, limit=task_edges(edges.sparkSession)
    )
    return (
        _cast_ids_to_long(edges)
        .withColumns(
            {"src_lot": lot("src", iteration), "dst_lot": lot("dst", iteration)}
        )
        .mapInArrow(label_partition, in_task.LABEL_SCHEMA)
        .groupBy("id")
        .agg(F.min_by("label", lot("label", iteration)).alias("label"))
    )


def _label_directed_cycles(edges: DataFrame) -> DataFrame:
    """Assign each ``id`` a ``label`` that identifies its SCC. Omitted ids are not on any cycle.

    Every cycle lies within one weakly connected component of the graph returned by
    `_trim_sources_and_sinks`. Each component is searched with the `_split_by_reachability`
    algorithm: in a single task if its edges fit, otherwise with distributed joins.
    """
    is_large = F.col("piece_edges") > task_edges(edges.sparkSession)
    label_dfs = []
    for iteration in count():
        assigned_edges = _assign_weak_components(
            _trim_sources_and_sinks(materialize(edges))
        )
        component_edges, metrics = materialize_with(
            assigned_edges, large=F.count_if(is_large)
        )
        small_components = component_edges.filter(~is_large).groupBy("piece")
        label_dfs.append(
            small_components.applyInArrow(in_task.label_cycles, in_task.LABEL_SCHEMA)
        )
        if not metrics["large"]:
            return materialize(reduce(DataFrame.unionByName, label_dfs))
        members, edges = _split_by_reachability(
            component_edges.filter(is_large).select("src", "dst"), iteration
        )
        label_dfs.append(members)


def _assign_weak_components(edges: DataFrame) -> DataFrame:
    """Add each edge's weakly connected component (``piece``) and its size (``piece_edges``)."""
    cast_edges = materialize(_cast_ids_to_long(edges))
    assigned_edges = lookup_join(
        cast_edges, _label_by_contraction(cast_edges).toDF("src", "piece"), ["src"]
    )
    return with_group_size(assigned_edges, "piece", "piece_edges")


def _split_by_reachability(
    edges: DataFrame, iteration: int
) -> tuple[DataFrame, DataFrame]:
    """Return labels for the SCCs resolved in this iteration, and the edges left to search.

    For each vertex, find the minimum hash among its ancestors and among its descendants. If the
    two match, the vertex is in the same SCC as the pivot vertex with that hash. An edge whose
    endpoints have different minimums cannot be on a cycle.
    """
    materialized_edges = materialize(edges)
    min_hashes = materialize(_propagate_min_hashes(materialized_edges, iteration))
    pivots = min_hashes.filter("upstream = lot").selectExpr("upstream", "id AS label")
    members = lookup_join(
        min_hashes.filter("upstream = downstream"), pivots, ["upstream"]
    )
    remaining_edges = join_vertex_attributes(
        materialized_edges, min_hashes.filter("upstream != downstream")
    ).filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
    return members.select("id", "label"), remaining_edges.select("src", "dst")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges incident to a vertex with no incoming or no outgoing edges."""
    internal_vertices = (
        edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
        .groupBy("id")
        .agg((F.min("end") != F.max("end")).alias("at_both_ends"))
        .filter("at_both_ends")
    )
    return join_vertex_attributes(edges, internal_vertices.select("id"))


def _propagate_min_hashes(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each id's hash (``lot``) and the minimum hashes ``upstream`` and ``downstream``."""
    ids = get_edge_endpoints(edges).distinct()
    seeds = ids.withColumns({"origin": F.lit(0), "cost": lot("id", iteration)})
    zero_weight_edges = edges.withColumn("weight", F.lit(0))
    upstream, downstream = run_concurrently(
        edges.sparkSession,
        [
            partial(relax, seeds, zero_weight_edges),
            partial(relax, seeds, reverse_edges(zero_weight_edges)),
        ],
    )
    return (
        upstream.selectExpr("id", "cost AS upstream")
        .join(downstream.selectExpr("id", "cost AS downstream"), "id")
        .withColumn("lot", lot("id", iteration))
    )


def _cast_ids_to_long(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")


def _init_singleton_labels(ids: DataFrame) -> DataFrame:
    return ids.distinct().selectExpr("id", "id AS label")


def _relabel(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each member's label through ``labels``, leaving unmatched labels unchanged."""
    joined = lookup_join(members, labels.toDF("label", "new_label"), ["label"], "left")
    return joined.selectExpr("id", "coalesce(new_label, label) AS label")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return join_vertex_attributes(
        edges.select("src", "dst"), labels, "left"
    ).selectExpr("coalesce(src_label, src) AS src", "coalesce(dst_label, dst) AS dst")


def _add_component_stats(members: DataFrame) -> DataFrame:
    members = materialize(members)
    components = members.groupBy("label").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, ["label"]).drop("label")
