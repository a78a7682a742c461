"""Two-hop neighbourhood metrics that avoid enumerating neighbour pairs of high-degree vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.graph.model import (
    degrees,
    get_edge_endpoints,
    expand_edge_pairs,
    to_undirected,
    join_vertex_attributes,
)
from gaugeway.operators.joins import lookup_join
from gaugeway.plans.reuse import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``neighbours``, ``triangles`` and the ``clustering`` coefficient for each id.

    Input direction is ignored, and each edge is oriented towards its higher-degree endpoint. With
    m edges, this bounds every out-degree by sqrt(2m) and leaves hubs with very few outgoing edges.
    Each triangle is found once, as a common out-neighbour of an edge's endpoints.
    """
    undirected_edges = materialize(to_undirected(edges))
    neighbour_counts = materialize(
        degrees(undirected_edges).select("id", F.col("degree").alias("neighbours"))
    )
    oriented_edges = materialize(
        join_vertex_attributes(undirected_edges, neighbour_counts).selectExpr(
            "if(src_neighbours <= dst_neighbours, src, dst) AS low",
            "if(src_neighbours <= dst_neighbours, dst, src) AS middle",
        )
    )
    adjacency_lists = oriented_edges.groupBy("low").agg(F.collect_list("middle"))
    edges_with_adjacency = lookup_join(
        oriented_edges.join(adjacency_lists.toDF("low", "low_targets"), "low"),
        adjacency_lists.toDF("middle", "middle_targets"),
        ["middle"],
        counted_on=oriented_edges,
    )
    partial_counts = (
        edges_with_adjacency.withColumn(
            "tops", F.array_intersect("low_targets", "middle_targets")
        )
        .select(
            F.size("tops").alias("closed"),
            F.posexplode(F.concat(F.array("low", "middle"), "tops")).alias(
                "place", "id"
            ),
        )
        .selectExpr("id", "0 AS neighbours", "if(place < 2, closed, 1) AS triangles")
    )
    self_loop_vertices = get_edge_endpoints(edges.filter("src = dst")).withColumn(
        "neighbours", F.lit(0)
    )
    max_triangles = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    return (
        neighbour_counts.unionByName(self_loop_vertices)
        .withColumn("triangles", F.lit(0))
        .unionByName(partial_counts)
        .groupBy("id")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("triangles").alias("triangles"),
        )
        .withColumn("clustering", F.try_divide("triangles", max_triangles))
    )


def estimate_two_hop_reach(edges: DataFrame, precision: int = 12) -> DataFrame:
    """Return each id's exact one-hop reach and approximate two-hop reach, including itself.

    Out-neighbours are stored in a HyperLogLog sketch of at most 2 ** ``precision`` registers,
    so joining through a hub costs no more than joining through any other vertex.
    """
    edges_with_loops = materialize(
        expand_edge_pairs(
            edges, ("src", "dst"), ("src", "src"), ("dst", "dst")
        ).distinct()
    )
    sketches = (
        edges_with_loops.groupBy("src")
        .agg(F.hll_sketch_agg("dst", precision))
        .toDF("dst", "targets")
    )
    direct_reach = F.count("*")
    estimated_reach = F.hll_sketch_estimate(F.hll_union_agg("targets"))
    return (
        lookup_join(edges_with_loops, sketches, ["dst"])
        .groupBy(F.col("src").alias("id"))
        .agg(
            direct_reach.alias("direct_reach"),
            F.greatest(estimated_reach, direct_reach).alias("approx_reach"),
        )
    )
