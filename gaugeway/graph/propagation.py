"""PageRank and label propagation, each run for a fixed number of synchronous iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.graph.model import degrees, expand_edge_pairs, with_group_size
from gaugeway.operators.joins import prepared_join
from gaugeway.plans.reuse import STEPS_PER_CHECKPOINT, StateCheckpointer, materialize


def pagerank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each id's PageRank ``score`` over the distinct edges. Scores sum to 1.

    The score of dangling vertices (those with no outgoing edges) is redistributed uniformly. It is
    summed while each iteration is checkpointed, so it needs no extra pass.
    """
    distinct_edges = materialize(edges.select("src", "dst").distinct())
    is_dangling = F.col("out_degree") == 0
    dangling_inflow = F.sum(F.when(is_dangling, F.col("inflow")))
    checkpointer = StateCheckpointer()
    state, counts = checkpointer.advance(
        degrees(distinct_edges).select("id", "out_degree"),
        vertices=F.count("*"),
        dead_ends=F.count_if(is_dangling),
    )
    num_vertices = max(counts["vertices"], 1)
    score = F.lit(1 / num_vertices)
    dangling_mass = counts["dead_ends"] / num_vertices
    with prepared_join(distinct_edges, ["src"]) as join_edges:
        for _ in range(iterations):
            contribution = F.try_divide(score, "out_degree").alias("inflow")
            messages = join_edges(state.select(F.col("id").alias("src"), contribution))
            inflows = (
                messages.selectExpr("dst AS id", "0 AS out_degree", "inflow")
                .unionByName(state.selectExpr("id", "out_degree", "0d AS inflow"))
                .groupBy("id")
                .agg(
                    F.max("out_degree").alias("out_degree"),
                    F.sum("inflow").alias("inflow"),
                )
            )
            state, metrics = checkpointer.advance(inflows, lost=dangling_inflow)
            base_score = (1 - damping + damping * dangling_mass) / num_vertices
            score = base_score + damping * F.col("inflow")
            dangling_mass = base_score * counts["dead_ends"] + damping * (
                metrics["lost"] or 0.0
            )
    return state.select("id", score.alias("score"))


def detect_communities(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """Assign each id a ``community_id`` and ``community_size`` by undirected label propagation.

    Each vertex adopts the most frequent label among its neighbours and itself, with ties going to
    the smallest. Votes are partially aggregated before the shuffle, so a hub's neighbours are
    never collected in one task.
    """
    symmetric_edges = expand_edge_pairs(
        edges, ("src", "dst"), ("dst", "src"), ("src", "src"), ("dst", "dst")
    )
    distinct_edges = materialize(symmetric_edges.distinct())
    labels = distinct_edges.filter("src = dst").selectExpr(
        "src AS id", "src AS community_id"
    )
    checkpointer = StateCheckpointer()
    with prepared_join(distinct_edges, ["src"]) as join_edges:
        for remaining_iterations in reversed(range(iterations)):
            labels = (
                join_edges(labels.withColumnRenamed("id", "src"))
                .groupBy("dst", "community_id")
                .agg((-F.count("*")).alias("minus_votes"))
                .groupBy("dst")
                .agg(F.min(F.struct("minus_votes", "community_id")).alias("winner"))
                .selectExpr("dst AS id", "winner.community_id")
            )
            if remaining_iterations % STEPS_PER_CHECKPOINT == 0:
                labels, _ = checkpointer.advance(labels)
    return with_group_size(labels, "community_id", "community_size")
