"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random

import pytest

from gaugeway.graph import components, neighbourhoods, paths
from gaugeway.graph.model import PropertyGraph
from gaugeway.plans.reuse import StateCheckpointer
from gaugeway.plans.sizing import TASK_EDGES_KEY
from gaugeway.routes import queries
from gaugeway.session import configured
from tests.awkward import EDGE_CASE_TABLES
from tests.searches import (
    to_reversed_unit_weight_edges,
    get_vertex_ids,
    expected_components,
    expected_hop_counts,
    expected_shortest_distances,
    expected_strong_components,
)
from tests.support import rows_of, run_duckdb, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def network(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(request.param)
    return data_dir, rows_of(run_duckdb(data_dir, "FROM air_routes"))


@pytest.fixture
def steps(monkeypatch):
    """Return a list with one entry for each state that an iterative algorithm checkpoints."""
    calls = []
    original_advance = StateCheckpointer.advance

    def advance_spy(checkpointer, state, **metrics):
        calls.append(checkpointer)
        return original_advance(checkpointer, state, **metrics)

    monkeypatch.setattr(StateCheckpointer, "advance", advance_spy)
    return calls


def test_connected_components(spark, network):
    data_dir, edges = network
    airfield_ids = [
        vertex for vertex, _ in rows_of(run_duckdb(data_dir, "FROM airfields"))
    ]
    assert rows_of(queries.airfield_components(spark, data_dir)) == expected_components(
        edges, airfield_ids
    )


def test_strongly_connected_components(spark, network):
    data_dir, edges = network
    components_df = queries.airfield_strong_components(spark, data_dir)
    assert rows_of(components_df) == expected_strong_components(edges)


def test_shortest_distances_from_hub(spark, network):
    data_dir, edges = network
    assert rows_of(
        queries.shortest_miles_from_hub(spark, data_dir)
    ) == expected_shortest_distances(edges)


def test_hop_counts_to_hubs(spark, network):
    data_dir, edges = network
    assert rows_of(queries.fewest_legs_to_hubs(spark, data_dir)) == expected_hop_counts(
        edges
    )


def test_reach_estimates(spark, network):
    data_dir, edges = network
    one_hop_reach = {vertex: {vertex} for vertex in get_vertex_ids(edges)}
    for src, dst, _ in edges:
        one_hop_reach[src].add(dst)
    reach_rows = rows_of(queries.approx_airfield_reach(spark, data_dir))
    assert [row[:2] for row in reach_rows] == sorted(
        (v, len(one_hop_reach[v])) for v in one_hop_reach
    )
    for vertex, _, estimate in reach_rows:
        exact = len(
            set().union(
                *(one_hop_reach[neighbour] for neighbour in one_hop_reach[vertex])
            )
        )
        assert abs(estimate - exact) <= max(0.05 * exact, 1)


def make_edge_df(spark, edges):
    return PropertyGraph.from_rows(spark, [], edges).edges


def make_chain_edges(length, bidirectional):
    vertex_ids = random.Random(3).sample(range(10 * length), length)
    edges = [
        (src, dst, (src + dst) % 7) for src, dst in zip(vertex_ids, vertex_ids[1:])
    ]
    return edges + (
        to_reversed_unit_weight_edges(edges)
        if bidirectional
        else [(vertex_ids[-1], vertex_ids[0], 1)]
    )


@pytest.mark.parametrize("two_way", [False, True])
def test_shortest_paths_converge_quickly_on_long_chains(spark, steps, two_way):
    edges = make_chain_edges(2000, two_way)
    assert rows_of(
        paths.miles_from_hub(make_edge_df(spark, edges))
    ) == expected_shortest_distances(edges)
    assert len(steps) < 60


def test_shortcut_edges_preserve_shortest_paths(spark, monkeypatch):
    monkeypatch.setattr(paths, "STATES_BEFORE_SHORTCUTS", 1)
    rng, edges = random.Random(5), []
    for chain_id in range(1, 30):
        interior_vertices = range(100 * chain_id, 100 * chain_id + rng.randint(1, 9))
        chain = [rng.randrange(8), *interior_vertices, rng.randrange(8)]
        for src, dst in zip(chain, chain[1:]):
            edges.append((src, dst, rng.randrange(4)))
            if rng.random() < 0.8:
                edges.append((dst, src, rng.randrange(4)))
    assert rows_of(
        paths.miles_from_hub(make_edge_df(spark, edges))
    ) == expected_shortest_distances(edges)


def test_small_frontier_expands_without_regrouping_inactive_paths(spark, monkeypatch):
    state_row_counts = []
    original_hop = paths._one_hop_further

    def hop_spy(state_df, follow_edges):
        state_row_counts.append(state_df.count())
        return original_hop(state_df, follow_edges)

    monkeypatch.setattr(paths, "_one_hop_further", hop_spy)
    edges = [(0, spoke, 1) for spoke in range(1, 501)] + [
        (n, n + 1, 1) for n in range(500, 509)
    ]
    assert rows_of(
        paths.miles_from_hub(make_edge_df(spark, edges))
    ) == expected_shortest_distances(edges)
    assert [row_count > 500 for row_count in state_row_counts[4:]] == [
        False,
        False,
        False,
        True,
    ] * 2


def test_frontier_revisiting_vertices_preserves_shortest_paths(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(paths, "THIN_FRONTIER", 2)
    rng = random.Random(7)
    edges = [
        (n, n + offset, rng.randrange(6))
        for n in range(30)
        for offset in (-2, -1, 1, 3)
    ]
    assert rows_of(
        paths.miles_from_hub(make_edge_df(spark, edges))
    ) == expected_shortest_distances(edges)


def test_long_ordered_chain_contracts_in_few_iterations(spark, steps):
    edges = [(vertex, vertex + 1, 1) for vertex in range(3000)]
    with configured(spark, {TASK_EDGES_KEY: "1"}):
        components_df = components.connected_components(make_edge_df(spark, edges))
    assert rows_of(components_df) == expected_components(edges)
    assert len(steps) < 25


@pytest.mark.parametrize("task_edges", ["1", "1000"])
def test_chained_directed_cycles_are_separate_strong_components(spark, task_edges):
    edges = [
        (10 * cycle + n, 10 * cycle + (n + 1) % 4, 1)
        for cycle in range(6)
        for n in range(4)
    ]
    edges += [(10 * cycle, 10 * cycle + 11, 1) for cycle in range(6)]
    with configured(spark, {TASK_EDGES_KEY: task_edges}):
        components_df = components.strongly_connected_components(
            make_edge_df(spark, edges)
        )
    assert rows_of(components_df) == expected_strong_components(edges)


def test_wheel_graph_has_one_triangle_per_spoke(spark):
    spokes = range(1, 501)
    edges = [(0, spoke, 1) for spoke in spokes] + [
        (spoke, spoke % 500 + 1, 1) for spoke in spokes
    ]
    hub_row, *rim_rows = rows_of(
        neighbourhoods.count_triangles(make_edge_df(spark, edges))
    )
    assert hub_row[:3] == (0, 500, 500)
    assert {row[1:] for row in rim_rows} == {(3, 2, 2 / 3)}


def test_triplets_degrees_and_integrity_on_small_graph(spark):
    graph = PropertyGraph.from_rows(
        spark,
        [(1, "North"), (2, "East"), (3, "South")],
        [(1, 2, 1200), (2, 3, 400), (3, 1, 1000)],
    )
    assert rows_of(graph.triplets()) == [
        (1, "North", 2, "East", 1200),
        (2, "East", 3, "South", 400),
        (3, "South", 1, "North", 1000),
    ]
    assert rows_of(graph.degrees()) == [(1, 1, 1, 2), (2, 1, 1, 2), (3, 1, 1, 2)]
    assert graph.integrity_findings().isEmpty()


def test_graph_requires_id_columns(spark):
    graph = PropertyGraph.from_rows(spark, [], [])
    with pytest.raises(ValueError, match="vertices lack the column 'id'"):
        PropertyGraph(graph.vertices.drop("id"), graph.edges)
    with pytest.raises(ValueError, match="edges lack the column 'dst'"):
        PropertyGraph(graph.vertices, graph.edges.drop("dst"))


def test_pagerank_sums_to_one_with_duplicate_edges(spark, tmp_path):
    data_dir = write_tables(tmp_path, air_routes=EDGE_CASE_TABLES["air_routes"] * 3)
    scores = dict(rows_of(queries.airfield_pagerank(spark, data_dir)))
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
    assert min(scores.values()) > 0
