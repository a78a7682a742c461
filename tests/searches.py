"""Brute-force reference graph algorithms over lists of ``(src, dst, distance)`` edges."""

import heapq
from collections import defaultdict


def search(edges, source):
    """Run Dijkstra from ``source`` and return the minimum (distance, hops) per reachable vertex."""
    adjacency = defaultdict(list)
    for src, dst, distance in edges:
        adjacency[src].append((dst, distance))
    shortest, heap = {}, [(0, 0, source)]
    while heap:
        path_distance, hops, vertex = heapq.heappop(heap)
        if vertex not in shortest:
            shortest[vertex] = (path_distance, hops)
            for dst, distance in adjacency[vertex]:
                heapq.heappush(heap, (path_distance + distance, hops + 1, dst))
    return shortest


def to_unit_weight_edges(edges):
    return [(src, dst, 1) for src, dst, _ in edges]


def to_reversed_unit_weight_edges(edges):
    return [(dst, src, 1) for src, dst, _ in edges]


def get_vertex_ids(edges):
    return {vertex for edge in edges for vertex in edge[:2]}


def get_top_hubs(edges, count):
    out_neighbours = defaultdict(set)
    for src, dst, _ in edges:
        out_neighbours[src].add(dst)
    return sorted(out_neighbours, key=lambda src: (-len(out_neighbours[src]), src))[
        :count
    ]


def build_component_rows(vertex_ids, get_component):
    component_by_vertex = {}
    for vertex in vertex_ids:
        if vertex not in component_by_vertex:
            component = get_component(vertex)
            component_by_vertex.update(
                dict.fromkeys(component, (min(component), len(component)))
            )
    return sorted(
        (vertex, *component) for vertex, component in component_by_vertex.items()
    )


def expected_components(edges, extra_vertices=()):
    undirected_edges = to_unit_weight_edges(edges) + to_reversed_unit_weight_edges(
        edges
    )
    return build_component_rows(
        get_vertex_ids(edges) | set(extra_vertices),
        lambda vertex: search(undirected_edges, vertex),
    )


def expected_strong_components(edges):
    forward_edges = to_unit_weight_edges(edges)
    reversed_edges = to_reversed_unit_weight_edges(edges)
    return build_component_rows(
        get_vertex_ids(edges),
        lambda v: search(forward_edges, v).keys() & search(reversed_edges, v).keys(),
    )


def expected_shortest_distances(edges):
    valid_edges = [edge for edge in edges if edge[2] is not None and edge[2] >= 0]
    hub_paths = [search(valid_edges, hub) for hub in get_top_hubs(valid_edges, 1)]
    return sorted(
        (vertex, *path) for shortest in hub_paths for vertex, path in shortest.items()
    )


def expected_hop_counts(edges):
    reversed_edges = to_reversed_unit_weight_edges(edges)
    return sorted(
        (vertex, hub, hops)
        for hub in get_top_hubs(reversed_edges, 3)
        for vertex, (_, hops) in search(reversed_edges, hub).items()
    )
