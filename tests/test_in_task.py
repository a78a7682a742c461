"""Property-based tests comparing task-local graph algorithms with brute-force references."""

import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from gaugeway.graph import in_task
from tests.searches import (
    expected_components,
    expected_strong_components,
    build_component_rows,
)

IDS = st.integers(-12, 12)
GRAPHS = st.lists(st.tuples(IDS, IDS, st.just(1)), min_size=1, max_size=40)

hypothesis_settings = settings(deadline=None, database=None)


def lot(vertex):
    return vertex * 7 % 29


def make_edge_table(edges):
    src, dst, _ = zip(*edges)
    priority_columns = {
        "src_lot": [lot(v) for v in src],
        "dst_lot": [lot(v) for v in dst],
    }
    return pa.table({"src": src, "dst": dst, **priority_columns})


def labels_to_component_rows(label_table):
    labels = dict(zip(label_table["id"].to_pylist(), label_table["label"].to_pylist()))
    assert all(labels[label] == label for label in labels.values())
    return build_component_rows(
        labels, lambda vertex: [v for v in labels if labels[v] == labels[vertex]]
    )


@hypothesis_settings
@given(GRAPHS, st.integers(1, 50))
def test_labels_components_per_edge_chunk_by_minimum_priority(edges, chunk_size):
    label_tables = in_task.lowest_connected(
        iter(make_edge_table(edges).to_batches(1)), chunk_size
    )
    for start, label_table in zip(
        range(0, len(edges), chunk_size), label_tables, strict=True
    ):
        assert labels_to_component_rows(label_table) == expected_components(
            edges[start : start + chunk_size]
        )
        assert all(
            lot(row["label"]) <= lot(row["id"]) for row in label_table.to_pylist()
        )


@hypothesis_settings
@given(GRAPHS)
def test_labels_cycles_as_strong_components(edges):
    assert labels_to_component_rows(
        in_task.label_cycles(make_edge_table(edges))
    ) == expected_strong_components(edges)


def test_long_cycle_does_not_exceed_recursion_limit():
    cycle_edges = [(vertex, (vertex + 1) % 50_000, 1) for vertex in range(50_000)]
    assert (
        len(in_task.label_cycles(make_edge_table(cycle_edges))["label"].unique()) == 1
    )


def test_pickled_function_runs_without_importing_package():
    worker_script = """
import pickle, sys
sys.modules["gaugeway"] = None
search, edges = pickle.load(sys.stdin.buffer)
print(len(search(edges)["label"].unique()))
"""
    pickled_task = cloudpickle.dumps(
        (in_task.label_cycles, make_edge_table([(1, 2, 1), (2, 1, 1), (2, 3, 1)]))
    )
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", worker_script], input=pickled_task
            )
        )
        == 2
    )
