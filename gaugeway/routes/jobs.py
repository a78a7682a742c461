"""Batch jobs that build a route graph and write its reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.graph import components, neighbourhoods, paths, propagation
from gaugeway.graph.model import PropertyGraph
from gaugeway.routes import network
from gaugeway.sinks.output import JobOutput
from gaugeway.sinks.quarantine import write_with_quarantine
from gaugeway.sources.lines import read_lines
from gaugeway.sources.records import parse_csv
from gaugeway.sources.schemas import FLIGHT_SCHEMA

_AIRFIELD_COLUMNS = {"airfield_id": "id", "airfield_name": "name"}

ANALYSES: dict[str, Callable[[PropertyGraph], DataFrame]] = {
    "findings": PropertyGraph.integrity_findings,
    "degrees": PropertyGraph.degrees,
    "pagerank": lambda graph: propagation.pagerank(graph.edges),
    "communities": lambda graph: propagation.detect_communities(graph.edges),
    "components": lambda graph: components.connected_components(
        graph.edges, graph.vertices
    ),
    "strong_components": lambda graph: components.strongly_connected_components(
        graph.edges
    ),
    "triangles": lambda graph: neighbourhoods.count_triangles(graph.edges),
    "reach": lambda graph: neighbourhoods.estimate_two_hop_reach(graph.edges),
    "miles_from_hub": lambda graph: paths.miles_from_hub(graph.edges),
    "legs_to_hubs": lambda graph: paths.legs_to_hubs(graph.edges),
}


def build_airfield_graph(airfields: DataFrame, routes: DataFrame) -> PropertyGraph:
    """Build a property graph from airfields and routes. Raises if an id column is missing."""
    return PropertyGraph(airfields.withColumnsRenamed(_AIRFIELD_COLUMNS), routes)


def describe_graph(
    graph: PropertyGraph, output: str, long_miles: int = network.LONG_ROUTE_MILES
) -> JobOutput:
    """Write a graph's ``long_routes`` and ``triplets``, and a one-row ``summary`` of counts."""
    job_output = JobOutput(graph.edges.sparkSession, output)
    job_output.write_all(
        long_routes=network.filter_long_routes(graph.edges, long_miles),
        triplets=graph.triplets(),
    )
    counts = _count_table_rows(
        vertex_count=graph.vertices,
        edge_count=graph.edges,
        long_route_count=job_output["long_routes"],
        triplet_count=job_output["triplets"],
    )
    return job_output.summarise("summary", counts)


def airfield_report(
    spark: SparkSession,
    airfields: str,
    routes: str,
    output: str,
    long_miles: int = network.LONG_ROUTE_MILES,
) -> JobOutput:
    """Build a graph from two Parquet tables and write its long routes, triplets and counts."""
    graph = build_airfield_graph(
        spark.read.parquet(airfields), spark.read.parquet(routes)
    )
    return describe_graph(graph, output, long_miles)


def analyse_network(
    spark: SparkSession,
    airfields: str,
    routes: str,
    output: str,
    analyses: str = ", ".join(ANALYSES),
) -> JobOutput:
    """Run the comma-separated graph ``analyses`` and write one table for each."""
    names = [name.strip() for name in analyses.split(",")]
    if unknown := [name for name in names if name not in ANALYSES]:
        raise ValueError(
            f"unknown analyses {unknown}; choose from: {', '.join(ANALYSES)}"
        )
    graph = build_airfield_graph(
        spark.read.parquet(airfields), spark.read.parquet(routes)
    )
    job_output = JobOutput(spark, output)
    for name in names:
        job_output.write(name, ANALYSES[name](graph), **{f"{name}_rows": F.count("*")})
    return job_output.report()


def flight_network_report(
    spark: SparkSession,
    lines: str,
    output: str,
    long_miles: int = network.LONG_ROUTE_MILES,
    strict: bool = False,
) -> JobOutput:
    """Build the route graph from raw flight CSV and report its long routes, hubs and top distances.

    A line is rejected only if the origin code, an airport id or the distance is missing.
    The ``flights`` table keeps only the airport and distance columns. All reports are computed
    from the persisted ``airports`` and ``routes`` tables.
    """
    job_output = JobOutput(spark, output)
    is_incomplete = F.greatest(*map(F.isnull, network.ROUTE_FIELDS))
    parsed = parse_csv(read_lines(spark, lines), FLIGHT_SCHEMA)
    flagged = parsed.withColumn("reason", F.when(is_incomplete, "incomplete_route"))
    valid_flights = write_with_quarantine(
        flagged, [*network.ROUTE_FIELDS, "dest"], job_output, "flights", strict
    )
    flight_graph = network.build_flight_graph(valid_flights)
    job_output.write_all(airports=flight_graph.vertices, routes=flight_graph.edges)

    graph = PropertyGraph(job_output["airports"], job_output["routes"])
    named_routes = network.get_named_routes(graph)
    job_output.write_all(
        long_routes=network.rank_routes_by_distance(
            network.filter_long_routes(graph.edges, long_miles)
        ),
        triplets=graph.triplets(),
        highest_degrees=network.get_highest_degrees(graph.edges),
        best_connected=network.best_connected(graph),
        greatest_distances=network.greatest_distances(named_routes),
        longest_routes=network.describe_longest_routes(named_routes),
    )
    counts = _count_table_rows(
        airport_count=graph.vertices,
        route_count=graph.edges,
        long_route_count=job_output["long_routes"],
        triplet_count=job_output["triplets"],
    )
    top_by_direction = {
        row.direction: row for row in job_output["highest_degrees"].take(3)
    }
    for direction, prefix in {"in": "top_in", "out": "top_out", "all": "top"}.items():
        for suffix, field in {"id": "airport_id", "degree": "degree"}.items():
            value = top_by_direction[direction][field] if top_by_direction else None
            counts = counts.withColumn(
                f"{prefix}_{suffix}", F.lit(value).cast("bigint")
            )
    return job_output.summarise("summary", counts)


def _count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with one row-count column per table."""
    combined_df, *remaining_dfs = (
        table.select(F.lit(name).alias("name")) for name, table in tables.items()
    )
    for df in remaining_dfs:
        combined_df = combined_df.union(df)
    return combined_df.agg(
        *(F.count_if(F.col("name") == name).alias(name) for name in tables)
    )
