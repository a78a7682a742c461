"""Build a route graph from flight records and report on its airports and distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.graph.model import PropertyGraph, degrees
from gaugeway.operators.joins import lookup_join
from gaugeway.operators.ranking import with_row_number, top_n, top_n_per_group
from gaugeway.plans.reuse import materialize_if_large

# Routes longer than this many miles count as long routes.
LONG_ROUTE_MILES = 1000

# Columns that must be non-null for a flight to be included in the graph.
ROUTE_FIELDS = ["org_id", "origin", "dest_id", "dist"]


def build_flight_graph(flights: DataFrame, both_ends: bool = False) -> PropertyGraph:
    """Build a graph of distinct airports (``id``, ``name``) and routes (``src``, ``dst``, ``distance``).

    Vertices come from origins, so a destination-only airport has no vertex and its routes have
    no triplets. Set ``both_ends`` to include destinations too. Large inputs are materialized
    here, so the flights table is scanned only once however often the graph is queried.
    """
    fields = [*ROUTE_FIELDS, "dest"] if both_ends else ROUTE_FIELDS
    distinct_df = materialize_if_large(
        flights.select(*fields).dropna(subset=ROUTE_FIELDS).distinct()
    )
    airports = distinct_df.selectExpr("org_id AS id", "origin AS name")
    if both_ends:
        airports = airports.union(distinct_df.select("dest_id", "dest").dropna())
    routes = distinct_df.selectExpr(
        "org_id AS src", "dest_id AS dst", "dist AS distance"
    )
    return PropertyGraph(airports.distinct(), routes.distinct())


def filter_long_routes(routes: DataFrame, miles: int = LONG_ROUTE_MILES) -> DataFrame:
    """Return routes longer than ``miles``."""
    return routes.filter(F.col("distance") > miles)


def rank_routes_by_distance(routes: DataFrame) -> DataFrame:
    """Rank all routes by descending distance, with the row number in ``place``."""
    return with_row_number(routes, [F.desc("distance"), "src", "dst"]).select(
        "place", *routes.columns
    )


def _count_degrees_by_direction(routes: DataFrame, *directions: str) -> DataFrame:
    degrees_df = degrees(routes).toDF("id", "in", "out", "all")
    return degrees_df.unpivot("id", list(directions), "direction", "degree").filter(
        "degree > 0"
    )


def get_highest_degrees(routes: DataFrame) -> DataFrame:
    """Return the airport ID with the highest degree per direction: 'in', 'out' and 'all'.

    Degrees are computed from edges alone, so the ID may have no matching vertex.
    """
    degrees_df = _count_degrees_by_direction(routes, "in", "out", "all")
    top_df = top_n_per_group(degrees_df, ["direction"], [F.desc("degree"), "id"], 1)
    return top_df.selectExpr("direction", "id AS airport_id", "degree")


def best_connected(graph: PropertyGraph, count: int = 3) -> DataFrame:
    """Return the top airports, with their names, by in-degree ('in') and out-degree ('out')."""
    degrees_df = lookup_join(
        graph.vertices, _count_degrees_by_direction(graph.edges, "in", "out"), ["id"]
    )
    top_df = top_n_per_group(
        degrees_df, ["direction"], [F.desc("degree"), "id", "name"], count
    )
    return top_df.selectExpr(
        "direction", "place", "id AS airport_id", "name AS airport_name", "degree"
    )


def get_busiest_airports(flights: DataFrame, count: int = 3) -> DataFrame:
    """Return the top airports by number of arrivals ('in') and departures ('out').

    Each airport ID is labelled with its most frequent non-null code in that direction.
    """
    endpoints_df = flights.selectExpr(
        "stack(2, 'in', dest_id, dest, 'out', org_id, origin) AS (direction, airport_id, code)"
    )
    code_sort_key = F.when(F.isnotnull("code"), F.struct(-F.col("count"), "code"))
    totals_df = (
        endpoints_df.filter(F.isnotnull("airport_id"))
        .groupBy("direction", "airport_id", "code")
        .count()
        .groupBy("direction", "airport_id")
        .agg(
            F.min_by("code", code_sort_key).alias("airport_name"),
            F.sum("count").alias("flight_count"),
        )
    )
    top_df = top_n_per_group(
        totals_df, ["direction"], [F.desc("flight_count"), "airport_id"], count
    )
    return top_df.select(
        "direction", "place", "airport_id", "airport_name", "flight_count"
    )


def get_named_routes(graph: PropertyGraph) -> DataFrame:
    """Return ``source``, ``destination`` and ``distance`` for routes with a vertex at both ends."""
    return graph.triplets().selectExpr(
        "src_name AS source", "dst_name AS destination", "distance"
    )


def greatest_distances(named_routes: DataFrame, count: int = 10) -> DataFrame:
    """Return the longest distinct distances, each with its alphabetically first route.

    Expects the output of `get_named_routes`.
    """
    deduplicated_df = top_n_per_group(
        named_routes, ["distance"], ["source", "destination"], 1
    ).drop("place")
    return top_n(deduplicated_df, [F.desc("distance")], count)


def describe_longest_routes(named_routes: DataFrame, count: int = 10) -> DataFrame:
    """Format each of the longest routes from `get_named_routes` as a sentence."""
    template = "distance from %s to %s is: %s"
    description = F.format_string(template, "source", "destination", "distance").alias(
        "route"
    )
    longest_df = top_n(
        named_routes, [F.desc("distance"), "source", "destination"], count
    )
    return longest_df.select("place", description)
