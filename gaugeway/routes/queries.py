"""Predefined route queries over a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from gaugeway.graph import components, neighbourhoods, paths, propagation
from gaugeway.graph.model import PropertyGraph
from gaugeway.routes import jobs, network
from gaugeway.sources.tables import read_table, run_on_tables


def _load_flight_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return network.build_flight_graph(read_table(spark, data_dir, "flights"))


def _load_air_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_routes")


def _load_airfield_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    airfields = read_table(spark, data_dir, "airfields")
    return jobs.build_airfield_graph(airfields, _load_air_routes(spark, data_dir))


def _rename_to_airfield_id(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("id", "airfield_id")


def flight_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the route report on raw flight lines and return its one-row summary."""
    return run_on_tables(jobs.flight_network_report, spark, data_dir, "flight_lines")[
        "summary"
    ]


def airfield_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the airfield graph report and return its one-row summary."""
    output = run_on_tables(
        jobs.airfield_report, spark, data_dir, "airfields", "air_routes"
    )
    return output["summary"]


def flight_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs and names of origin airports."""
    return _load_flight_graph(spark, data_dir).vertices.toDF(
        "airport_id", "airport_name"
    )


def flight_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct directed flight routes with their distances."""
    return _load_flight_graph(spark, data_dir).edges


def flight_route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight routes with their source and destination airport names."""
    return _load_flight_graph(spark, data_dir).triplets()


def long_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight routes longer than 1000 miles, ranked by descending distance."""
    return network.rank_routes_by_distance(
        network.filter_long_routes(flight_routes(spark, data_dir))
    )


def highest_degree_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top airport for each of in-degree, out-degree and total degree."""
    return network.get_highest_degrees(flight_routes(spark, data_dir))


def top_airports_by_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airports by incoming routes and by outgoing routes."""
    return network.best_connected(_load_flight_graph(spark, data_dir))


def top_airports_by_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airports by arriving flights and by departing flights."""
    return network.get_busiest_airports(read_table(spark, data_dir, "flights"))


def top_distinct_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest distinct distances, each with one example route."""
    return network.greatest_distances(
        network.get_named_routes(_load_flight_graph(spark, data_dir))
    )


def longest_route_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest routes formatted as sentences."""
    return network.describe_longest_routes(
        network.get_named_routes(_load_flight_graph(spark, data_dir))
    )


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest one-stop connection for airport pairs without a direct route."""
    return paths.find_one_stop_connections(flight_routes(spark, data_dir))


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air routes joined to their source and destination airfields."""
    return _load_airfield_graph(spark, data_dir).triplets()


def airfield_long_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air routes longer than 1000 miles, without deduplicating or ranking them."""
    return network.filter_long_routes(_load_air_routes(spark, data_dir))


def airfield_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airfield's in-degree, out-degree and total degree."""
    return _rename_to_airfield_id(_load_airfield_graph(spark, data_dir).degrees())


def graph_integrity_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airfield IDs that are duplicated, unknown or isolated, or have self-loops or parallel edges."""
    return _rename_to_airfield_id(
        _load_airfield_graph(spark, data_dir).integrity_findings()
    )


def airfield_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airfield's PageRank score after ten iterations."""
    return _rename_to_airfield_id(
        propagation.pagerank(_load_air_routes(spark, data_dir))
    )


def airfield_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airfields."""
    return _rename_to_airfield_id(
        propagation.detect_communities(_load_air_routes(spark, data_dir))
    )


def airfield_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the airfield graph."""
    graph = _load_airfield_graph(spark, data_dir)
    return _rename_to_airfield_id(
        components.connected_components(graph.edges, graph.vertices)
    )


def airfield_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components (groups of mutually reachable airfields)."""
    return _rename_to_airfield_id(
        components.strongly_connected_components(_load_air_routes(spark, data_dir))
    )


def shortest_miles_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path distance from the main hub to each reachable airfield."""
    return _rename_to_airfield_id(
        paths.miles_from_hub(_load_air_routes(spark, data_dir))
    )


def fewest_legs_to_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hop count from each airfield to each of the three main hubs."""
    return _rename_to_airfield_id(paths.legs_to_hubs(_load_air_routes(spark, data_dir)))


def airfield_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per airfield to measure how interconnected its neighbours are."""
    return _rename_to_airfield_id(
        neighbourhoods.count_triangles(_load_air_routes(spark, data_dir))
    )


def approx_airfield_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of airfields reachable within two hops of each airfield."""
    return _rename_to_airfield_id(
        neighbourhoods.estimate_two_hop_reach(_load_air_routes(spark, data_dir))
    )
