"""Property graph model and single-pass graph queries."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.operators.joins import fanout_join, is_small_and_even, lookup_join


@dataclass(frozen=True)
class PropertyGraph:
    """A graph of vertices and edges. Duplicate rows, duplicate ids and self-loops are preserved."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        required_columns = [("vertices", "id"), ("edges", "src"), ("edges", "dst")]
        for table, column in required_columns:
            if column not in getattr(self, table).columns:
                raise ValueError(f"the {table} lack the column {column!r}")

    @classmethod
    def from_rows(
        cls, spark: SparkSession, vertices: Iterable[tuple], edges: Iterable[tuple]
    ) -> "PropertyGraph":
        """Create a graph from ``(id, name)`` and ``(src, dst, distance)`` tuples."""
        return cls(
            spark.createDataFrame(list(vertices), "id bigint, name string"),
            spark.createDataFrame(list(edges), "src bigint, dst bigint, distance int"),
        )

    def triplets(self) -> DataFrame:
        """Return each edge with the properties of its endpoints as ``src_*`` and ``dst_*``.

        Edges with an endpoint missing from ``vertices`` are dropped. A duplicate vertex id
        duplicates its edges.
        """
        join = (
            DataFrame.join if is_small_and_even(self.vertices, ["id"]) else fanout_join
        )
        triplets, vertex_columns = self.edges, []
        for endpoint in ("src", "dst"):
            vertices = _prefix_vertex_columns(self.vertices, endpoint)
            triplets = join(triplets, vertices, [endpoint])
            vertex_columns += vertices.columns
        return triplets.select(
            *vertex_columns,
            *(name for name in self.edges.columns if name not in vertex_columns),
        )

    def degrees(self) -> DataFrame:
        """Return the `degrees` of all edge endpoints, including ids missing from ``vertices``."""
        return degrees(self.edges)

    def integrity_findings(self) -> DataFrame:
        """Report ids that would drop, duplicate or distort results, with affected row counts.

        The findings are 'repeated_id', 'unlisted_id', 'no_routes', 'self_loop' and
        'parallel_routes'. The last counts an id's extra edges to the same destinations.
        """
        edge_count = F.col("count")
        is_self_loop = F.col("src") == F.col("dst")
        endpoint_counts = (
            self.edges.groupBy("src", "dst")
            .count()
            .withColumn("id", F.explode(F.array_distinct(F.array("src", "dst"))))
            .select(
                "id",
                edge_count.alias("touching"),
                F.when(is_self_loop, edge_count).alias("loops"),
                F.when(F.col("id") == F.col("src"), edge_count - 1).alias("surplus"),
            )
        )
        vertex_rows = self.vertices.select("id", F.lit(1).alias("listed"))
        count_columns = ["listed", "touching", "loops", "surplus"]
        num_vertex_rows, num_incident_edges, num_self_loops, num_parallel_edges = (
            F.zeroifnull(F.sum(name)) for name in count_columns
        )
        findings = {
            "repeated_id": F.when(num_vertex_rows > 1, num_vertex_rows),
            "unlisted_id": F.when(num_vertex_rows == 0, num_incident_edges),
            "no_routes": F.when(num_incident_edges == 0, num_vertex_rows),
            "self_loop": num_self_loops,
            "parallel_routes": num_parallel_edges,
        }
        return (
            endpoint_counts.unionByName(vertex_rows, allowMissingColumns=True)
            .groupBy("id")
            .agg(*(count.alias(name) for name, count in findings.items()))
            .unpivot("id", list(findings), "finding", "row_count")
            .filter(F.col("row_count") > 0)
            .select("finding", "id", "row_count")
        )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``in_degree``, ``out_degree`` and total ``degree`` for each id in ``edges``."""
    return (
        edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
        .groupBy("id")
        .agg(
            F.count_if(F.col("end") == 1).alias("in_degree"),
            F.count_if(F.col("end") == 0).alias("out_degree"),
            F.count("*").alias("degree"),
        )
    )


def get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row per edge endpoint, without deduplicating."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    swapped = {"src": "dst", "dst": "src"}
    return edges.select(
        *(F.col(swapped.get(name, name)).alias(name) for name in edges.columns)
    )


def expand_edge_pairs(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Expand each edge into one edge per column pair, e.g. ``("dst", "src")`` for its reverse."""
    edge_structs = [
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")) for src, dst in pairs
    ]
    return edges.select(F.inline(F.array(*edge_structs)))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with the smaller id as ``src``, dropping self-loops."""
    min_id = F.least("src", "dst").alias("src")
    max_id = F.greatest("src", "dst").alias("dst")
    return edges.filter(F.col("src") != F.col("dst")).select(min_id, max_id).distinct()


def join_vertex_attributes(
    edges: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``attributes`` (one row per ``id``) to both endpoints as ``src_*`` and ``dst_*``."""
    joined = edges
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            joined,
            _prefix_vertex_columns(attributes, endpoint),
            [endpoint],
            how,
            counted_on=edges,
        )
    return joined


def lot(column: str, seed: int) -> Column:
    """Return a seeded hash of an id column, for use as a pseudorandom rank.

    xxhash64 is injective on a single integer, so distinct ids never tie.
    """
    return F.xxhash64(F.lit(seed), column)


def with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add the row count of each row's group as ``size_col``. Groups may be heavily skewed."""
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias(size_col))
    return lookup_join(df, group_sizes, [group_col]).select(*df.columns, size_col)


def _prefix_vertex_columns(vertices: DataFrame, endpoint: str) -> DataFrame:
    return vertices.toDF(
        *(
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        )
    )
