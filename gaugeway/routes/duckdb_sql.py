"""What the route queries compute, stated plainly in DuckDB SQL. The tests compare the two."""

from gaugeway.functions.duckdb_sql import CSV_FIELDS, typed_fields_sql
from gaugeway.sources.schemas import FLIGHT_SCHEMA


def _graph_ctes_sql(flights):
    return f"""
WITH flown AS (
    FROM {flights} WHERE org_id NOT NULL AND origin NOT NULL AND dest_id NOT NULL AND dist NOT NULL
), airports AS (SELECT DISTINCT org_id AS airport_id, origin AS airport_name FROM flown
), routes AS (SELECT DISTINCT org_id AS src, dest_id AS dst, dist AS distance FROM flown
), triplets AS (
    SELECT src, s.airport_name AS src_name, dst, d.airport_name AS dst_name, distance
    FROM routes JOIN airports s ON s.airport_id = src JOIN airports d ON d.airport_id = dst
), degrees AS (
    SELECT direction, airport_id, count(*) AS degree
    FROM (SELECT unnest(['in', 'out', 'all', 'all']) AS direction,
                 unnest([dst, src, dst, src]) AS airport_id FROM routes)
    GROUP BY ALL
), leaders AS (
    FROM degrees
    QUALIFY row_number() OVER (PARTITION BY direction ORDER BY degree DESC, airport_id) = 1
)"""


_GRAPH_CTES = _graph_ctes_sql("flights")
_PARSED_FLIGHTS = f"""(
    SELECT {typed_fields_sql(FLIGHT_SCHEMA, empty_is_null=True)}
    FROM (SELECT {CSV_FIELDS} AS f FROM flight_lines))"""

AIRPORTS = f"{_GRAPH_CTES} FROM airports"

ROUTES = f"{_GRAPH_CTES} FROM routes"

FLIGHT_TRIPLETS = f"{_GRAPH_CTES} FROM triplets"

HIGHEST_DEGREES = f"{_GRAPH_CTES} FROM leaders"

LONG_ROUTES = f"""{_GRAPH_CTES}
SELECT row_number() OVER (ORDER BY distance DESC, src, dst) AS place, *
FROM routes WHERE distance > 1000"""

BEST_CONNECTED = f"""{_GRAPH_CTES}
SELECT direction, row_number() OVER (
           PARTITION BY direction ORDER BY degree DESC, airport_id, airport_name)::INT AS place,
       airport_id, airport_name, degree
FROM degrees JOIN airports USING (airport_id) WHERE direction <> 'all' QUALIFY place <= 3"""

GREATEST_DISTANCES = f"""{_GRAPH_CTES}
SELECT dense_rank() OVER (ORDER BY distance DESC)::INT AS place,
       src_name AS source, dst_name AS destination, distance
FROM triplets
QUALIFY place <= 10 AND row_number() OVER (PARTITION BY distance ORDER BY src_name, dst_name) = 1"""

LONGEST_SENTENCES = f"""{_GRAPH_CTES}
SELECT row_number() OVER (ORDER BY distance DESC, src_name, dst_name)::INT AS place,
       printf('distance from %s to %s is: %d', src_name, dst_name, distance) AS route
FROM triplets QUALIFY place <= 10"""

FLIGHT_NETWORK_SUMMARY = f"""{_graph_ctes_sql(_PARSED_FLIGHTS)}
SELECT (SELECT count(*) FROM airports) AS airport_count,
       (SELECT count(*) FROM routes) AS route_count,
       (SELECT count(*) FROM routes WHERE distance > 1000) AS long_route_count,
       (SELECT count(*) FROM triplets) AS triplet_count,
       max(airport_id) FILTER (direction = 'in') AS top_in_id,
       max(degree) FILTER (direction = 'in') AS top_in_degree,
       max(airport_id) FILTER (direction = 'out') AS top_out_id,
       max(degree) FILTER (direction = 'out') AS top_out_degree,
       max(airport_id) FILTER (direction = 'all') AS top_id,
       max(degree) FILTER (direction = 'all') AS top_degree
FROM leaders"""

BUSIEST_AIRPORTS = """
WITH codes AS (
    SELECT 'in' AS direction, dest_id AS airport_id, dest AS code, count(*) AS n
    FROM flights GROUP BY dest_id, dest
    UNION ALL
    SELECT 'out', org_id, origin, count(*) FROM flights GROUP BY org_id, origin
)
SELECT direction,
       row_number() OVER (PARTITION BY direction ORDER BY sum(n) DESC, airport_id)::INT AS place,
       airport_id, first(code ORDER BY code IS NULL, n DESC, code) AS airport_name,
       sum(n)::BIGINT AS flight_count
FROM codes WHERE airport_id NOT NULL GROUP BY direction, airport_id QUALIFY place <= 3"""

ONE_STOP_CONNECTIONS = f"""{_GRAPH_CTES},
links AS (
    SELECT src, dst, min(distance)::BIGINT AS length FROM routes WHERE src <> dst GROUP BY ALL)
SELECT a.src, b.dst, count(*) AS stop_count,
       first(a.dst ORDER BY a.length + b.length, a.dst) AS best_stop,
       min(a.length + b.length) AS miles
FROM links a JOIN links b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (FROM links d WHERE d.src = a.src AND d.dst = b.dst)
GROUP BY a.src, b.dst"""

AIRFIELD_TRIPLETS = """
SELECT src, s.airfield_name AS src_name, dst, d.airfield_name AS dst_name, distance
FROM air_routes JOIN airfields s ON s.airfield_id = src JOIN airfields d ON d.airfield_id = dst"""

LONG_AIR_ROUTES = "FROM air_routes WHERE distance > 1000"

AIRFIELD_SUMMARY = f"""
SELECT (SELECT count(*) FROM airfields) AS vertex_count, count(*) AS edge_count,
       count(*) FILTER (distance > 1000) AS long_route_count,
       (SELECT count(*) FROM ({AIRFIELD_TRIPLETS})) AS triplet_count
FROM air_routes"""

_IDS_CTE = "ids AS (SELECT src AS airfield_id FROM air_routes UNION SELECT dst FROM air_routes)"
_ADJACENCY_CTE = """adjacent AS (
    SELECT src, dst FROM air_routes WHERE src <> dst
    UNION SELECT dst, src FROM air_routes WHERE src <> dst)"""

AIRFIELD_DEGREES = f"""
WITH {_IDS_CTE}
SELECT *, in_degree + out_degree AS degree
FROM (SELECT airfield_id, (SELECT count(*) FROM air_routes WHERE dst = airfield_id) AS in_degree,
             (SELECT count(*) FROM air_routes WHERE src = airfield_id) AS out_degree FROM ids)"""

INTEGRITY_FINDINGS = f"""
WITH {_IDS_CTE}
SELECT 'repeated_id' AS finding, airfield_id, count(*) AS row_count
FROM airfields GROUP BY airfield_id HAVING count(*) > 1
UNION ALL
SELECT 'unlisted_id', id, count(*)
FROM (SELECT unnest(list_distinct([src, dst])) AS id FROM air_routes)
WHERE id NOT IN (SELECT airfield_id FROM airfields) GROUP BY id
UNION ALL
SELECT 'no_routes', airfield_id, count(*)
FROM airfields WHERE airfield_id NOT IN (FROM ids) GROUP BY airfield_id
UNION ALL
SELECT 'self_loop', src, count(*) FROM air_routes WHERE src = dst GROUP BY src
UNION ALL
SELECT 'parallel_routes', src, count(*) - count(DISTINCT dst)
FROM air_routes GROUP BY src HAVING count(*) > count(DISTINCT dst)"""

TRIANGLES = f"""
WITH {_IDS_CTE}, {_ADJACENCY_CTE},
closed AS (
    SELECT a.src AS airfield_id, count(*) AS pairs
    FROM adjacent a JOIN adjacent b ON b.src = a.dst AND b.src < b.dst
    JOIN adjacent c ON c.src = a.src AND c.dst = b.dst GROUP BY a.src
)
SELECT airfield_id, count(dst) AS neighbours, coalesce(max(pairs), 0) AS triangles,
       triangles / nullif(neighbours * (neighbours - 1) / 2, 0) AS clustering
FROM ids LEFT JOIN closed USING (airfield_id) LEFT JOIN adjacent ON src = airfield_id
GROUP BY airfield_id"""

_PAGERANK_STEP = """
scores_{next} AS MATERIALIZED (
    SELECT airfield_id, 0.15 / (FROM size) + 0.85 * (coalesce(inflow, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{last}
        WHERE airfield_id NOT IN (SELECT src FROM links)) / (FROM size)) AS score
    FROM ids LEFT JOIN (
        SELECT dst, sum(score / outgoing) AS inflow
        FROM links JOIN scores_{last} ON airfield_id = src GROUP BY dst) ON dst = airfield_id
)"""

PAGERANK = f"""
WITH {_IDS_CTE}, size AS (SELECT count(*) FROM ids),
links AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS outgoing
          FROM (SELECT DISTINCT src, dst FROM air_routes)),
scores_0 AS (SELECT airfield_id, 1 / (FROM size) AS score FROM ids),
{",".join(_PAGERANK_STEP.format(last=step, next=step + 1) for step in range(10))}
FROM scores_10"""

_LABEL_PROPAGATION_STEP = """
labels_{next} AS (
    SELECT dst AS airfield_id, community_id FROM voters JOIN labels_{last} ON airfield_id = src
    GROUP BY dst, community_id
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community_id) = 1
)"""

COMMUNITIES = f"""
WITH {_IDS_CTE}, {_ADJACENCY_CTE},
voters AS (FROM adjacent UNION ALL SELECT airfield_id, airfield_id FROM ids),
labels_0 AS (SELECT airfield_id, airfield_id AS community_id FROM ids),
{",".join(_LABEL_PROPAGATION_STEP.format(last=step, next=step + 1) for step in range(5))}
SELECT *, count(*) OVER (PARTITION BY community_id) AS community_size FROM labels_5"""
