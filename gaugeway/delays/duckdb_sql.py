"""DuckDB SQL reference implementations of the delay queries, used by tests to verify results."""

from gaugeway.delays.lines import FLIGHT_LAYOUT
from gaugeway.functions.duckdb_sql import (
    CSV_FIELDS,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_number_sql,
    typed_fields_sql,
)
from gaugeway.sources.schemas import FLIGHT_SCHEMA

PARSED_FLIGHTS = f"""
FROM (SELECT line_id, {typed_fields_sql(FLIGHT_LAYOUT.fields)}
      FROM (SELECT line_id, string_split(line, ',') AS f FROM flight_lines))
WHERE COLUMNS(*) NOT NULL"""

LINES_WITH_SCHEDULE = f"""
SELECT line_id FROM (SELECT line_id, string_split(line, ',') AS f FROM flight_lines)
WHERE len(f) >= 17
  AND {" AND ".join(parse_number_sql(f"f[{position}]", "int") + " NOT NULL" for position in (1, 2))}
  AND {" AND ".join(parse_number_sql(f"f[{position}]", "double") + " NOT NULL" for position in (10, 13, 16))}"""

INFERRED_TYPES = f"""
WITH fields AS (
    SELECT unnest(range(1, 18))::INT AS field_no, unnest({list(FLIGHT_SCHEMA)}) AS column_name,
           unnest({list(FLIGHT_SCHEMA.values())}) AS column_type
), texts AS (
    SELECT *, regexp_full_match(text, '{INTEGER_PATTERN}') AS whole,
           regexp_full_match(text, '{DECIMAL_PATTERN}') AS number
    FROM (SELECT unnest(range(1, 18))::INT AS field_no, unnest(f) AS text
          FROM (SELECT {CSV_FIELDS} AS f FROM flight_lines) WHERE len(f) = 17)
), counted AS (
    SELECT field_no, column_name, column_type,
           count(*) FILTER (text = '') AS empty_values,
           count(*) FILTER (whole) AS whole_values,
           count(*) FILTER (number AND NOT whole) AS decimal_values,
           count(*) FILTER (text <> '' AND NOT number) AS other_values,
           CASE WHEN other_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
                WHEN decimal_values > 0 OR count(try_cast(text AS BIGINT)) < whole_values
                    THEN 'double'
                WHEN count(try_cast(text AS INT)) < whole_values THEN 'bigint'
                ELSE 'int' END AS inferred_type
    FROM fields LEFT JOIN texts USING (field_no) GROUP BY field_no, column_name, column_type
)
SELECT * EXCLUDE (column_type),
       list_position(['int', 'bigint', 'double', 'string'], inferred_type)
           <= list_position(['int', 'bigint', 'double', 'string'], column_type) AS fits
FROM counted"""

DICTIONARIES = """
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_index
FROM (SELECT DISTINCT unnest(['carrier', 'origin', 'dest']) AS feature,
             unnest([carrier, origin, dest]) AS category FROM flights)
WHERE category NOT NULL"""

FEATURES = f"""
WITH dictionaries AS ({DICTIONARIES})
FROM (SELECT (depdelaymins > 40)::INT AS label,
             [({parse_number_sql("dofm", "int")})::DOUBLE - 1, ({parse_number_sql("dofw", "int")})::DOUBLE - 1,
              trunc(crsdeptime), trunc(crsarrtime), c.category_index, crselapsedtime,
              o.category_index, d.category_index] AS features
      FROM flights JOIN dictionaries c ON c.feature = 'carrier' AND c.category = carrier
      JOIN dictionaries o ON o.feature = 'origin' AND o.category = origin
      JOIN dictionaries d ON d.feature = 'dest' AND d.category = dest)
WHERE label NOT NULL AND list_count(features) = 8"""

_DELAY_AGGREGATES = """count(*) FILTER (depdelaymins > 40) AS delayed_count,
       avg((depdelaymins > 40)::INT) AS delay_rate"""

ROUTE_DELAYS = f"""
SELECT org_id AS src, dest_id AS dst, count(*) AS flight_count, count(DISTINCT carrier) AS carriers,
       count(*) - count(deptime) AS cancelled_count, {_DELAY_AGGREGATES},
       avg(depdelaymins) AS avg_delay, max(depdelaymins) AS max_delay
FROM flights WHERE org_id NOT NULL AND dest_id NOT NULL GROUP BY org_id, dest_id"""

DELAYS_BY_FEATURE = f"""
SELECT feature, category, count(*) AS flight_count, {_DELAY_AGGREGATES}
FROM (SELECT unnest(['carrier', 'origin', 'dest', 'dofm', 'dofw', 'hour']) AS feature,
             unnest([carrier, origin, dest, dofm, dofw, floor(crsdeptime / 100)::BIGINT::VARCHAR])
                 AS category,
             depdelaymins
      FROM flights WHERE depdelaymins NOT NULL)
GROUP BY feature, category"""

PROPAGATED_DELAYS = f"""
WITH legs AS (
    SELECT min(carrier) AS carrier, max(depdelaymins) AS depdelaymins,
           lag(max(arrdelay)) OVER (PARTITION BY tailnum, dofm ORDER BY crsdeptime) > 40
               AS inbound_late
    FROM (SELECT tailnum, dofm, crsdeptime, carrier, depdelaymins, arrdelay FROM flights)
    WHERE COLUMNS(*) NOT NULL GROUP BY tailnum, dofm, crsdeptime
)
SELECT carrier, inbound_late, count(*) AS leg_count, {_DELAY_AGGREGATES}
FROM legs WHERE inbound_late NOT NULL GROUP BY carrier, inbound_late"""
