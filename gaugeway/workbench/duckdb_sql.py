"""What the SQL queries compute, in DuckDB's dialect. The tests compare the two."""

from gaugeway.pumps.duckdb_sql import sliding_windows_sql
from gaugeway.workbench import queries

ACTIVITY_DIGEST = f"""
WITH readings AS (FROM sensor_readings), alerts AS (FROM sensor_readings WHERE psi < 5),
     vendors AS (FROM pump_vendors), maintenance AS (FROM pump_maintenance),
     routes AS (FROM air_routes)
FROM ({queries.ACTIVITY_DIGEST})"""

ALERT_WINDOWS = f"""
SELECT resid, window_start, window_end, count(*) AS alerts, min(psi) AS min_psi, avg(psi) AS avg_psi
FROM {sliding_windows_sql(5)} WHERE psi < 5 GROUP BY ALL"""
