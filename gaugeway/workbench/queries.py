"""Predefined SQL queries over the catalog tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from gaugeway.storage import new_scratch_location
from gaugeway.workbench.catalog import Catalog, run_stream_sql

ACTIVITY_DIGEST = """
WITH pump_alerts AS (
    SELECT resid, count(*) AS n, sum(psi) AS total FROM alerts GROUP BY resid
), departures AS (
    SELECT src, count(distance) AS n, sum(distance) AS total FROM routes GROUP BY src
), user_ratings AS (
    SELECT user_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY user_id
), movie_ratings AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY movie_id
), facts AS (
    SELECT 'pressure by day' AS subject, read_date AS label, count(psi) AS n, sum(psi) AS total
    FROM readings GROUP BY read_date
    UNION ALL
    SELECT 'alert pressure of serviced pumps by vendor', vendor, n, total
    FROM pump_alerts JOIN (SELECT DISTINCT resid, vendor FROM vendors) AS makes USING (resid)
    WHERE resid IN (SELECT resid FROM maintenance)
    UNION ALL
    SELECT 'route miles by airfield', name, n, total
    FROM departures JOIN (
        SELECT airfield_id AS src, min(airfield_name) AS name FROM airfields GROUP BY airfield_id
    ) AS named USING (src)
    UNION ALL
    SELECT 'stars by gender', gender, n, total FROM user_ratings JOIN viewers USING (user_id)
    UNION ALL
    SELECT 'stars by genres', genres, n, total FROM movie_ratings JOIN movies USING (movie_id)
)
SELECT subject, label, CAST(sum(n) AS BIGINT) AS value_count,
       sum(total) / nullif(sum(n), 0) AS mean_value
FROM facts GROUP BY subject, label
"""

ALERT_WINDOWS = """
SELECT resid, window.start AS window_start, window.end AS window_end,
       count(*) AS alerts, min(psi) AS min_psi, avg(psi) AS avg_psi
FROM alerts
GROUP BY resid, window(event_time, '10 minutes', '5 minutes')
"""
ALERT_WINDOWS_COMBINED = """
sum(alerts) AS alerts; min(min_psi) AS min_psi; sum(avg_psi * alerts) / sum(alerts) AS avg_psi
"""

PSI_WINDOWS = """
SELECT resid, read_date, window.start AS window_start, window.end AS window_end,
       max(psi) AS max_psi, min(psi) AS min_psi, avg(psi) AS avg_psi, count(psi) AS psi_values
FROM readings
GROUP BY resid, read_date, window(event_time, '10 minutes', '5 minutes')
"""
PSI_WINDOWS_COMBINED = """
max(max_psi) AS max_psi; min(min_psi) AS min_psi; sum(psi_values) AS psi_values;
try_divide(sum(avg_psi * psi_values), sum(psi_values)) AS avg_psi
"""


def sql_over_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pressure, alerts, routes and ratings as a count and mean per subject and label."""
    return Catalog(spark, data_dir).sql(ACTIVITY_DIGEST)


def stream_sql_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts per pump and 10-minute sliding window using streaming SQL."""
    output = new_scratch_location(spark, "alert_windows")
    keys = "window_start, window_end, resid"
    merge_options = {"keys": keys, "combine": ALERT_WINDOWS_COMBINED}
    return run_stream_sql(spark, data_dir, ALERT_WINDOWS, output, **merge_options)[
        "result"
    ]


def stream_sql_psi_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pressure per pump, date and 10-minute sliding window using streaming SQL."""
    output = new_scratch_location(spark, "psi_windows")
    keys = "window_start, window_end, resid, read_date"
    merge_options = {"keys": keys, "combine": PSI_WINDOWS_COMBINED}
    tables = run_stream_sql(spark, data_dir, PSI_WINDOWS, output, **merge_options)
    return tables["result"].drop("psi_values")
