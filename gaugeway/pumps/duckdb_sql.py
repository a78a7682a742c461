"""What the pump queries compute, stated plainly in DuckDB SQL. The tests compare the two."""

from gaugeway.functions.duckdb_sql import (
    CSV_FIELDS,
    day,
    parse_timestamp_sql,
    typed_fields_sql,
)
from gaugeway.pumps.readings import MEASURES
from gaugeway.sources.schemas import READING_SCHEMA

_READING_COLUMNS_SQL = ", ".join(READING_SCHEMA)
_EVENT_TIME = parse_timestamp_sql("read_date", "read_time")


def _stats_sql(measures, mean="avg({})"):
    return ", ".join(
        f"max({m}) AS max_{m}, min({m}) AS min_{m}, {mean.format(m)} AS avg_{m}"
        for m in measures
    )


def _timed_readings_sql(source="sensor_readings"):
    return f"(FROM (SELECT *, {_EVENT_TIME} AS event_time FROM {source}) WHERE event_time NOT NULL)"


def sliding_windows_sql(slide_minutes: int, source: str = "sensor_readings") -> str:
    """Each timed reading in its two windows, which last twice as long as they slide."""
    slide = f"to_minutes({slide_minutes})"
    return f"""(
        SELECT *, time_bucket({slide}, event_time, TIMESTAMP '1970-01-01') - back * {slide}
                      AS window_start,
               window_start + 2 * {slide} AS window_end
        FROM (SELECT *, unnest([0, 1]) AS back FROM {_timed_readings_sql(source)}))"""


def _alert_history_sql(source):
    return f"""
        SELECT resid, read_date, psi, pump_type, vendor, event_date AS maintenance_date, technician
        FROM {source} JOIN pump_vendors USING (resid) JOIN pump_maintenance USING (resid)
        WHERE psi < 5"""


def _event_counts_sql(source):
    return f"""
        SELECT resid, window_start, window_end, count(resid) AS total_events
        FROM {sliding_windows_sql(360, source)} GROUP BY ALL"""


def _psi_windows_sql(source):
    return f"""
        SELECT resid, read_date, window_start, window_end, {_stats_sql(["psi"])}
        FROM {sliding_windows_sql(5, source)} GROUP BY ALL"""


PARSED_READINGS = f"""
SELECT line_id, {_READING_COLUMNS_SQL},
       len(f) <> 9 OR len(list_filter(f[4:9], lambda x: x <> ''))
                      > list_count([{", ".join(MEASURES)}]) AS malformed
FROM (SELECT line_id, f, {typed_fields_sql(READING_SCHEMA, empty_is_null=True)}
      FROM (SELECT line_id, {CSV_FIELDS} AS f FROM sensor_lines WHERE trim(line, ' ') <> ''))"""
_PARSED_READINGS_SUBQUERY = f"({PARSED_READINGS})"

INGESTED_READINGS = f"""
SELECT line_id, resid, event_time::DATE AS event_date, event_time, {", ".join(MEASURES)}
FROM {_timed_readings_sql(_PARSED_READINGS_SUBQUERY)} WHERE NOT malformed"""

EVENT_TIMES = f"""
SELECT resid, read_date, read_time, {_EVENT_TIME} AS event_time FROM sensor_readings"""

DISTINCT_READINGS = f"SELECT DISTINCT {_READING_COLUMNS_SQL} FROM sensor_readings"

DELIVERY_QUALITY = f"""
SELECT delivery, count(*) AS readings,
       count(*) - count(resid) AS null_resid,
       count(*) - count(psi) AS null_psi,
       count(*) - count({_EVENT_TIME}) AS bad_time,
       count(resid) FILTER (resid NOT IN (SELECT resid FROM pump_vendors WHERE resid NOT NULL))
           AS unknown_pump,
       count(*) FILTER (copy > 1) AS resent
FROM (SELECT *, row_number() OVER (PARTITION BY {_READING_COLUMNS_SQL} ORDER BY delivery) AS copy
      FROM sensor_readings)
GROUP BY delivery"""

TYPED_REGISTER = f"""
SELECT resid, pump_type, {day("v.purchase_date")} AS purchase_date,
       {day("v.service_date")} AS service_date, vendor, latitude, longitude,
       count(resid) OVER (PARTITION BY resid) > 1 AS repeated_resid,
       (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE AS bad_position
FROM pump_vendors v"""

ALERTS = f"SELECT {_READING_COLUMNS_SQL} FROM sensor_readings WHERE psi < 5"

ALERT_HISTORY = _alert_history_sql("sensor_readings")

PARSED_ALERT_HISTORY = _alert_history_sql(_PARSED_READINGS_SUBQUERY)

UNMATCHED_ALERTS = """
FROM (SELECT *, EXISTS (FROM pump_vendors v WHERE v.resid = a.resid) AS has_vendor,
             EXISTS (FROM pump_maintenance m WHERE m.resid = a.resid) AS has_maintenance
      FROM (SELECT resid, count(*) AS alerts, min(psi) AS min_psi
            FROM sensor_readings WHERE psi < 5 GROUP BY resid) a)
WHERE NOT (has_vendor AND has_maintenance)"""

ALERT_LAST_VISIT = f"""
WITH alerts AS (
    SELECT *, row_number() OVER () AS alert, {day("read_date")} AS day
    FROM sensor_readings WHERE psi < 5
), visits AS (SELECT *, {day("event_date")} AS visit_date FROM pump_maintenance)
SELECT a.resid, read_date, read_time, psi, visit_date, technician, description,
       (day - visit_date)::INT AS days_since
FROM alerts a LEFT JOIN visits v ON a.resid = v.resid AND visit_date <= day
QUALIFY row_number() OVER (
    PARTITION BY alert
    ORDER BY visit_date DESC, technician NULLS LAST, description NULLS LAST) = 1"""

MEAN_PSI = "SELECT resid, avg(psi) AS avg_psi FROM sensor_readings GROUP BY resid"

DAILY_STATS = (
    f"SELECT resid, read_date, {_stats_sql(MEASURES)} FROM sensor_readings GROUP BY ALL"
)

ROUNDED_DAILY_STATS = f"""
SELECT resid, read_date, {_stats_sql(MEASURES, "round(avg({})::DECIMAL(38, 10), 3)::DOUBLE")}
FROM sensor_readings GROUP BY ALL"""

MERGED_DAILY_PRESSURE = f"""
SELECT resid, read_date, count(*) AS readings, count(psi) AS psi_values, {_stats_sql(["psi"])},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS last_change
FROM (SELECT *, delivery = max(delivery) OVER () AS is_new FROM sensor_readings)
GROUP BY resid, read_date"""

WINDOW_MEASURE_STATS = f"""
SELECT resid, window_start, window_end, count(*) AS readings, {_stats_sql(MEASURES)}
FROM {sliding_windows_sql(5)} GROUP BY ALL"""

WINDOW_EVENT_COUNTS = _event_counts_sql("sensor_readings")

WINDOW_PSI_STATS = _psi_windows_sql("sensor_readings")

CLOSED_WINDOWS = f"""
FROM ({WINDOW_EVENT_COUNTS})
WHERE window_end <= (SELECT max(event_time) FROM {_timed_readings_sql()}) - INTERVAL 30 SECOND"""

WINDOW_REPORTS = f"""
SELECT report, resid, read_date, window_start, window_end, total_events, max_psi, min_psi, avg_psi
FROM (SELECT 'events' AS report, * FROM ({_event_counts_sql(_PARSED_READINGS_SUBQUERY)})
      UNION ALL BY NAME
      SELECT 'psi' AS report, * FROM ({_psi_windows_sql(_PARSED_READINGS_SUBQUERY)}))"""

MONITOR_OVERVIEW = f"""
SELECT d.*, alert_rows * (SELECT count(*) FROM pump_vendors v WHERE v.resid = d.resid)
            * (SELECT count(*) FROM pump_maintenance m WHERE m.resid = d.resid) AS enriched_rows
FROM (SELECT resid, read_date, {_stats_sql(["psi"])}, count(*) FILTER (psi < 5) AS alert_rows
      FROM {_PARSED_READINGS_SUBQUERY} GROUP BY ALL) d"""

WINDOW_LATENESS = f"""
WITH deadlines AS (
    SELECT delivery, max(max(event_time)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 30 SECOND AS deadline
    FROM {_timed_readings_sql()} GROUP BY delivery
)
SELECT resid, window_start, window_end,
       count(*) FILTER (deadline IS NULL OR event_time >= deadline) AS on_time_events,
       count(*) FILTER (event_time < deadline) AS late_events
FROM {sliding_windows_sql(360)} JOIN deadlines USING (delivery) GROUP BY ALL"""

EXACT_ACTIVE_PUMPS = f"""
SELECT window_start, window_end, count(*) AS readings, count(DISTINCT resid) AS pumps,
       count(DISTINCT resid) FILTER (psi < 5) AS alerting_pumps
FROM {sliding_windows_sql(360)} WHERE resid NOT NULL GROUP BY ALL"""

_PRESSURE_TIMELINE = f"""(
    SELECT resid, event_time, psi FROM {_timed_readings_sql()} WHERE resid NOT NULL AND psi NOT NULL)"""

LATEST_STATE = f"""
SELECT resid, event_time, psi, psi < 5 AS in_alert,
       max(event_time) FILTER (psi < 5) OVER (PARTITION BY resid) AS last_alert_time
FROM {_PRESSURE_TIMELINE}
QUALIFY row_number() OVER (PARTITION BY resid ORDER BY event_time DESC, psi) = 1"""

LOW_EPISODES = f"""
WITH minutes AS (
    SELECT resid, event_time, count(*) FILTER (psi < 5) AS alerts, min(psi) AS min_psi
    FROM {_PRESSURE_TIMELINE} GROUP BY ALL
), marked AS (
    SELECT *, (lag(alerts) OVER pump > 0
               AND event_time <= lag(event_time) OVER pump + INTERVAL 10 MINUTE)
              IS NOT TRUE AS opens
    FROM minutes WINDOW pump AS (PARTITION BY resid ORDER BY event_time)
)
SELECT resid, min(event_time) AS first_time, max(event_time) AS last_time,
       sum(alerts)::BIGINT AS alerts, min(min_psi) AS min_psi
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY resid ORDER BY event_time) AS episode
      FROM marked WHERE alerts > 0)
GROUP BY resid, episode"""

WORKING_RUNS = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY resid ORDER BY event_time)
                           + INTERVAL 10 MINUTE AS opens
    FROM {_timed_readings_sql()} WHERE resid NOT NULL
)
SELECT resid, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS readings,
       count(*) FILTER (psi < 5) AS alerts, avg(psi) AS avg_psi
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY resid ORDER BY event_time) AS run
      FROM marked)
GROUP BY resid, run"""

PRESSURE_ANOMALIES = f"""
SELECT resid, event_time, psi, count(*) OVER history AS history_rows,
       avg(psi) OVER history AS history_mean, stddev_samp(psi) OVER history AS history_sd
FROM {_PRESSURE_TIMELINE}
WINDOW history AS (PARTITION BY resid ORDER BY event_time
                   RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY history_rows >= 10 AND min(psi) OVER history < max(psi) OVER history
        AND abs(psi - history_mean) > 3 * history_sd"""

VENDOR_ALERT_RATES = """
SELECT vendor, pump_type, count(DISTINCT resid) AS pumps, count(psi) AS readings,
       count(*) FILTER (psi < 5) AS alerts,
       count(DISTINCT resid) FILTER (psi < 5) AS alerting_pumps,
       alerts / nullif(readings, 0) AS alert_rate
FROM (SELECT DISTINCT resid, vendor, pump_type FROM pump_vendors WHERE resid NOT NULL)
LEFT JOIN sensor_readings USING (resid)
GROUP BY vendor, pump_type"""

MAINTENANCE_EFFECT = f"""
SELECT resid, visit_date,
       count(*) FILTER (day < visit_date) AS readings_before,
       count(*) FILTER (day < visit_date AND psi < 5) AS alerts_before,
       avg(psi) FILTER (day < visit_date) AS avg_psi_before,
       count(*) FILTER (day > visit_date) AS readings_after,
       count(*) FILTER (day > visit_date AND psi < 5) AS alerts_after,
       avg(psi) FILTER (day > visit_date) AS avg_psi_after
FROM (SELECT DISTINCT resid, {day("event_date")} AS visit_date FROM pump_maintenance)
JOIN (SELECT resid, psi, {day("read_date")} AS day FROM sensor_readings) USING (resid)
WHERE psi NOT NULL AND abs(day - visit_date) IN (1, 2)
GROUP BY resid, visit_date"""

HEALTH_SUMMARY = f"""
SELECT resid, coalesce(listed, false) AS registered, coalesce(r.readings, 0) AS readings,
       coalesce(r.alerts, 0) AS alerts, coalesce(m.visits, 0) AS visits, avg_psi,
       last_reading_date, last_alert_date, last_visit_date
FROM (SELECT resid, count(*) AS readings, count(*) FILTER (psi < 5) AS alerts, avg(psi) AS avg_psi,
             max({day("read_date")}) AS last_reading_date,
             max({day("read_date")}) FILTER (psi < 5) AS last_alert_date
      FROM sensor_readings GROUP BY resid) r
FULL JOIN (SELECT DISTINCT resid, true AS listed FROM pump_vendors) USING (resid)
FULL JOIN (SELECT resid, count(*) AS visits, max({day("event_date")}) AS last_visit_date
           FROM pump_maintenance GROUP BY resid) m USING (resid)
WHERE resid NOT NULL"""

SORTED_PRESSURES = """
SELECT resid, list(psi ORDER BY psi) FROM sensor_readings WHERE psi NOT NULL GROUP BY resid"""

LATEST_NEXT_DAY_LABELS = f"""
WITH days AS (
    SELECT resid, {day("read_date")} AS day, count(*) FILTER (psi < 5) > 0 AS alerted
    FROM sensor_readings GROUP BY ALL)
SELECT today.resid, today.day AS stats_date, tomorrow.alerted::INT AS label
FROM days today JOIN days tomorrow ON today.resid = tomorrow.resid AND today.day + 1 = tomorrow.day
QUALIFY today.day = max(today.day) OVER ()"""


def _interpolation_sql(measure):
    measured_at = f"CASE WHEN {measure} NOT NULL THEN epoch(slot_start) END"
    t0, v0 = (f"lag({x} IGNORE NULLS) OVER pump" for x in (measured_at, measure))
    t1, v1 = (f"lead({x} IGNORE NULLS) OVER pump" for x in (measured_at, measure))
    line = f"{v0} + ({v1} - {v0}) * (epoch(slot_start) - {t0}) / ({t1} - {t0})"
    return f"coalesce({measure}, CASE WHEN {t1} - {t0} <= 600 THEN {line} END) AS {measure}"


REGULAR_SERIES = rf"""
WITH written AS (
    SELECT *, read_date || ' ' || read_time AS text FROM sensor_readings WHERE resid NOT NULL
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d')
                   THEN try_strptime(text, '%Y-%m-%d %H:%M')
                   WHEN regexp_full_match(read_time, '\d{{4}}')
                   THEN {parse_timestamp_sql("read_date", "(read_time[:2] || ':' || read_time[3:])")}
                   ELSE {_EVENT_TIME} END AS event_time
    FROM written
), slots AS (
    SELECT resid, time_bucket(INTERVAL 2 MINUTE, event_time) AS slot_start, count(*) AS readings,
           {", ".join(f"avg({m}) AS {m}" for m in MEASURES)}
    FROM timed WHERE event_time NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT a.resid, unnest(generate_series(a.slot_start, b.slot_start, INTERVAL 2 MINUTE))
                                 AS slot_start
    FROM slots a JOIN slots b ON a.resid = b.resid
    WHERE b.slot_start BETWEEN a.slot_start AND a.slot_start + INTERVAL 10 MINUTE
)
SELECT resid, slot_start, coalesce(readings, 0) AS readings,
       {", ".join(map(_interpolation_sql, MEASURES))}
FROM grid LEFT JOIN slots USING (resid, slot_start)
WINDOW pump AS (PARTITION BY resid ORDER BY slot_start)"""
