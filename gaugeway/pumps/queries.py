"""Predefined pump queries over a data directory. Each takes ``(spark, data_dir)``.

Queries that write output use a new scratch directory and return the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.pumps import alerts, fleet, forecast, jobs, statistics, streams, timeline
from gaugeway.pumps.readings import compute_delivery_quality
from gaugeway.sources.tables import read_table, run_on_tables, get_table_location
from gaugeway.storage import new_scratch_location


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _load_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pump_vendors")


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pump_maintenance")


def _run_stream_job(job, spark: SparkSession, data_dir: str) -> streams.Tables:
    return run_on_tables(job, spark, data_dir, "sensor_readings")


def pump_alert_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch report on raw lines and return its alerts with maintenance history."""
    input_tables = ("sensor_lines", "pump_vendors", "pump_maintenance")
    return run_on_tables(jobs.alert_report, spark, data_dir, *input_tables)[
        "alerts_with_history"
    ]


def sensor_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw pump lines as typed readings, flagging malformed records."""
    return run_on_tables(jobs.load_readings, spark, data_dir, "sensor_lines")[
        "readings"
    ]


def pump_register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pump register, parsing dates and flagging duplicate pumps and invalid coordinates."""
    return run_on_tables(jobs.load_register, spark, data_dir, "pump_vendors")[
        "register"
    ]


def sensor_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's event time and report how many readings have none."""
    return run_on_tables(jobs.time_readings, spark, data_dir, "sensor_readings")[
        "event_times"
    ]


def sensor_quality_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, invalid timestamps, unregistered-pump readings and duplicates per delivery."""
    return compute_delivery_quality(
        _load_readings(spark, data_dir), _load_vendors(spark, data_dir)
    )


def low_psi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose pressure is below the alert threshold."""
    return alerts.low_pressure(_load_readings(spark, data_dir))


def alerts_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert with its pump's vendor and full maintenance history."""
    alerts_df = low_psi_alerts(spark, data_dir)
    return alerts.join_pump_history(
        alerts_df, _load_vendors(spark, data_dir), _load_visits(spark, data_dir)
    )


def alerts_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerting pumps that are missing from the register or the maintenance log."""
    alerts_df = low_psi_alerts(spark, data_dir)
    return alerts.find_unmatched_pumps(
        alerts_df, _load_vendors(spark, data_dir), _load_visits(spark, data_dir)
    )


def alert_last_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert with its pump's latest maintenance visit as of the alert date."""
    return alerts.join_last_visit(
        low_psi_alerts(spark, data_dir), _load_visits(spark, data_dir)
    )


def pump_mean_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pressure per pump."""
    return statistics.mean_psi(_load_readings(spark, data_dir))


def pump_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and mean (to three decimals) of the six measures per pump and day."""
    return statistics.daily_stats(_load_readings(spark, data_dir), decimals=3)


def approx_psi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th pressure percentiles per pump."""
    return statistics.compute_psi_quantiles(_load_readings(spark, data_dir))


def window_measure_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill statistics of all measures over sliding 10-minute windows."""
    return statistics.compute_window_measure_stats(_load_readings(spark, data_dir))


def window_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill event counts over sliding 12-hour windows."""
    return statistics.window_event_counts(_load_readings(spark, data_dir))


def vendor_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-pressure alert rate per vendor and pump type."""
    return fleet.compute_vendor_alert_rates(
        _load_readings(spark, data_dir), _load_vendors(spark, data_dir)
    )


def maintenance_psi_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pressure and alerts in the two days before and after each maintenance date."""
    return fleet.compute_maintenance_effect(
        _load_readings(spark, data_dir), _load_visits(spark, data_dir)
    )


def pump_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per pump from the readings, register and maintenance log."""
    return fleet.build_health_summary(
        _load_readings(spark, data_dir),
        _load_vendors(spark, data_dir),
        _load_visits(spark, data_dir),
    )


def low_psi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive low-pressure minutes into episodes."""
    return timeline.find_low_pressure_episodes(_load_readings(spark, data_dir))


def pump_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each pump's operating runs from historical readings."""
    return timeline.whole_runs(timeline.day_runs(_load_readings(spark, data_dir)))


def psi_rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings whose pressure deviates sharply from the pump's previous hour."""
    return timeline.detect_pressure_anomalies(_load_readings(spark, data_dir))


def pump_next_day_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pump's alert risk for the day after the latest example date."""
    return forecast.predict_next_day_risk(_load_readings(spark, data_dir))


def daily_stats_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily pressure stats for all but the latest delivery, then merge it in incrementally."""
    latest_delivery = (
        _load_readings(spark, data_dir).agg(F.max("delivery")).first()[0] or 0
    )
    source_path = get_table_location(data_dir, "sensor_readings")
    target_path = new_scratch_location(spark, "daily")
    jobs.merge_deliveries(spark, source_path, target_path, latest_delivery - 1)
    return jobs.merge_deliveries(spark, source_path, target_path, latest_delivery)


def pump_resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pump's measures to two-minute slots, interpolating gaps of up to ten minutes."""
    return run_on_tables(jobs.resample_readings, spark, data_dir, "sensor_readings")[
        "series"
    ]


def pump_monitor_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-output monitor on raw lines and return its overview per pump and day."""
    input_tables = ("sensor_lines", "pump_vendors", "pump_maintenance")
    return streams.build_monitor_overview(
        run_on_tables(streams.monitor, spark, data_dir, *input_tables)
    )


def pump_window_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both window reports on raw lines and return their union, labeled by ``report``."""
    reports = run_on_tables(streams.window_reports, spark, data_dir, "sensor_lines")
    events_df = reports["event_counts"].withColumn("report", F.lit("events"))
    psi_df = reports["psi_stats"].withColumn("report", F.lit("psi"))
    key_cols = ["report", "resid", "read_date", "window_start", "window_end"]
    combined_df = events_df.unionByName(psi_df, allowMissingColumns=True)
    return combined_df.select(
        *key_cols, "total_events", "max_psi", "min_psi", "avg_psi"
    )


def pump_window_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the closed 12-hour windows of a watermarked stream as CSV and return them."""
    return _run_stream_job(streams.archive_windows, spark, data_dir)["closed_windows"]


def stream_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines as a stream and return the typed readings table."""
    return run_on_tables(streams.ingest, spark, data_dir, "sensor_lines")["readings"]


def stream_low_psi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream low-pressure alerts to a CSV directory and return them."""
    return _run_stream_job(streams.append_alerts, spark, data_dir)["alerts"]


def stream_alerts_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed alerts with the pump register and the maintenance log."""
    input_tables = ("sensor_readings", "pump_vendors", "pump_maintenance")
    output_tables = run_on_tables(
        streams.append_alert_history, spark, data_dir, *input_tables
    )
    return output_tables["alerts_with_history"]


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily statistics from the readings stream."""
    return _run_stream_job(streams.keep_daily_stats, spark, data_dir)["daily_stats"]


def stream_window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per pump and sliding 12-hour window."""
    return _run_stream_job(streams.keep_event_counts, spark, data_dir)["event_counts"]


def stream_window_psi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming pressure statistics per pump and sliding 10-minute window."""
    return _run_stream_job(streams.keep_psi_stats, spark, data_dir)["psi_stats"]


def stream_window_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late readings per pump and 12-hour window."""
    return _run_stream_job(streams.separate_late, spark, data_dir)["window_counts"]


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings stream."""
    return _run_stream_job(streams.drop_resent, spark, data_dir)["distinct_readings"]


def stream_pump_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each pump's latest pressure and alert state from the readings stream."""
    return _run_stream_job(streams.keep_latest_state, spark, data_dir)["latest_state"]


def stream_pump_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the readings stream into operating runs per pump."""
    return _run_stream_job(streams.keep_runs, spark, data_dir)["runs"]


def stream_approx_active_pumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting and alerting pumps per 12-hour window of the readings stream."""
    return _run_stream_job(streams.keep_active_pumps, spark, data_dir)["active_pumps"]
