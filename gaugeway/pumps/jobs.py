"""Batch jobs on pump data. Inputs are headerless CSV files or Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.operators.joins import rows_per_key
from gaugeway.operators.measures import round_mean
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import materialize_with
from gaugeway.plans.sizing import repartition_if_small
from gaugeway.pumps import alerts, fleet, forecast, resampling, statistics, timeline
from gaugeway.pumps.daily_table import DailyPressureTable
from gaugeway.pumps.readings import (
    MEASURES,
    TIME_FORMAT,
    event_time,
    parse_readings,
    compute_delivery_quality,
    with_time_formats,
)
from gaugeway.sinks.output import JobOutput, preview
from gaugeway.sources.csv_files import read_lookup_table
from gaugeway.sources.lines import read_lines
from gaugeway.sources.schemas import (
    READING_SCHEMA,
    TABLE_SCHEMAS,
    VENDOR_SCHEMA,
    VISIT_SCHEMA,
)
from gaugeway.sources.tables import read_parquet


def load_readings(spark: SparkSession, lines: str, output: str) -> JobOutput:
    """Load raw pump lines into the typed table ``readings``, flagging malformed records."""
    out = JobOutput(spark, output)
    readings_df = parse_readings(read_lines(spark, lines))
    out.write(
        "readings", readings_df, records=F.count("*"), malformed=F.count_if("malformed")
    )
    return out.report()


def load_register(spark: SparkSession, vendors: str, output: str) -> JobOutput:
    """Load the vendor register into ``register``, flagging duplicate IDs and bad coordinates."""
    out = JobOutput(spark, output)
    out.write(
        "register",
        fleet.parse_vendor_register(read_lookup_table(spark, vendors, VENDOR_SCHEMA)),
        register_rows=F.count("*"),
        repeated_rows=F.count_if("repeated_resid"),
        bad_positions=F.count_if("bad_position"),
    )
    return out.report()


def time_readings(
    spark: SparkSession, readings: str, output: str, time_formats: str = TIME_FORMAT
) -> JobOutput:
    """Write each reading's parsed timestamp to ``event_times`` and report how many are null."""
    event_times_df = read_lookup_table(spark, readings, READING_SCHEMA).select(
        "resid", "read_date", "read_time", event_time(time_formats).alias("event_time")
    )
    out = JobOutput(spark, output)
    out.write(
        "event_times",
        event_times_df,
        without_event_time=F.count_if(F.isnull("event_time")),
    )
    return out.report()


def resample_readings(
    spark: SparkSession,
    readings: str,
    output: str,
    time_formats: str = resampling.GATEWAY_TIME_FORMATS,
    slot_minutes: int = resampling.SLOT_MINUTES,
    gap_minutes: int = resampling.MAX_GAP_MINUTES,
) -> JobOutput:
    """Write each pump's fixed-interval ``series``, interpolating gaps of up to ``gap_minutes``.

    ``time_formats`` is a semicolon-separated list. Reports how many rows match none of the formats.
    """
    readings_df = read_lookup_table(spark, readings, READING_SCHEMA)
    out = JobOutput(spark, output)
    series_df = resampling.resample(
        with_time_formats(readings_df, time_formats), slot_minutes, gap_minutes
    )
    # Date and time strings have low cardinality, so group first and parse each pair only once.
    time_counts_df = readings_df.groupBy("read_date", "read_time").count()
    unparsed_count = F.sum(F.when(event_time(time_formats).isNull(), F.col("count")))
    actions = [
        partial(out.write, "series", series_df),
        time_counts_df.agg(F.zeroifnull(unparsed_count)).first,
    ]
    return out.report(without_event_time=run_concurrently(spark, actions)[1][0])


def check_deliveries(
    spark: SparkSession, deliveries: str, vendors: str, output: str
) -> JobOutput:
    """Write per-delivery ``quality`` metrics: nulls, bad timestamps, unknown pumps, duplicates."""
    vendors_df = read_lookup_table(spark, vendors, VENDOR_SCHEMA)
    issue_columns = ("null_resid", "null_psi", "bad_time", "unknown_pump", "resent")
    out = JobOutput(spark, output)
    out.write(
        "quality",
        compute_delivery_quality(_read_deliveries(spark, deliveries), vendors_df),
        **{name: F.zeroifnull(F.sum(name)) for name in ("readings", *issue_columns)},
    )
    return out.report()


def merge_deliveries(
    spark: SparkSession, deliveries: str, table: str, through_delivery: int
) -> DataFrame:
    """Incrementally merge deliveries up to ``through_delivery`` into the daily pressure ``table``.

    ``deliveries`` holds typed Parquet readings with a ``delivery`` number; only unmerged
    deliveries are read. Late-arriving rows update the days they belong to. The merge is
    idempotent and safe to retry after a partial failure.
    """
    daily_table = DailyPressureTable(spark, table)
    daily_table.merge(_read_deliveries(spark, deliveries), through_delivery)
    return daily_table.read()


def alert_report(
    spark: SparkSession,
    lines: str,
    vendors: str,
    maintenance: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
) -> JobOutput:
    """Parse raw pump lines and write statistics, alerts, and alerts with maintenance history.

    The lines are parsed in a single pass and never materialized. That pass aggregates by pump and
    day but keeps each alert in its own group, and all outputs derive from the partial aggregates.
    """
    out = JobOutput(spark, output)
    readings_df = parse_readings(read_lines(spark, lines))
    vendors_df = read_lookup_table(spark, vendors, VENDOR_SCHEMA)
    visits_df = read_lookup_table(spark, maintenance, VISIT_SCHEMA)
    alert_key = F.when(
        alerts.is_low_pressure(threshold), F.struct("line_id", *READING_SCHEMA)
    ).alias("alert")
    daily_summary = statistics.build_daily_summary(
        alert_key, records=F.count("*"), malformed=F.count_if("malformed")
    )
    count_aggs = {name: F.zeroifnull(F.sum(name)) for name in ("records", "malformed")}
    (partials_df, metrics), visits_per_pump, reading_preview = run_concurrently(
        spark,
        [
            partial(
                materialize_with, daily_summary.summarise(readings_df), **count_aggs
            ),
            partial(rows_per_key, visits_df, ["resid"]),
            partial(preview, readings_df),
        ],
    )
    alerts_df = (
        partials_df.filter(F.isnotnull("alert")).select("alert.*").drop("line_id")
    )

    def write_alerts():
        written_df = out.write("alerts", alerts_df, alerts=F.count("*"))
        out.figures.update(
            alert_schema=dict(alerts_df.dtypes), alert_preview=preview(written_df)
        )

    def write_history():
        repartitioned_df = repartition_if_small(alerts_df, growth=visits_per_pump.mean)
        out.write(
            "alerts_with_history",
            alerts.join_pump_history(repartitioned_df, vendors_df, visits_df),
        )

    def write_statistics():
        rounded_means = {
            f"avg_{name}": round_mean(f"avg_{name}", 3) for name in MEASURES
        }
        daily_stats_df = daily_summary.finish(
            daily_summary.combine(partials_df)
        ).withColumns(rounded_means)
        avg_psi = F.try_divide(F.sum("psi_sum"), F.sum("psi_values")).alias("avg_psi")
        out.write_all(
            daily_stats=daily_stats_df,
            mean_psi=partials_df.groupBy("resid").agg(avg_psi),
        )

    run_concurrently(spark, [write_alerts, write_history, write_statistics])
    return out.report(**metrics, reading_preview=reading_preview)


def fleet_report(
    spark: SparkSession,
    readings: str,
    vendors: str,
    maintenance: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
) -> JobOutput:
    """Write fleet health, alerts, episodes, anomalies, vendor rates and maintenance effects."""
    readings_df = read_lookup_table(spark, readings, READING_SCHEMA)
    vendors_df = read_lookup_table(spark, vendors, VENDOR_SCHEMA)
    visits_df = read_lookup_table(spark, maintenance, VISIT_SCHEMA)
    out = JobOutput(spark, output)
    alerts_df = out.write(
        "alerts", alerts.low_pressure(readings_df, threshold), alerts=F.count("*")
    )
    out.write_all(
        health=fleet.build_health_summary(
            readings_df, vendors_df, visits_df, threshold
        ),
        vendor_rates=fleet.compute_vendor_alert_rates(
            readings_df, vendors_df, threshold
        ),
        visit_effects=fleet.compute_maintenance_effect(
            readings_df, visits_df, threshold=threshold
        ),
        episodes=timeline.find_low_pressure_episodes(readings_df, threshold),
        anomalies=timeline.detect_pressure_anomalies(readings_df),
        last_visits=alerts.join_last_visit(alerts_df, visits_df),
        unmatched_alerts=alerts.find_unmatched_pumps(alerts_df, vendors_df, visits_df),
    )
    return out.report()


def forecast_alerts(
    spark: SparkSession,
    readings: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
) -> JobOutput:
    """Write each pump's predicted alert risk and actual label for the latest day to ``risks``."""
    risks_df = forecast.predict_next_day_risk(
        read_lookup_table(spark, readings, READING_SCHEMA), threshold
    )
    out = JobOutput(spark, output)
    out.write(
        "risks",
        risks_df,
        pumps=F.count("*"),
        mean_risk=F.avg("risk"),
        alerted=F.avg("label"),
    )
    return out.report()


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TABLE_SCHEMAS["sensor_readings"])
