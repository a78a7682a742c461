"""Tests that the per-reading and per-minute code paths detect the same pressure anomalies."""

import random

import pytest

from gaugeway.plans.reuse import materialize
from gaugeway.pumps import timeline
from gaugeway.pumps.duckdb_sql import PRESSURE_ANOMALIES
from gaugeway.pumps.queries import psi_rolling_anomalies
from tests.support import assert_matches_sql, get_executed_plan, rows_of, write_tables


def generate_morning_readings(pump_id, count):
    """Generate synthetic readings from 2:00 to 12:00, ending in a pressure spike."""
    rng = random.Random(count)
    pressures = [round(rng.gauss(50, 1), 1) for _ in range(count - 1)] + [90.0]
    times = (
        "{}:{:02}".format(*divmod(120 + 600 * n // count, 60)) for n in range(count)
    )
    return [make_reading(pump_id, time, psi) for time, psi in zip(times, pressures)]


def make_reading(pump_id, time, psi):
    return (pump_id, "1/1/24", time, 1.0, 1.0, 1.0, 1.0, psi, 1.0, 1)


def test_low_volume_pumps_use_single_shuffle_with_group_limit(
    spark, sample_dir, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(timeline, "materialize", capture_plan_and_materialize)
    anomalies_df = psi_rolling_anomalies(spark, sample_dir)
    (plan,) = plans
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
    assert not any("sensor_readings" in path for path in anomalies_df.inputFiles())


@pytest.mark.parametrize(
    "most_listed", [timeline.MAX_HOT_KEYS, 1], ids=["few_busy", "many_busy"]
)
def test_hot_key_readings_are_not_dropped_or_duplicated(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(timeline, "MAX_HOT_KEYS", most_listed)
    counts = {"quiet": 1990, "just busy": 1997, "busy": 2001, "": 6000, None: 3000}
    afternoon_readings = [("12:00", -40.0)] * 3 + [
        ("12:01", None),
        ("12:60", 1.0),
        (None, 1.0),
    ]
    readings = [
        row
        for pump_id, count in counts.items()
        for row in generate_morning_readings(pump_id, count)
    ]
    readings += [
        make_reading(pump_id, *row) for pump_id in counts for row in afternoon_readings
    ]
    data_dir = write_tables(tmp_path, sensor_readings=readings)
    anomalies_df = psi_rolling_anomalies(spark, data_dir)
    assert anomalies_df.filter("psi IN (90, -40)").count() == 4 * 4
    assert_matches_sql(anomalies_df, data_dir, PRESSURE_ANOMALIES)


def test_hot_key_path_handles_edge_case_readings(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(timeline, "_BUSY_READINGS", 5)
    assert_matches_sql(
        psi_rolling_anomalies(spark, awkward_dir), awkward_dir, PRESSURE_ANOMALIES
    )


def test_per_reading_and_per_minute_means_are_identical(spark, sample_dir, monkeypatch):
    per_reading_rows = rows_of(
        psi_rolling_anomalies(spark, sample_dir).drop("history_sd")
    )
    monkeypatch.setattr(timeline, "_BUSY_READINGS", 1)
    assert (
        rows_of(psi_rolling_anomalies(spark, sample_dir).drop("history_sd"))
        == per_reading_rows
    )


def test_existing_event_time_keeps_microsecond_precision(spark):
    readings_df = spark.range(-100, 100).selectExpr(
        "'A' AS resid",
        "timestamp_micros(id * 61000007) AS event_time",
        "double(if(abs(id) = 50, 900, id % 2)) AS psi",
    )
    anomalies_df = timeline.detect_pressure_anomalies(readings_df).select(
        *readings_df.columns
    )
    assert rows_of(anomalies_df) == rows_of(readings_df.filter("psi = 900"))
