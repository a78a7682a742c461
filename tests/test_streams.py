"""Test that streaming jobs match batch results across micro-batches, restarts and replays."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeway.plans.sizing import get_parallelism
from gaugeway.pumps import duckdb_sql as sql
from gaugeway.pumps import queries, streams
from gaugeway.pumps.alerts import low_pressure
from gaugeway.pumps.readings import FeedConfig, stream_readings
from gaugeway.pumps.statistics import daily_stats
from gaugeway.session import configured
from gaugeway.sinks.versioned import VersionedTable
from gaugeway.sources.csv_files import read_lookup_table
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.storage import ManagedFolder, get_checkpoint_root
from gaugeway.streaming.job import TriggerConfig, StreamJob
from tests.awkward import EDGE_CASE_TABLES
from tests.support import (
    LARGE_INPUT_CONF,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    rows_of,
    run_duckdb,
    write_lines,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
LINES = [line for _, line in EDGE_CASE_TABLES["sensor_lines"]]
READINGS = sorted(EDGE_CASE_TABLES["sensor_readings"], key=lambda reading: reading[-1])


def get_nth_third(rows, number):
    return rows[len(rows) * number // 3 : len(rows) * (number + 1) // 3]


def deliver_readings(folder: Path, number: int) -> Path:
    path = folder / "inbox.parquet" / f"{number}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("sensor_readings", get_nth_third(READINGS, number)), path
    )
    return path


def deliver_lines(folder: Path, number: int) -> Path:
    return Path(
        write_lines(folder / "inbox" / f"{number}.csv", get_nth_third(LINES, number))
    )


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash just after the batch was written."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, folder: Path, write_input, job, *lookup_paths):
    """Process two files as two batches, then restart to replay the second and process a third."""
    output_dir = folder / "out"
    first_file = write_input(folder, 0)
    second_file = write_input(folder, 1)
    earlier_mtime = second_file.stat().st_mtime - 10
    os.utime(first_file, (earlier_mtime, earlier_mtime))
    job(
        spark,
        str(first_file.parent),
        *lookup_paths,
        str(output_dir),
        pace=ONE_FILE_PER_BATCH,
    )
    delete_last_commits(output_dir)
    write_input(folder, 2)
    return job(
        spark,
        str(first_file.parent),
        *lookup_paths,
        str(output_dir),
        pace=ONE_FILE_PER_BATCH,
    )


@pytest.fixture
def lists(awkward_dir):
    return [
        f"{awkward_dir}/pump_vendors.parquet",
        f"{awkward_dir}/pump_maintenance.parquet",
    ]


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.append_alerts, "alerts", sql.ALERTS),
        (streams.keep_daily_stats, "daily_stats", sql.DAILY_STATS),
        (streams.keep_event_counts, "event_counts", sql.WINDOW_EVENT_COUNTS),
        (streams.keep_psi_stats, "psi_stats", sql.WINDOW_PSI_STATS),
        (streams.keep_latest_state, "latest_state", sql.LATEST_STATE),
        (streams.keep_runs, "runs", sql.WORKING_RUNS),
        (streams.drop_resent, "distinct_readings", sql.DISTINCT_READINGS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reading_streams_resume(spark, tmp_path, awkward_dir, job, table, statement):
    tables = run_with_restart(spark, tmp_path, deliver_readings, job)
    assert_matches_sql(tables[table], awkward_dir, statement)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["small_lists", "large_lists"]
)
def test_alert_history_resumes(spark, tmp_path, awkward_dir, lists, settings):
    job = streams.append_alert_history
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    paths_before = set(checkpoint_root.glob("*/*"))
    with configured(spark, settings):
        tables = run_with_restart(spark, tmp_path, deliver_readings, job, *lists)
    assert set(checkpoint_root.glob("*/*")) <= paths_before
    assert_matches_sql(tables["alerts_with_history"], awkward_dir, sql.ALERT_HISTORY)


def test_late_event_detection_is_independent_of_batch_boundaries(
    spark, tmp_path, awkward_dir
):
    tables = run_with_restart(spark, tmp_path, deliver_readings, streams.separate_late)
    assert_matches_sql(tables["window_counts"], awkward_dir, sql.WINDOW_LATENESS)
    late_event_count = sum(row[-1] for row in rows_of(tables["window_counts"]))
    assert 2 * tables["late_readings"].count() == late_event_count > 0


def test_ingestion_routes_each_line_to_readings_or_quarantine(
    spark, tmp_path, awkward_dir
):
    tables = run_with_restart(spark, tmp_path, deliver_lines, streams.ingest)
    valid_sql = f"SELECT * EXCLUDE (line_id) FROM ({sql.INGESTED_READINGS})"
    invalid_sql = f"SELECT line FROM sensor_lines ANTI JOIN ({sql.INGESTED_READINGS}) USING (line_id)"
    assert_matches_sql(tables["readings"].drop("line_id"), awkward_dir, valid_sql)
    assert_matches_sql(tables["quarantine"].select("line"), awkward_dir, invalid_sql)
    assert (tmp_path / "out" / "readings" / "event_date=2024-01-02").is_dir()


def test_duplicate_lines_in_one_file_get_unique_ids(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "a.csv", ["A,1/1/24,0:00,1,1,1,1,1,1", "junk"] * 3)
    tables = streams.ingest(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    assert len({row.line_id for df in tables.values() for row in df.collect()}) == 6


def test_all_commands_parse_malformed_numbers_consistently(spark, tmp_path, lists):
    # Includes synthetic malformed values that a plain cast would accept as numbers.
    pressures = ["1d", "2f", "-Inf", "NaN", "4.0", "80", "3"]
    input_path = write_lines(
        tmp_path / "a.csv", [f"A,1/1/24,0:00,1,1,1,1,{psi},1" for psi in pressures]
    )
    monitor_tables = streams.monitor(spark, input_path, *lists, str(tmp_path / "all"))
    standalone_tables = streams.append_alerts(
        spark, input_path, str(tmp_path / "alerts")
    )
    standalone_tables |= streams.keep_daily_stats(
        spark, input_path, str(tmp_path / "stats"), feed=FeedConfig(multiline=True)
    )
    readings_df = read_lookup_table(spark, input_path, READING_SCHEMA)
    batch_tables = {
        "alerts": low_pressure(readings_df),
        "daily_stats": daily_stats(readings_df),
    }
    for tables in (monitor_tables, standalone_tables, batch_tables):
        assert (tables["alerts"].count(), tables["daily_stats"].first().avg_psi) == (
            2,
            29.0,
        )


def test_sinks_sharing_a_stream_compute_each_batch_once(spark, tmp_path):
    input_path = write_lines(tmp_path / "a.csv", LINES[:50])
    # The UUID is nondeterministic, so recomputing a batch would produce different tokens.
    token = F.expr("reflect('java.util.UUID', 'randomUUID')").alias("token")
    stream_df = stream_readings(spark, input_path).select(token)
    job = StreamJob(spark, str(tmp_path / "out"))
    for name in "abc":
        job.append_batches(name, stream_df, lambda batch_df: batch_df)
    first_output, *other_outputs = map(rows_of, job.run().values())
    assert len(first_output) == 50 and other_outputs == [first_output, first_output]


@pytest.mark.parametrize("job", [streams.keep_daily_stats, streams.append_alerts])
def test_rejects_mismatched_output_and_checkpoint(spark, tmp_path, job):
    input_dir = str(deliver_lines(tmp_path, 0).parent)
    output_dir = tmp_path / "out"
    (table_name,) = job(spark, input_dir, str(output_dir))
    for subdir in (table_name, "_checkpoints"):
        shutil.copytree(output_dir / subdir, tmp_path / f"only{subdir}" / subdir)
        with pytest.raises(ValueError, match="does not belong"):
            job(spark, input_dir, str(tmp_path / f"only{subdir}"))


def test_write_amplification_and_version_count_stay_bounded(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    discarded_row_counts = []
    original_discard = ManagedFolder.discard
    for batch_id in range(16):
        lines = [
            f"P{n},1/1/24,{batch_id}:30,1,1,1,1,{rng.random()},1" for n in range(400)
        ]
        write_lines(tmp_path / "inbox" / f"{batch_id}.csv", lines)

    def count_parquet_rows(folder):
        return sum(
            pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
        )

    def count_and_discard(folder):
        discarded_row_counts.append(count_parquet_rows(folder.location))
        original_discard(folder)

    monkeypatch.setattr(ManagedFolder, "discard", count_and_discard)
    trigger = TriggerConfig(files_per_batch=1, retention_seconds=0)
    table_dir = tmp_path / "out" / "psi_stats"
    tables = streams.keep_psi_stats(
        spark, str(tmp_path / "inbox"), str(table_dir.parent), trigger
    )
    assert tables["psi_stats"].count() == count_parquet_rows(table_dir) == 16 * 800
    assert sum(discarded_row_counts) <= 2 * count_parquet_rows(table_dir)
    assert len(list(table_dir.glob("version=*"))) <= 4


def test_timestamp_formats_and_windows_are_configurable(spark, tmp_path, lists):
    timestamps = [
        "02.01.2024,0010",
        "02.01.2024,0050",
        "1/2/24,1:01",
        "2024-01-02,1:02",
    ]
    input_path = write_lines(
        tmp_path / "a.csv", [f"A,{ts},1,1,1,1,9,1" for ts in timestamps]
    )
    options = {
        "feed": FeedConfig("dd.MM.yyyy HHmm;M/d/yy H:mm"),
        "events": streams.EventWindows("1 hour", "1 hour"),
        "psi": streams.PsiWindows("30 minutes", "10 minutes"),
    }
    for _ in range(2):
        tables = streams.all_reports(
            spark, input_path, *lists, str(tmp_path / "out"), **options
        )
        assert rows_of(streams.build_pump_overview(tables)) == [
            ("A", 3, 9.0, 0, 0, 9, 9.0, 3, 2)
        ]


def test_reports_are_sorted_only_when_requested(spark, tmp_path, lists):
    input_dir = str(deliver_readings(tmp_path, 0).parent)
    output_dir = str(tmp_path / "out")
    sorted_tables = streams.all_reports(spark, input_dir, *lists, output_dir)
    window_starts = [row.window_start for row in sorted_tables["psi_stats"].collect()]
    assert window_starts and window_starts == sorted(window_starts)
    unsorted_tables = streams.all_reports(
        spark, input_dir, *lists, output_dir, ordered=False
    )
    assert rows_of(unsorted_tables["psi_stats"]) == rows_of(sorted_tables["psi_stats"])
    assert "Sort " not in get_executed_plan(
        streams.build_pump_overview(unsorted_tables)
    )


def test_overview_merges_late_rows_in_one_scan(spark, tmp_path, lists):
    output_dir = str(tmp_path / "out")
    for number in range(2):
        input_dir = str(deliver_readings(tmp_path, number).parent)
        default_tables = streams.all_reports(
            spark, input_dir, *lists, output_dir, ordered=False
        )
    one_scan_tables = streams.all_reports(
        spark, input_dir, *lists, output_dir, ordered=False, one_scan=True
    )
    default_df = streams.build_pump_overview(default_tables)
    one_scan_df = streams.build_pump_overview(one_scan_tables)
    assert get_executed_plan(one_scan_df).count("FileScan") < get_executed_plan(
        default_df
    ).count("FileScan")
    assert "LeftSemi" not in get_executed_plan(one_scan_df)
    assert_same_rows(one_scan_df, default_df)


def test_archive_uses_one_state_store_per_core(spark, tmp_path):
    input_dir = str(deliver_readings(tmp_path, 0).parent)
    num_stores = max(get_parallelism(spark), 8)
    with configured(spark, {"spark.sql.shuffle.partitions": str(4 * num_stores)}):
        streams.archive_windows(spark, input_dir, str(tmp_path / "out"))
    assert (
        len(list(tmp_path.glob("out/_checkpoints/closed_windows/state/0/[0-9]*")))
        == num_stores
    )


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    streams.archive_windows(
        spark, str(deliver_readings(tmp_path, 0).parent), str(tmp_path / "out")
    )
    allocated_bytes = [
        512 * path.stat().st_blocks for path in local_dir.rglob("MANIFEST-*")
    ]
    assert max(allocated_bytes, default=0) < 1 << 20


def test_monitor_resumes_all_three_outputs(spark, tmp_path, awkward_dir, lists):
    tables = run_with_restart(spark, tmp_path, deliver_lines, streams.monitor, *lists)
    assert_matches_sql(
        streams.build_monitor_overview(tables), awkward_dir, sql.MONITOR_OVERVIEW
    )
    assert_matches_sql(
        tables["alerts_with_history"], awkward_dir, sql.PARSED_ALERT_HISTORY
    )
    assert not spark.streams.active


def test_window_reports_resume_and_are_sorted_by_window_start(
    spark, tmp_path, awkward_dir
):
    tables = run_with_restart(spark, tmp_path, deliver_lines, streams.window_reports)
    for report, df in {
        "events": tables["event_counts"],
        "psi": tables["psi_stats"],
    }.items():
        columns = ", ".join(df.columns)
        statement = (
            f"SELECT {columns} FROM ({sql.WINDOW_REPORTS}) WHERE report = '{report}'"
        )
        assert_matches_sql(df, awkward_dir, statement)
        window_starts = [row.window_start for row in df.collect()]
        assert window_starts == sorted(window_starts)
    reloaded_df = VersionedTable(spark, str(tmp_path / "out" / "psi_stats")).read()
    assert [row.window_start for row in reloaded_df.collect()] == window_starts


def assert_close_estimates(estimates_df, data_dir):
    exact_rows = rows_of(run_duckdb(data_dir, sql.EXACT_ACTIVE_PUMPS))
    for actual, expected in zip(rows_of(estimates_df), exact_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_active_pumps_stream_resumes(spark, tmp_path, awkward_dir):
    tables = run_with_restart(
        spark, tmp_path, deliver_readings, streams.keep_active_pumps
    )
    assert_close_estimates(tables["active_pumps"], awkward_dir)


def test_active_pump_estimates_are_accurate_on_large_input(spark, large_dir):
    assert_close_estimates(
        queries.stream_approx_active_pumps(spark, large_dir), large_dir
    )


def test_archive_writes_each_window_once_when_it_closes(spark, tmp_path):
    def run_archive(*timestamps):
        if timestamps:
            file_name = timestamps[0].replace("/", "-").replace(":", "-")
            write_lines(
                tmp_path / "inbox" / file_name,
                [f"A,{ts},1,1,1,1,1,1" for ts in timestamps],
            )
        tables = streams.archive_windows(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
        return {
            window_end: count
            for _, _, window_end, count in rows_of(tables["closed_windows"])
        }

    six_am = datetime(2024, 1, 1, 6)
    noon = datetime(2024, 1, 1, 12)
    assert run_archive("1/1/24,5:00", "1/1/24,6:00") == {}
    assert run_archive("1/1/24,5:59", "1/1/24,6:01") == {six_am: 2}
    files_before = set((tmp_path / "out" / "closed_windows").iterdir())
    assert run_archive() == {six_am: 2}
    assert set((tmp_path / "out" / "closed_windows").iterdir()) == files_before
    assert run_archive("1/1/24,4:00", "1/1/24,12:01") == {six_am: 2, noon: 5}


def test_sink_failure_stops_all_queries(spark, tmp_path):
    def raise_disk_full(batch_df, batch_id):
        raise OSError("disk full")

    readings_df = stream_readings(spark, str(deliver_lines(tmp_path, 0).parent))
    job = StreamJob(
        spark,
        str(tmp_path / "out"),
        TriggerConfig(interval="1 second", run_seconds=120),
    )
    job.append_table("copy", readings_df)
    job.each_batch("broken", readings_df, raise_disk_full)
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.run()
    assert not spark.streams.active


def test_timed_run_without_input_terminates_and_restores_session_conf(
    spark, tmp_path, lists
):
    (tmp_path / "inbox").mkdir()
    conf_before = spark.conf.getAll
    trigger = TriggerConfig(interval="1 second", run_seconds=2)
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    tables = streams.monitor(spark, input_dir, *lists, output_dir, pace=trigger)
    assert [df.count() for df in tables.values()] == [0, 0, 0]
    assert not spark.streams.active
    assert spark.conf.getAll == conf_before
