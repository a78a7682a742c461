"""Streaming jobs on pump data.

Each takes an input location and an output folder, returns its tables by name, and resumes
where it stopped when it is run again on the same folder. A ``lines`` location holds CSV
files or a Parquet table of raw lines; a ``readings`` location CSV files or typed Parquet.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.functions.clock import parse_date, to_utc_date
from gaugeway.operators.measures import WindowSpec, count_and_mean
from gaugeway.plans.reuse import with_column_no_pushdown
from gaugeway.pumps import alerts, statistics, timeline
from gaugeway.pumps.lateness import ALLOWED_LATENESS_SECONDS, LateReadingTracker
from gaugeway.pumps.readings import (
    MEASURES,
    TIME_FORMAT,
    FeedConfig,
    event_time,
    parse_readings,
    stream_readings,
    filter_timed_readings,
    with_event_time,
    with_time_formats,
)
from gaugeway.sinks.versioned import (
    DEFAULT_NUM_BUCKETS,
    partition_by_bucket,
    partition_by_day,
)
from gaugeway.sources.csv_files import read_lookup_table
from gaugeway.sources.lines import make_line_id_assigner, stream_lines
from gaugeway.sources.records import parse_csv
from gaugeway.sources.schemas import (
    READING_SCHEMA,
    TABLE_SCHEMAS,
    VENDOR_SCHEMA,
    VISIT_SCHEMA,
)
from gaugeway.sources.tables import stream_files
from gaugeway.streaming.job import TriggerConfig, StreamJob

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class EventWindows:
    """The windows in which readings are counted."""

    event_window: str = statistics.TWELVE_HOUR_WINDOWS.length
    event_slide: str = statistics.TWELVE_HOUR_WINDOWS.slide

    @property
    def windows(self) -> WindowSpec:
        return WindowSpec(self.event_window, self.event_slide)


@dataclass(frozen=True)
class PsiWindows:
    """The windows of the pressure statistics."""

    psi_window: str = statistics.TEN_MINUTE_WINDOWS.length
    psi_slide: str = statistics.TEN_MINUTE_WINDOWS.slide

    @property
    def windows(self) -> WindowSpec:
        return WindowSpec(self.psi_window, self.psi_slide)


def ingest(
    spark: SparkSession,
    lines: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    time_formats: str = TIME_FORMAT,
) -> Tables:
    """Append good lines to ``readings``, stored by day, and all others to ``quarantine``.

    A good line has nine fields, readable measures and a valid date and time.
    """
    records = parse_csv(
        stream_lines(spark, lines, pace.files_per_batch), READING_SCHEMA
    )
    when_taken = F.when(~F.col("malformed"), event_time(time_formats))
    is_bad = F.isnull("event_time")
    numbered = make_line_id_assigner(spark, lines)
    checked = with_column_no_pushdown(records, "event_time", when_taken).select(
        "line_id",
        "resid",
        to_utc_date("event_time").alias("event_date"),
        "event_time",
        *MEASURES,
        F.when(is_bad, F.col("line")).alias("line"),
    )

    def good(batch):
        return numbered(batch.filter(~is_bad)).drop("line")

    def bad(batch):
        return numbered(batch.filter(is_bad)).select("line_id", "line")

    job = StreamJob(spark, output, pace)
    job.append_batches("readings", checked, good, partition_by=["event_date"])
    job.append_batches("quarantine", checked, bad)
    return job.run()


def monitor(
    spark: SparkSession,
    lines: str,
    vendors: str,
    maintenance: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> Tables:
    """Keep ``daily_stats``, the CSV folder ``alerts`` and ``alerts_with_history`` up to date."""
    readings = parse_readings(stream_lines(spark, lines, pace.files_per_batch)).select(
        *READING_SCHEMA
    )
    job = StreamJob(spark, output, pace)
    _add_monitor(job, readings, vendors, maintenance, threshold)
    return job.run()


def build_monitor_overview(tables: Tables) -> DataFrame:
    """Per pump and day, the pressure statistics of `monitor` and its alerts in both outputs."""
    keys = ["resid", "read_date"]
    pressure = ["max_psi", "min_psi", "avg_psi"]
    rows = tables["daily_stats"].select(*keys, *pressure)
    counted = {
        "alert_rows": tables["alerts"],
        "enriched_rows": tables["alerts_with_history"],
    }
    for name, table in counted.items():
        rows = rows.unionByName(
            table.select(*keys, F.lit(1).alias(name)), allowMissingColumns=True
        )
    return rows.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in pressure),
        *(F.count(name).alias(name) for name in counted),
    )


def window_reports(
    spark: SparkSession,
    lines: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    time_formats: str = TIME_FORMAT,
    events: EventWindows = EventWindows(),
    psi: PsiWindows = PsiWindows(),
) -> Tables:
    """Keep both sliding-window reports, ``event_counts`` and ``psi_stats``, up to date."""
    parsed = parse_readings(stream_lines(spark, lines, pace.files_per_batch))
    readings = filter_timed_readings(with_time_formats(parsed, time_formats))
    readings = readings.select("resid", "read_date", "event_time", "psi")
    job = StreamJob(spark, output, pace)
    _add_event_counts(job, readings, events)
    _add_psi_stats(job, readings, psi)
    return job.run()


def all_reports(
    spark: SparkSession,
    readings: str,
    vendors: str,
    maintenance: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
    events: EventWindows = EventWindows(),
    psi: PsiWindows = PsiWindows(),
    *,
    ordered: bool = True,
    one_scan: bool = False,
) -> Tables:
    """Keep the monitor's three outputs, both window reports and the window archive up to date.

    A caller that only sums the returned reports up does not need them ``ordered`` by window.
    With ``one_scan`` they may hold partial results, which `pump_overview` combines as it sums.
    """
    stream = with_event_time(
        stream_readings(spark, readings, pace.files_per_batch, feed)
    )
    job = StreamJob(spark, output, pace, one_scan)
    _add_monitor(job, stream, vendors, maintenance, threshold)
    _add_event_counts(job, stream, events)
    _add_psi_stats(job, stream, psi)
    _add_archive(job, stream, events, lateness_seconds)
    return job.run(ordered)


def build_pump_overview(tables: Tables) -> DataFrame:
    """Per pump, how much each output of `all_reports` holds, and the means of its means."""

    def total(name, aggregate):
        return tables[name].groupBy("resid").agg(F.expr(aggregate))

    def means(name, summary, *columns):
        per_pump = count_and_mean(tables[name], summary.combine, "resid", "avg_psi")
        return per_pump.toDF("resid", *columns)

    # Each output shrinks to a row per pump before it is padded with the others' columns.
    parts = [
        means("daily_stats", statistics.build_daily_summary(), "day_rows", "day_psi"),
        total("alerts", "count(*) AS alert_rows"),
        total("alerts_with_history", "count(*) AS enriched_rows"),
        means(
            "psi_stats",
            statistics.build_window_psi_summary(),
            "psi_windows",
            "window_psi",
        ),
        total("event_counts", "sum(total_events) AS total_events"),
        total("closed_windows", "sum(total_events) AS archived_events"),
    ]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return rows.groupBy("resid").agg(
        *(
            (F.avg(name) if name.endswith("_psi") else F.zeroifnull(F.sum(name))).alias(
                name
            )
            for name in rows.columns[1:]
        )
    )


def archive_windows(
    spark: SparkSession,
    readings: str,
    output: str,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
    events: EventWindows = EventWindows(),
) -> Tables:
    """Append each window's event counts to the CSV folder ``closed_windows``, once.

    A window closes when the newest reading is ``lateness_seconds`` past its end. Open windows
    wait in the checkpoint, and readings for closed ones are dropped; `separate_late` keeps them.
    """
    stream = stream_readings(spark, readings, pace.files_per_batch, feed)
    job = StreamJob(spark, output, pace)
    _add_archive(job, stream, events, lateness_seconds)
    return job.run()


def append_alerts(
    spark: SparkSession,
    readings: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
) -> Tables:
    """Append low-pressure readings to the CSV folder ``alerts``."""
    stream = stream_readings(spark, readings, pace.files_per_batch, feed)
    job = StreamJob(spark, output, pace)
    job.append_csv("alerts", alerts.low_pressure(stream, threshold))
    return job.run()


def append_alert_history(
    spark: SparkSession,
    readings: str,
    vendors: str,
    maintenance: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
) -> Tables:
    """Append alerts, with their pump's vendor and visits, to ``alerts_with_history``."""
    stream = stream_readings(spark, readings, pace.files_per_batch, feed)
    job = StreamJob(spark, output, pace)
    _add_alert_history(
        job, alerts.low_pressure(stream, threshold), vendors, maintenance, threshold
    )
    return job.run()


def keep_daily_stats(
    spark: SparkSession,
    readings: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
) -> Tables:
    """Keep ``daily_stats`` of all measures current. Readings count however late they come."""
    job = StreamJob(spark, output, pace)
    _add_daily_stats(job, stream_readings(spark, readings, pace.files_per_batch, feed))
    return job.run()


def keep_event_counts(
    spark: SparkSession,
    readings: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
    events: EventWindows = EventWindows(),
) -> Tables:
    """Keep ``event_counts`` per pump and sliding window current, in window order."""
    stream = filter_timed_readings(
        stream_readings(spark, readings, pace.files_per_batch, feed)
    )
    job = StreamJob(spark, output, pace)
    _add_event_counts(job, stream.select("resid", "event_time"), events)
    return job.run()


def keep_psi_stats(
    spark: SparkSession,
    readings: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
    psi: PsiWindows = PsiWindows(),
) -> Tables:
    """Keep ``psi_stats`` per pump and sliding window current, in window order."""
    stream = filter_timed_readings(
        stream_readings(spark, readings, pace.files_per_batch, feed)
    )
    job = StreamJob(spark, output, pace)
    _add_psi_stats(job, stream.select("resid", "read_date", "event_time", "psi"), psi)
    return job.run()


def keep_latest_state(
    spark: SparkSession,
    readings: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    buckets: int = DEFAULT_NUM_BUCKETS,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
) -> Tables:
    """Keep each pump's newest pressure and alert state in ``latest_state``."""
    stream = stream_readings(spark, readings, pace.files_per_batch, feed)
    state = statistics.latest_state(stream, threshold)
    job = StreamJob(spark, output, pace)
    job.upsert(
        "latest_state", state, ["resid"], partition_by_bucket(["resid"], buckets)
    )
    return job.run()


def keep_active_pumps(
    spark: SparkSession,
    readings: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
    events: EventWindows = EventWindows(),
) -> Tables:
    """Keep estimates of reporting and alerting pumps per window in ``active_pumps``."""
    stream = stream_readings(spark, readings, pace.files_per_batch, feed)
    job = StreamJob(spark, output, pace)
    job.republish(
        "active_pumps", statistics.active_pumps(stream, threshold, events.windows)
    )
    return job.run()


def keep_runs(
    spark: SparkSession,
    readings: str,
    output: str,
    threshold: float = alerts.LOW_PSI_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
) -> Tables:
    """Group readings into each pump's working ``runs``; a late reading can unite two.

    Session windows without a watermark would keep every run in state and rewrite them all
    for each batch. Here each batch stores its own runs by day, and they are joined on reading.
    """
    stream = stream_readings(spark, readings, pace.files_per_batch, feed)
    job = StreamJob(spark, output, pace)
    job.accumulate(
        "runs",
        stream,
        timeline.build_run_summary(threshold),
        partition_by_day(to_utc_date("first_time")),
    )
    return job.run()


def drop_resent(
    spark: SparkSession,
    readings: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    feed: FeedConfig = FeedConfig(),
) -> Tables:
    """Append each reading to ``distinct_readings`` once, however late a copy of it comes."""
    stream = stream_readings(spark, readings, pace.files_per_batch, feed).select(
        *READING_SCHEMA
    )
    days = partition_by_day(to_utc_date(event_time(feed.time_formats)))
    job = StreamJob(spark, output, pace)
    job.append_unseen("distinct_readings", stream, days, ["read_date", "read_time"])
    return job.run()


def separate_late(
    spark: SparkSession,
    deliveries: str,
    output: str,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    pace: TriggerConfig = TriggerConfig(),
    time_formats: str = TIME_FORMAT,
    events: EventWindows = EventWindows(),
) -> Tables:
    """Count on-time and late readings per window, and keep the late ones in ``late_readings``.

    ``deliveries`` holds typed Parquet readings with a ``delivery`` number. Deliveries must
    arrive in ascending order; a batch may hold several, or a part of one.
    """
    columns = TABLE_SCHEMAS["sensor_readings"]
    stream = stream_files(spark, deliveries, "parquet", columns, pace.files_per_batch)
    ledger = LateReadingTracker(spark, output, lateness_seconds, events.windows)
    job = StreamJob(spark, output, pace)
    job.each_batch("window_counts", with_time_formats(stream, time_formats), ledger.add)
    job.run()
    return {
        "window_counts": ledger.window_counts(),
        "late_readings": ledger.late_readings(),
    }


def _add_monitor(
    job: StreamJob,
    readings: DataFrame,
    vendors: str,
    maintenance: str,
    threshold: float,
) -> None:
    _add_daily_stats(job, readings)
    low = partial(alerts.low_pressure, threshold=threshold)
    job.append_batches("alerts", readings, low, as_csv=True)
    _add_alert_history(job, readings, vendors, maintenance, threshold)


def _add_alert_history(
    job: StreamJob,
    readings: DataFrame,
    vendors: str,
    maintenance: str,
    threshold: float,
) -> None:
    """The lists are joined batch by batch, so that each batch's hot pumps can be split."""
    makes = read_lookup_table(readings.sparkSession, vendors, VENDOR_SCHEMA)
    visits = read_lookup_table(readings.sparkSession, maintenance, VISIT_SCHEMA)

    def enriched(batch):
        return alerts.join_pump_history(
            alerts.low_pressure(batch, threshold), makes, visits
        )

    job.append_batches("alerts_with_history", readings, enriched)


def _add_daily_stats(job: StreamJob, readings: DataFrame) -> None:
    days = partition_by_day(parse_date("read_date"))
    job.accumulate("daily_stats", readings, statistics.build_daily_summary(), days)


def _add_event_counts(
    job: StreamJob, readings: DataFrame, events: EventWindows
) -> None:
    summary = statistics.build_window_event_summary(events.windows)
    order = ["window_start", "resid"]
    job.accumulate(
        "event_counts",
        readings,
        summary,
        partition_by_day(to_utc_date("window_start")),
        order,
    )


def _add_psi_stats(job: StreamJob, readings: DataFrame, psi: PsiWindows) -> None:
    summary = statistics.build_window_psi_summary(psi.windows)
    order = ["window_start", "resid", "read_date"]
    job.accumulate(
        "psi_stats",
        readings,
        summary,
        partition_by_day(to_utc_date("window_start")),
        order,
    )


def _add_archive(
    job: StreamJob, readings: DataFrame, events: EventWindows, seconds: int
) -> None:
    counts = statistics.window_event_counts(
        readings, events.windows, f"{seconds} seconds"
    )
    job.append_csv("closed_windows", counts, state_expires=True)
