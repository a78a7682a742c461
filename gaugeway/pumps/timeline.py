"""Pump time series analysis: low-pressure episodes, working runs and pressure anomalies.

Windows are partitioned by pump and day, and a high-volume pump's readings are first aggregated to
at most one row per minute. No window partition exceeds 2,000 rows, however often a pump reports.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeway.operators.joins import MAX_HOT_KEYS, lookup_join
from gaugeway.operators.measures import IncrementalAggregate
from gaugeway.operators.ranking import top_n_per_group
from gaugeway.operators.runs import SessionRule
from gaugeway.plans.reuse import materialize, materialize_if_large, materialize_with
from gaugeway.pumps.alerts import LOW_PSI_THRESHOLD, is_low_pressure
from gaugeway.pumps.readings import select_pressure_timeline, filter_timed_readings
from gaugeway.session import configured

# A pump with a longer gap between readings is considered stopped.
MAX_GAP_SECONDS = 600

_MINUTES_PER_DAY = 1440
_MICROS_PER_MINUTE = 60_000_000

# A pump is busy (a hot key) if a day plus its lookback has this many readings, well over one per minute.
_BUSY_READINGS = 2000

# Spark only applies a window group limit before the shuffle up to this threshold (default 1,000).
_WINDOW_GROUP_LIMIT_CONF = {
    "spark.sql.optimizer.windowGroupLimitThreshold": str(_BUSY_READINGS)
}

_PUMP_MINUTE_KEYS = ["resid", "event_time"]
_HISTORY_COLUMNS = ["history_rows", "history_mean", "history_sd"]

_WORKING_RUN_RULE = SessionRule(
    "resid",
    MAX_GAP_SECONDS,
    totals={"readings": F.sum, "alerts": F.sum, "psi_values": F.sum, "psi_sum": F.sum},
)
_EPISODE_RULE = SessionRule(
    "resid", MAX_GAP_SECONDS, {"alerts": F.sum, "min_psi": F.min}, state=("low",)
)


def _aggregate_by_slot(
    timed_readings: DataFrame, slot_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate readings per pump and tumbling time slot, adding ``first_time`` and ``last_time``."""
    slot = F.floor(F.unix_seconds("event_time") / slot_seconds).alias("slot")
    time_bounds = F.min("event_time").alias("first_time"), F.max("event_time").alias(
        "last_time"
    )
    return (
        timed_readings.groupBy("resid", slot)
        .agg(*time_bounds, *aggregates)
        .drop("slot")
    )


def find_low_pressure_episodes(
    readings: DataFrame, threshold: float = LOW_PSI_THRESHOLD
) -> DataFrame:
    """Sessionize each pump's alert minutes into episodes that end at a normal minute or a long gap."""
    low_minutes = _aggregate_by_slot(
        select_pressure_timeline(readings.filter(is_low_pressure(threshold))),
        60,
        F.count("*").alias("alerts"),
        F.min("psi").alias("min_psi"),
    )
    normal_minutes = _find_episode_breaks(select_pressure_timeline(readings), threshold)
    minutes = low_minutes.unionByName(normal_minutes, allowMissingColumns=True)
    daily_sessions = _EPISODE_RULE.within_days(
        minutes.withColumn("low", F.isnotnull("alerts"))
    )
    sessions = _EPISODE_RULE.across_days(daily_sessions)
    return sessions.filter("low").select(
        "resid", "first_time", "last_time", "alerts", "min_psi"
    )


def _find_episode_breaks(timeline: DataFrame, threshold: float) -> DataFrame:
    """Return the normal minutes of hours with an alert. No other minutes can split an episode.

    Each pump-hour is shuffled as two bitmasks (reported and low), with one bit per minute.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    minute_bit = F.expr("shiftleft(1L, int(pmod(unix_seconds(event_time), 3600) / 60))")
    minute_start = F.timestamp_seconds(F.col("hour") * 3600 + F.col("minute") * 60)
    return (
        timeline.groupBy("resid", hour)
        .agg(
            F.bit_or(minute_bit).alias("reported"),
            F.bit_or(F.when(is_low_pressure(threshold), minute_bit)).alias("low"),
        )
        .filter("low IS NOT NULL")
        .withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(59))))
        .filter("getbit(reported, minute) = 1 AND getbit(low, minute) = 0")
        .select(
            "resid", minute_start.alias("first_time"), minute_start.alias("last_time")
        )
    )


def day_runs(readings: DataFrame, threshold: float = LOW_PSI_THRESHOLD) -> DataFrame:
    """Sessionize readings into working runs split at midnight, with mergeable partial aggregates."""
    # A slot is only as long as the maximum gap, so all its readings belong to the same run.
    slots = _aggregate_by_slot(
        filter_timed_readings(readings.filter(F.isnotnull("resid"))),
        MAX_GAP_SECONDS,
        F.count("*").alias("readings"),
        F.count_if(is_low_pressure(threshold)).alias("alerts"),
        F.count("psi").alias("psi_values"),
        F.sum("psi").alias("psi_sum"),
    )
    return _WORKING_RUN_RULE.within_days(slots)


def whole_runs(runs_by_day: DataFrame) -> DataFrame:
    """Merge `day_runs` across days into complete runs with alert counts and mean pressure."""
    avg_psi = F.try_divide("psi_sum", "psi_values").alias("avg_psi")
    runs = _WORKING_RUN_RULE.across_days(runs_by_day)
    return runs.select(
        "resid", "first_time", "last_time", "readings", "alerts", avg_psi
    )


def build_run_summary(threshold: float = LOW_PSI_THRESHOLD) -> IncrementalAggregate:
    """Build an aggregate that updates `whole_runs` incrementally as new readings arrive."""
    return IncrementalAggregate(
        partial(day_runs, threshold=threshold),
        _WORKING_RUN_RULE.within_days,
        whole_runs,
    )


class _AnomalyRule(NamedTuple):
    history_minutes: int
    least_history: int
    deviations: float

    def applies(self) -> Column:
        """Return whether a row can be evaluated. Its copy in the next bucket is only used as history."""
        has_history = (F.col("history_rows") >= self.least_history) & F.col(
            "history_varies"
        )
        return (F.col("copy") == 0) & has_history

    def departs(self, psi: str) -> Column:
        return F.abs(F.col(psi) - F.col("history_mean")) > self.deviations * F.col(
            "history_sd"
        )


def detect_pressure_anomalies(
    readings: DataFrame,
    lookback_minutes: int = 60,
    min_readings: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return readings more than ``z_threshold`` standard deviations from their pump's rolling mean.

    The window covers the ``lookback_minutes`` before the reading's own minute. It must contain
    at least ``min_readings`` readings that are not all equal, which excludes stuck gauges.

    Pre-aggregating by minute costs an extra shuffle, which only pays off for busy pumps. The
    others are evaluated per reading, in a pass that also detects the busy pumps. Those are then
    re-evaluated by minute, using all their readings.
    """
    rule = _AnomalyRule(lookback_minutes, min_readings, z_threshold)
    timeline = select_pressure_timeline(readings)
    with configured(readings.sparkSession, _WINDOW_GROUP_LIMIT_CONF):
        flagged = materialize(
            _compute_rolling_stats_by_reading(timeline, lookback_minutes)
            .filter((rule.applies() & rule.departs("psi")) | F.col("busy"))
            .select(*_PUMP_MINUTE_KEYS, "psi", *_HISTORY_COLUMNS, "busy")
        )
    busy_pumps = flagged.filter("busy").select("resid").distinct()
    busy_pumps, metrics = materialize_with(busy_pumps, pumps=F.count("*"))
    if metrics["pumps"] > MAX_HOT_KEYS:
        # Too many hot keys to broadcast, so pre-aggregate all pumps by minute.
        return _detect_anomalies_by_minute(timeline, rule)
    anomalies = flagged.join(F.broadcast(busy_pumps), "resid", "anti").drop("busy")
    if not metrics["pumps"]:
        return anomalies
    busy_timeline = materialize(
        select_pressure_timeline(
            readings.join(F.broadcast(busy_pumps), "resid", "semi")
        )
    )
    return anomalies.unionByName(_detect_anomalies_by_minute(busy_timeline, rule))


def _detect_anomalies_by_minute(timeline: DataFrame, rule: _AnomalyRule) -> DataFrame:
    """Detect all anomalies using per-minute aggregates, for any number of readings per minute."""
    candidates = materialize(
        _compute_rolling_stats_by_minute(timeline, rule.history_minutes)
        .filter(rule.applies() & (rule.departs("lowest") | rule.departs("highest")))
        .select(*_PUMP_MINUTE_KEYS, *_HISTORY_COLUMNS, "rows", "lowest", "highest")
    )
    # With at most two readings in a minute, its min and max are the readings themselves.
    # Only minutes with more readings need to be joined back to the timeline.
    extremes = F.explode(
        F.slice(F.array("lowest", "highest"), 1, F.col("rows").cast("int"))
    )
    sparse_readings = candidates.filter("rows <= 2").select(
        *_PUMP_MINUTE_KEYS, extremes.alias("psi"), *_HISTORY_COLUMNS
    )
    dense_minutes = materialize_if_large(
        candidates.filter("rows > 2").select(*_PUMP_MINUTE_KEYS, *_HISTORY_COLUMNS)
    )
    return sparse_readings.unionByName(
        lookup_join(timeline, dense_minutes, _PUMP_MINUTE_KEYS)
    ).filter(rule.departs("psi"))


def _compute_rolling_stats_by_reading(
    timeline: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Add the count, mean and standard deviation of the lookback window before each reading's minute.

    A reading that reaches its bucket's row limit is flagged as ``busy``. That pump's rows may be
    truncated, so the caller must get its statistics from `_compute_rolling_stats_by_minute`.
    """
    # The minute is shuffled anyway, so carry only the offset within it instead of the full timestamp.
    micros = F.pmod(F.unix_micros("event_time"), _MICROS_PER_MINUTE)
    bucketed = (
        _split_into_overlapping_buckets(timeline, lookback_minutes)
        .withColumn("micros", micros)
        .drop("event_time")
    )
    partition_cols = ["resid", "stretch"]
    order_cols = ["minute", "micros"]
    ranked = top_n_per_group(bucketed, partition_cols, order_cols, _BUSY_READINGS)
    # Only the first reading of a minute carries its aggregates, so later windows count them once.
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    same_time_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_first = F.col("place") == F.min("place").over(same_time_window)
    aggregates = {
        name: F.when(is_first, agg.over(same_time_window))
        for name, agg in _build_psi_aggregates().items()
    }
    return _with_rolling_stats(
        ranked.withColumns(aggregates), lookback_minutes
    ).withColumns(
        {
            "event_time": F.timestamp_micros(
                F.col("minute") * _MICROS_PER_MINUTE + F.col("micros")
            ),
            "busy": F.col("place") == _BUSY_READINGS,
        }
    )


def _compute_rolling_stats_by_minute(
    timeline: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Aggregate by minute and add the count, mean and standard deviation of the lookback window."""
    aggregates = [agg.alias(name) for name, agg in _build_psi_aggregates().items()]
    return _with_rolling_stats(
        _split_into_overlapping_buckets(
            timeline.groupBy(*_PUMP_MINUTE_KEYS).agg(*aggregates), lookback_minutes
        ),
        lookback_minutes,
    )


def _build_psi_aggregates() -> dict[str, Column]:
    return {
        "rows": F.count("*"),
        "mean": F.avg("psi"),
        "variance": F.var_pop("psi"),
        "lowest": F.min("psi"),
        "highest": F.max("psi"),
    }


def _split_into_overlapping_buckets(rows: DataFrame, overlap_minutes: int) -> DataFrame:
    """Assign rows to time buckets, copying the last ``overlap_minutes`` of each into the next."""
    bucket_minutes = max(overlap_minutes, _MINUTES_PER_DAY)
    minute = F.col("minute")
    first_bucket = F.floor(minute / bucket_minutes)
    last_bucket = F.floor((minute + overlap_minutes) / bucket_minutes)
    return rows.withColumn("minute", F.floor(F.unix_seconds("event_time") / 60)).select(
        "*",
        F.posexplode(F.sequence(first_bucket, last_bucket)).alias("copy", "stretch"),
    )


def _with_rolling_stats(minute_stats: DataFrame, lookback_minutes: int) -> DataFrame:
    """Add the count, mean and standard deviation of the preceding ``lookback_minutes`` per bucket."""
    row_count = F.col("rows")
    ordered_window = Window.partitionBy("resid", "stretch").orderBy("minute")
    bucket_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookback_window = ordered_window.rangeBetween(-lookback_minutes, -1)
    # Center on the median before squaring, or catastrophic cancellation would lose a small variance.
    offset = F.col("mean") - F.col("typical")
    median = F.percentile("mean", 0.5).over(bucket_window)
    rolling_sums = minute_stats.withColumn("typical", median).withColumns(
        {
            "history_rows": F.sum(row_count).over(lookback_window),
            "offsets": F.sum(row_count * offset).over(lookback_window),
            "squares": F.sum(row_count * (F.col("variance") + offset * offset)).over(
                lookback_window
            ),
            "history_varies": F.min("lowest").over(lookback_window)
            < F.max("highest").over(lookback_window),
        }
    )
    mean_offset = F.col("offsets") / F.col("history_rows")
    sum_squared_deviations = F.greatest(
        F.col("squares") - F.col("offsets") * mean_offset, F.lit(0.0)
    )
    return rolling_sums.withColumns(
        {
            "history_mean": F.col("typical") + mean_offset,
            "history_sd": F.sqrt(
                F.try_divide(sum_squared_deviations, F.col("history_rows") - 1)
            ),
        }
    )
