"""Aggregations over readings, shared by batch and streaming jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.operators.measures import (
    Fold,
    IncrementalAggregate,
    WindowSpec,
    aggregate_by_window,
    min_max_avg_aggregates,
    build_measure_aggregate,
)
from gaugeway.pumps.alerts import LOW_PSI_THRESHOLD, is_low_pressure
from gaugeway.pumps.readings import (
    MEASURES,
    select_pressure_timeline,
    filter_timed_readings,
)

# Default sliding windows for event counts and pressure statistics, respectively.
TWELVE_HOUR_WINDOWS = WindowSpec("12 hours", "6 hours")
TEN_MINUTE_WINDOWS = WindowSpec("10 minutes", "5 minutes")

_PUMP_DAY_KEYS = ["resid", "read_date"]
_WINDOW_KEYS = ["window_start", "window_end"]
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def mean_psi(readings: DataFrame) -> DataFrame:
    """Compute the mean pressure per pump."""
    return readings.groupBy("resid").agg(F.avg("psi").alias("avg_psi"))


def daily_stats(readings: DataFrame, decimals: int | None = None) -> DataFrame:
    """Compute the max, min and mean of every measure per pump and date."""
    return readings.groupBy(*_PUMP_DAY_KEYS).agg(
        *min_max_avg_aggregates(MEASURES, decimals)
    )


def build_daily_summary(
    *extra_keys: Column, **extra_aggregates: Column
) -> IncrementalAggregate:
    """Build the incremental version of `daily_stats`.

    Partial results are also grouped by ``extra_keys`` and include ``extra_aggregates``; both are
    dropped when the partial results are combined.
    """
    extra_exprs = [agg_expr.alias(name) for name, agg_expr in extra_aggregates.items()]

    def aggregate(readings, aggregates):
        return readings.groupBy(*_PUMP_DAY_KEYS, *extra_keys).agg(
            *aggregates, *extra_exprs
        )

    return build_measure_aggregate(aggregate, _PUMP_DAY_KEYS, MEASURES)


def compute_psi_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p05, p50 and p95 pressure per pump, with a rank error of at most 1 / ``accuracy``."""
    percentiles = F.percentile_approx("psi", list(_QUANTILES.values()), accuracy)
    return (
        readings.filter(F.isnotnull("psi"))
        .groupBy("resid")
        .agg(
            F.count("*").alias("psi_values"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def window_event_counts(
    readings: DataFrame,
    windows: WindowSpec = TWELVE_HOUR_WINDOWS,
    lateness: str | None = None,
) -> DataFrame:
    """Count readings per pump and window. Null pump IDs form a group with a count of 0.

    On a stream, ``lateness`` sets a watermark so that windows close and their state is evicted.
    """
    timed_df = filter_timed_readings(readings)
    if lateness:
        timed_df = timed_df.withWatermark("event_time", lateness)
    return aggregate_by_window(
        timed_df, ["resid"], windows, [F.count("resid").alias("total_events")]
    )


def build_window_event_summary(
    windows: WindowSpec = TWELVE_HOUR_WINDOWS,
) -> IncrementalAggregate:
    """Build the incremental version of `window_event_counts`."""
    sum_counts = Fold.by(["resid", *_WINDOW_KEYS], total_events="sum")
    return IncrementalAggregate(
        partial(window_event_counts, windows=windows), sum_counts, lambda counts: counts
    )


def compute_window_psi_stats(
    readings: DataFrame, windows: WindowSpec = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute pressure statistics per pump, raw ``read_date`` string and window.

    A window with readings on both sides of midnight produces two rows.
    """
    return aggregate_by_window(
        filter_timed_readings(readings),
        _PUMP_DAY_KEYS,
        windows,
        min_max_avg_aggregates(["psi"]),
    )


def build_window_psi_summary(
    windows: WindowSpec = TEN_MINUTE_WINDOWS,
) -> IncrementalAggregate:
    """Build the incremental version of `compute_window_psi_stats`."""

    def aggregate(readings, aggregates):
        return aggregate_by_window(
            filter_timed_readings(readings), _PUMP_DAY_KEYS, windows, aggregates
        )

    return build_measure_aggregate(aggregate, [*_PUMP_DAY_KEYS, *_WINDOW_KEYS], ["psi"])


def compute_window_measure_stats(
    readings: DataFrame, windows: WindowSpec = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute the reading count and statistics of every measure per pump and window."""
    aggregates = [F.count("*").alias("readings"), *min_max_avg_aggregates(MEASURES)]
    return aggregate_by_window(
        filter_timed_readings(readings), ["resid"], windows, aggregates
    )


def active_pumps(
    readings: DataFrame,
    threshold: float = LOW_PSI_THRESHOLD,
    windows: WindowSpec = TWELVE_HOUR_WINDOWS,
) -> DataFrame:
    """Estimate the number of distinct reporting and alerting pumps per window.

    Each window's state is two HyperLogLog sketches of a few kilobytes, regardless of fleet size.
    """
    pump_hash = F.xxhash64("resid")

    def estimate_distinct_count(column):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column))

    aggregates = [
        F.count("*").alias("readings"),
        estimate_distinct_count(pump_hash).alias("approx_pumps"),
        estimate_distinct_count(F.when(is_low_pressure(threshold), pump_hash)).alias(
            "approx_alerting_pumps"
        ),
    ]
    return aggregate_by_window(
        filter_timed_readings(readings.filter(F.isnotnull("resid"))),
        [],
        windows,
        aggregates,
    )


def latest_state(
    readings: DataFrame, threshold: float = LOW_PSI_THRESHOLD
) -> DataFrame:
    """Return each pump's latest pressure, alert state and last alert time.

    Ties on event time are broken by taking the lowest pressure.
    """
    time_desc_key = (-F.unix_seconds("event_time")).alias("age")
    return (
        select_pressure_timeline(readings)
        .groupBy("resid")
        .agg(
            F.min(F.struct(time_desc_key, "psi", "event_time")).alias("latest"),
            F.max(F.when(is_low_pressure(threshold), F.col("event_time"))).alias(
                "last_alert_time"
            ),
        )
        .select("resid", "latest.event_time", "latest.psi", "last_alert_time")
        .withColumn("in_alert", is_low_pressure(threshold))
        .select("resid", "event_time", "psi", "in_alert", "last_alert_time")
    )
