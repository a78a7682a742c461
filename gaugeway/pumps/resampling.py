"""Resample irregular readings into a fixed-interval time series per pump.

Readings are first aggregated to one row per pump and time slot, and each window partition covers
one pump-day plus an overlap. This bounds partition size however many readings a pump reports.
Slots are sorted once, before neighboring values are added as columns and gaps are filled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeway.functions.clock import SECONDS_PER_DAY
from gaugeway.pumps.readings import MEASURES, filter_timed_readings

SLOT_MINUTES = 2
MAX_GAP_MINUTES = 10

# Timestamp formats used by the fleet's gateways.
GATEWAY_TIME_FORMATS = "M/d/yy H:mm;yyyy-MM-dd H:mm;M/d/yy HHmm"


def resample(
    readings: DataFrame,
    slot_minutes: int = SLOT_MINUTES,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Compute the ``readings`` count and mean measures per pump and slot, filling short gaps.

    Slots are aligned to midnight UTC. Empty slots are generated between two populated slots that
    start at most ``max_gap_minutes`` apart. A null mean is linearly interpolated between the
    nearest non-null values, subject to the same limit.
    """
    slot_seconds = 60 * slot_minutes
    if slot_seconds <= 0 or SECONDS_PER_DAY % slot_seconds:
        raise ValueError("slots must divide a day evenly")
    max_gap_slots = max(max_gap_minutes // slot_minutes, 1)
    slots_per_bucket = max(SECONDS_PER_DAY // slot_seconds, max_gap_slots)
    slot = F.col("slot")

    def get_bucket_id(slot_index: Column) -> Column:
        return F.floor(slot_index / slots_per_bucket)

    # Replicate slots near a time bucket boundary into the adjacent bucket, as context only.
    bucket_ids = F.sequence(
        get_bucket_id(slot - max_gap_slots), get_bucket_id(slot + max_gap_slots)
    )
    mean_exprs = [F.avg(name).alias(name) for name in MEASURES]
    slots_df = (
        filter_timed_readings(readings.filter(F.isnotnull("resid")))
        .groupBy(
            "resid", F.floor(F.unix_seconds("event_time") / slot_seconds).alias("slot")
        )
        .agg(F.count("*").alias("readings"), *mean_exprs)
        .withColumn("stretch", F.explode(bucket_ids))
    )
    slot_window = Window.partitionBy("resid", "stretch").orderBy("slot")
    neighbor_cols = {"to_next": F.lead("slot").over(slot_window) - slot}
    for name in MEASURES:
        neighbor_cols |= _find_interpolation_bounds(name, slot_window)
    step = F.col("step")
    slots_to_next = F.col("to_next")
    slots_to_fill = F.when(slots_to_next <= max_gap_slots, slots_to_next - 1).otherwise(
        0
    )
    densified_df = (
        slots_df.withColumns(neighbor_cols)
        .withColumn("step", F.explode(F.sequence(F.lit(0), slots_to_fill)))
        .withColumn("slot", slot + step)
        .withColumns(
            {name: F.when(step == 0, F.col(name)) for name in ("readings", *MEASURES)}
        )
    )
    return densified_df.filter(F.col("stretch") == get_bucket_id(slot)).select(
        "resid",
        F.timestamp_seconds(slot * slot_seconds).alias("slot_start"),
        F.zeroifnull("readings").alias("readings"),
        *(_interpolate(name, max_gap_slots).alias(name) for name in MEASURES),
    )


def _find_interpolation_bounds(
    measure: str, slot_window: WindowSpec
) -> dict[str, Column]:
    """Return value and slot columns for the measure's previous and next non-null means.

    The previous mean may be in the current slot; the next is strictly after it. The same bounds
    therefore apply to the empty slots that follow the current one.
    """
    cumulative_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    source_exprs = {
        measure: measure,
        f"{measure}_slot": f"if({measure} IS NULL, NULL, slot)",
    }
    bounds = {}
    for name, sql_expr in source_exprs.items():
        bounds[f"{name}_before"] = F.last(F.expr(sql_expr), ignorenulls=True).over(
            cumulative_window
        )
        bounds[f"{name}_after"] = F.expr(f"lead({sql_expr}) IGNORE NULLS").over(
            slot_window
        )
    return bounds


def _interpolate(measure: str, max_gap_slots: int) -> Column:
    prev_value = F.col(f"{measure}_before")
    next_value = F.col(f"{measure}_after")
    prev_slot = F.col(f"{measure}_slot_before")
    gap_slots = F.col(f"{measure}_slot_after") - prev_slot
    delta = F.try_divide(
        (next_value - prev_value) * (F.col("slot") - prev_slot), gap_slots
    )
    return F.coalesce(measure, F.when(gap_slots <= max_gap_slots, prev_value + delta))
