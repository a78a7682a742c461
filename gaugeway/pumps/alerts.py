"""Low-pressure alerts and their enrichment with vendor and maintenance data."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.clock import parse_date
from gaugeway.operators.asof import asof_join
from gaugeway.operators.joins import fanout_join, is_small_and_even
from gaugeway.operators.ranking import top_n_per_group
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import materialize, materialize_if_large
from gaugeway.plans.sizing import fits_broadcast
from gaugeway.pumps.readings import flag_distinct_pumps
from gaugeway.sources.schemas import READING_SCHEMA

# A reading below this pressure is an alert.
LOW_PSI_THRESHOLD = 5.0


def is_low_pressure(threshold: float = LOW_PSI_THRESHOLD) -> Column:
    """Return a predicate for ``psi`` below the threshold. A null pressure is not an alert."""
    return F.col("psi") < threshold


def low_pressure(
    readings: DataFrame, threshold: float = LOW_PSI_THRESHOLD
) -> DataFrame:
    """Filter batch or streaming readings to low-pressure alerts."""
    return readings.filter(is_low_pressure(threshold)).select(*READING_SCHEMA)


def join_pump_history(
    alerts: DataFrame, vendors: DataFrame, visits: DataFrame
) -> DataFrame:
    """Join batch or streaming alerts to every vendor record and maintenance visit of their pump.

    Visits are included regardless of date. Alerts whose pump has no vendor record or no visit
    are dropped; use `find_unmatched_pumps` to list those pumps.
    """
    vendor_info = vendors.select("resid", "pump_type", "vendor")
    history = visits.select(
        "resid", F.col("event_date").alias("maintenance_date"), "technician"
    )
    enriched = alerts.select("resid", "read_date", "psi")
    checks = [
        partial(is_small_and_even, lookup_df, ["resid"])
        for lookup_df in (vendor_info, history)
    ]
    if alerts.isStreaming or all(run_concurrently(alerts.sparkSession, checks)):
        return enriched.join(vendor_info, "resid").join(history, "resid")
    for lookup_df in (vendor_info, history):
        # Joining a large lookup table scans the input twice: to detect hot keys, then to join.
        if not fits_broadcast(lookup_df):
            enriched = materialize_if_large(enriched)
            lookup_df = _prefilter_by_alerting_pumps(lookup_df, enriched)
        enriched = fanout_join(enriched, lookup_df, ["resid"])
    return enriched


def _prefilter_by_alerting_pumps(lookup_df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Semi-join ``lookup_df`` to the alerting pumps and materialize the result in one scan.

    Return it unfiltered if the pump IDs in ``alerts`` are too large to broadcast.
    """
    pump_ids = alerts.select("resid")
    if not fits_broadcast(pump_ids):
        return lookup_df
    return materialize(lookup_df.join(F.broadcast(pump_ids), "resid", "semi"))


def find_unmatched_pumps(
    alerts: DataFrame, vendors: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return alerting pumps missing from the vendor register, the maintenance log or both."""
    return (
        alerts.groupBy("resid")
        .agg(F.count("*").alias("alerts"), F.min("psi").alias("min_psi"))
        .join(flag_distinct_pumps(vendors, "has_vendor"), "resid", "left")
        .join(flag_distinct_pumps(visits, "has_maintenance"), "resid", "left")
        .fillna(False)
        .filter(~(F.col("has_vendor") & F.col("has_maintenance")))
    )


def join_last_visit(alerts: DataFrame, visits: DataFrame) -> DataFrame:
    """As-of join each alert to its pump's latest visit on or before that day, adding days since.

    Visits on the same day are deduplicated, keeping the first by technician and description.
    """
    dated_visits = visits.withColumn("day", parse_date("event_date"))
    tie_break = [F.asc_nulls_last("technician"), F.asc_nulls_last("description")]
    visit_days = top_n_per_group(dated_visits, ["resid", "day"], tie_break, 1).select(
        "resid", "day", F.col("day").alias("visit_date"), "technician", "description"
    )
    alert_columns = ["resid", "read_date", "read_time", "psi"]
    dated_alerts = alerts.select(*alert_columns, parse_date("read_date").alias("day"))
    return asof_join(dated_alerts, visit_days, "resid", "day").select(
        *alert_columns,
        "visit_date",
        "technician",
        "description",
        F.datediff("day", "visit_date").alias("days_since"),
    )
