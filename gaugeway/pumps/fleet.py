"""Fleet-level views that combine readings, the vendor register and the maintenance log.

Readings are pre-aggregated to one row per pump, or per pump and day, before any join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.clock import parse_date
from gaugeway.operators.joins import lookup_join
from gaugeway.pumps.alerts import LOW_PSI_THRESHOLD, is_low_pressure


def parse_vendor_register(vendors: DataFrame) -> DataFrame:
    """Parse the register's date columns and flag duplicate pump IDs and invalid coordinates."""
    duplicate_ids = (
        vendors.groupBy("resid")
        .agg((F.count("*") > 1).alias("repeated_resid"))
        .filter("repeated_resid")
    )
    is_valid_position = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return (
        lookup_join(vendors, duplicate_ids, ["resid"], "left")
        .withColumns(
            {name: parse_date(name) for name in ("purchase_date", "service_date")}
        )
        .withColumn("bad_position", ~is_valid_position)
        .fillna({"repeated_resid": False, "bad_position": True})
    )


def compute_vendor_alert_rates(
    readings: DataFrame, vendors: DataFrame, threshold: float = LOW_PSI_THRESHOLD
) -> DataFrame:
    """Compute the fraction of pressure readings that are alerts, per vendor and pump type."""
    pump_counts = readings.groupBy("resid").agg(
        F.count("psi").alias("readings"),
        F.count_if(is_low_pressure(threshold)).alias("alerts"),
    )
    vendor_pumps = (
        vendors.filter(F.isnotnull("resid"))
        .select("resid", "vendor", "pump_type")
        .distinct()
    )
    return (
        lookup_join(vendor_pumps, pump_counts, ["resid"], "left")
        .fillna(0)
        .groupBy("vendor", "pump_type")
        .agg(
            F.count("*").alias("pumps"),
            F.sum("readings").alias("readings"),
            F.sum("alerts").alias("alerts"),
            F.count_if(F.col("alerts") > 0).alias("alerting_pumps"),
        )
        .withColumn("alert_rate", F.try_divide("alerts", "readings"))
    )


def compute_maintenance_effect(
    readings: DataFrame,
    visits: DataFrame,
    window_days: int = 2,
    threshold: float = LOW_PSI_THRESHOLD,
) -> DataFrame:
    """Aggregate pressure and alerts over the ``window_days`` before and after each visit date.

    Each pump's daily aggregates are exploded to the few visit dates they could match, which
    turns the date range join into an equi-join.
    """
    offsets = [offset for offset in range(-window_days, window_days + 1) if offset]
    candidates = (
        readings.filter(F.isnotnull("psi"))
        .groupBy("resid", "read_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_low_pressure(threshold)).alias("alerts"),
            F.sum("psi").alias("psi_sum"),
        )
        .withColumn("offset", F.explode(F.lit(offsets)))
        .withColumn("visit_date", F.date_sub(parse_date("read_date"), F.col("offset")))
    )
    visit_days = visits.select(
        "resid", parse_date("event_date").alias("visit_date")
    ).distinct()

    def build_period_aggs(period, is_in_period):
        def sum_in_period(name):
            return F.sum(F.when(is_in_period, F.col(name)).otherwise(0))

        return [
            sum_in_period("readings").alias(f"readings_{period}"),
            sum_in_period("alerts").alias(f"alerts_{period}"),
            F.try_divide(sum_in_period("psi_sum"), sum_in_period("readings")).alias(
                f"avg_psi_{period}"
            ),
        ]

    return (
        candidates.join(visit_days, ["resid", "visit_date"])
        .groupBy("resid", "visit_date")
        .agg(
            *build_period_aggs("before", F.col("offset") < 0),
            *build_period_aggs("after", F.col("offset") > 0),
        )
    )


def build_health_summary(
    readings: DataFrame,
    vendors: DataFrame,
    visits: DataFrame,
    threshold: float = LOW_PSI_THRESHOLD,
) -> DataFrame:
    """Build one summary row per pump in any input, even if unregistered or without readings."""
    day = parse_date("read_date")
    daily_activity = (
        readings.groupBy("resid", "read_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_low_pressure(threshold)).alias("alerts"),
            F.sum("psi").alias("psi_sum"),
            F.count("psi").alias("psi_values"),
        )
        .withColumns(
            {"reading_day": day, "alert_day": F.when(F.col("alerts") > 0, day)}
        )
    )
    visit_events = visits.select(
        "resid",
        F.lit(True).alias("is_visit"),
        parse_date("event_date").alias("visit_day"),
    )
    registered_pumps = vendors.select("resid", F.lit(True).alias("is_listing"))
    # Aggregating a union takes one shuffle; two full outer joins would need another between them.
    return (
        daily_activity.unionByName(visit_events, allowMissingColumns=True)
        .unionByName(registered_pumps, allowMissingColumns=True)
        .filter(F.isnotnull("resid"))
        .groupBy("resid")
        .agg(
            (F.count("is_listing") > 0).alias("registered"),
            F.zeroifnull(F.sum("readings")).alias("readings"),
            F.zeroifnull(F.sum("alerts")).alias("alerts"),
            F.count("is_visit").alias("visits"),
            F.try_divide(F.sum("psi_sum"), F.sum("psi_values")).alias("avg_psi"),
            F.max("reading_day").alias("last_reading_date"),
            F.max("alert_day").alias("last_alert_date"),
            F.max("visit_day").alias("last_visit_date"),
        )
    )
