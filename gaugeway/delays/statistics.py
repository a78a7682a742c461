"""Flight delay statistics by route, schedule feature and inbound arrival status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeway.delays.features import is_delayed


def _delay_aggregates(count_alias: str) -> list[Column]:
    delayed_count = F.count_if(is_delayed())
    return [
        F.count("*").alias(count_alias),
        delayed_count.alias("delayed_count"),
        F.try_divide(delayed_count, F.count("depdelaymins")).alias("delay_rate"),
    ]


def by_route(flights: DataFrame) -> DataFrame:
    """Aggregate flights, carriers, cancellations and delays per origin-destination pair."""
    flight_count, *delay_metrics = _delay_aggregates("flight_count")
    return (
        flights.dropna(subset=["org_id", "dest_id"])
        .groupBy(F.col("org_id").alias("src"), F.col("dest_id").alias("dst"))
        .agg(
            flight_count,
            F.count_distinct("carrier").alias("carriers"),
            F.count_if(F.isnull("deptime")).alias("cancelled_count"),
            *delay_metrics,
            F.avg("depdelaymins").alias("avg_delay"),
            F.max("depdelaymins").alias("max_delay"),
        )
    )


def by_feature(flights: DataFrame) -> DataFrame:
    """Compute the delay rate per carrier, airport, day and scheduled hour in a single pass."""
    feature_columns = ["carrier", "origin", "dest", "dofm", "dofw", "hour"]
    return (
        flights.filter(F.isnotnull("depdelaymins"))
        .withColumn("hour", F.floor(F.col("crsdeptime") / 100).cast("string"))
        .unpivot("depdelaymins", feature_columns, "feature", "category")
        .groupBy("feature", "category")
        .agg(*_delay_aggregates("flight_count"))
    )


def knock_on(flights: DataFrame) -> DataFrame:
    """Compute each carrier's delay rate after late and on-time arrivals of the same aircraft.

    Rows are first deduplicated to one leg per aircraft, day and scheduled departure minute,
    which limits each window partition to at most one row per minute of the day.
    """
    leg_keys = ["tailnum", "dofm", "crsdeptime"]
    aircraft_day_window = Window.partitionBy("tailnum", "dofm").orderBy("crsdeptime")
    return (
        flights.dropna(subset=[*leg_keys, "carrier", "depdelaymins", "arrdelay"])
        .groupBy(*leg_keys)
        .agg(
            F.min("carrier").alias("carrier"),
            F.max("depdelaymins").alias("depdelaymins"),
            F.max("arrdelay").alias("arrdelay"),
        )
        .withColumn(
            "inbound_late", F.lag(is_delayed("arrdelay")).over(aircraft_day_window)
        )
        .filter(F.isnotnull("inbound_late"))
        .groupBy("carrier", "inbound_late")
        .agg(*_delay_aggregates("leg_count"))
    )
