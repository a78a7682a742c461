"""A persistent table of daily pressure statistics, updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.functions.clock import parse_date
from gaugeway.operators.measures import Fold
from gaugeway.sinks.versioned import VersionedTable, partition_by_day
from gaugeway.sources.schemas import READING_SCHEMA, to_ddl

# Partial aggregates stored per pump and day, with the function that merges each. Means cannot
# be merged, so the sum and count are stored instead.
_DAILY_TOTALS_AGG = Fold.by(
    ["resid", "read_date"],
    readings="sum",
    psi_values="sum",
    psi_sum="sum",
    max_psi="max",
    min_psi="min",
    first_merge="min",
    last_merge="max",
)


class DailyPressureTable:
    """Pressure statistics per pump and date string, partitioned by day.

    The table version is the number of the last merged delivery.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        partitioning = partition_by_day(parse_date("read_date"))
        self._table = VersionedTable(
            spark, path, partitioning, combine=_DAILY_TOTALS_AGG
        )

    def merge(self, readings: DataFrame, through_delivery: int) -> None:
        """Merge deliveries after the last merged one, up to and including ``through_delivery``.

        Already merged deliveries are filtered out at the scan, so the merge is idempotent. The
        version only advances to the latest delivery that has actually arrived.
        """
        new_readings = readings.filter(F.col("delivery") <= through_delivery)
        if self._table.version is not None:
            new_readings = new_readings.filter(F.col("delivery") > self._table.version)
        latest_delivery = new_readings.agg(F.max("delivery")).first()[0]
        if latest_delivery is not None:
            self._table.append(
                latest_delivery, _summarize_readings(new_readings, latest_delivery)
            )

    def read(self) -> DataFrame:
        """Return the statistics, marking each row inserted, updated or kept by the last merge."""
        last_change = (
            F.when(F.col("first_merge") == self._table.version, "inserted")
            .when(F.col("last_merge") == self._table.version, "updated")
            .otherwise("kept")
        )
        schema = _summarize_readings(
            self._spark.createDataFrame([], to_ddl(READING_SCHEMA)), 0
        ).schema
        return self._table.read(schema).select(
            *_DAILY_TOTALS_AGG.keys,
            "readings",
            "psi_values",
            "max_psi",
            "min_psi",
            F.try_divide("psi_sum", "psi_values").alias("avg_psi"),
            last_change.alias("last_change"),
        )


def _summarize_readings(readings: DataFrame, version: int) -> DataFrame:
    row_partials = readings.select(
        *_DAILY_TOTALS_AGG.keys,
        F.lit(1).alias("readings"),
        F.isnotnull("psi").cast("int").alias("psi_values"),
        *(F.col("psi").alias(name) for name in ("psi_sum", "max_psi", "min_psi")),
        *(
            F.lit(version).cast("bigint").alias(name)
            for name in ("first_merge", "last_merge")
        ),
    )
    return _DAILY_TOTALS_AGG(row_partials)
