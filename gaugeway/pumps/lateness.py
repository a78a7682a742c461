"""Classification of readings as late or on time, without dropping late data.

A Spark watermark silently drops late rows, and which rows are late depends on micro-batch
boundaries. Here lateness depends only on the data: a reading is late if its event time trails
the maximum event time of all earlier deliveries by more than the allowed lateness.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeway.functions.clock import to_utc_date
from gaugeway.operators.joins import lookup_join
from gaugeway.operators.measures import Fold, WindowSpec, aggregate_by_window
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.pumps.readings import MEASURES, filter_timed_readings
from gaugeway.pumps.statistics import TWELVE_HOUR_WINDOWS
from gaugeway.sinks.batches import BatchTable
from gaugeway.sinks.versioned import VersionedTable, partition_by_day
from gaugeway.sources.schemas import TABLE_SCHEMAS, to_ddl
from gaugeway.storage import join_path

# How far a reading may trail the maximum event time and still be on time.
ALLOWED_LATENESS_SECONDS = 30

_DELIVERY_SCHEMA = TABLE_SCHEMAS["sensor_readings"]
_WINDOW_KEY_SCHEMA = {
    "resid": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
}
_COUNTS_SCHEMA = {"on_time_events": "bigint", "late_events": "bigint"}
_MAX_EVENT_TIME_AGG = Fold.by(["delivery"], newest="max")
_WINDOW_COUNTS_AGG = Fold.by(
    list(_WINDOW_KEY_SCHEMA), on_time_events="sum", late_events="sum"
)


class LateReadingTracker:
    """Store max event times per delivery, late readings and window counts under ``base_path``."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        windows: WindowSpec = TWELVE_HOUR_WINDOWS,
    ):
        self._spark = spark
        self._lateness = lateness_seconds
        self._windows = windows
        self._newest = VersionedTable(
            spark,
            join_path(base_path, "newest_by_delivery"),
            combine=_MAX_EVENT_TIME_AGG,
        )
        self._late = BatchTable(spark, join_path(base_path, "late_readings"))
        self._counts = VersionedTable(
            spark,
            join_path(base_path, "window_counts"),
            partition_by_day(to_utc_date("window_start")),
            combine=_WINDOW_COUNTS_AGG,
        )

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. A retry after a failure updates the tables that missed it."""
        timed_readings = filter_timed_readings(readings).withColumn(
            "second", F.unix_seconds("event_time")
        )
        # Date and time strings have low cardinality, so deduplicate them before parsing.
        distinct_times = filter_timed_readings(
            readings.drop("resid", *MEASURES).distinct()
        )
        max_event_times = distinct_times.groupBy("delivery").agg(
            F.max(F.unix_seconds("event_time")).alias("newest")
        )
        self._newest.append(batch_id, max_event_times)

        # There is only one row per delivery, so an unpartitioned window is safe.
        prior_deliveries = Window.orderBy("delivery").rowsBetween(
            Window.unboundedPreceding, -1
        )
        deadline = (F.max("newest").over(prior_deliveries) - self._lateness).alias(
            "deadline"
        )
        with_deadline = lookup_join(
            timed_readings,
            self._newest.read().select("delivery", deadline),
            ["delivery"],
        )
        is_late = F.coalesce(F.col("second") < F.col("deadline"), F.lit(False))
        count_aggs = [
            F.count_if(~is_late).alias("on_time_events"),
            F.count_if(is_late).alias("late_events"),
        ]
        counts = aggregate_by_window(
            with_deadline, ["resid"], self._windows, count_aggs
        )
        run_concurrently(
            self._spark,
            [
                lambda: self._late.write(
                    batch_id, with_deadline.filter(is_late).select(*_DELIVERY_SCHEMA)
                ),
                lambda: self._counts.append(batch_id, counts),
            ],
        )

    def window_counts(self) -> DataFrame:
        """Return on-time and late reading counts per pump and window (12 hours by default)."""
        return self._counts.read(to_ddl(_WINDOW_KEY_SCHEMA | _COUNTS_SCHEMA))

    def late_readings(self) -> DataFrame:
        """Return the late readings in their original delivery schema."""
        return self._late.read(StructType.fromDDL(to_ddl(_DELIVERY_SCHEMA)))
