"""Parse CSV lines into typed readings with an event time, and compute data quality metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.functions.clock import parse_formatted_timestamp, parse_timestamp
from gaugeway.plans.reuse import with_column_no_pushdown
from gaugeway.sources.csv_files import stream_csv
from gaugeway.sources.records import parse_csv
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.sources.tables import is_parquet, stream_files

MEASURES = ["hz", "disp", "flow", "sedppm", "psi", "chlppm"]

TIME_FORMAT = "M/d/yy H:mm"


@dataclass(frozen=True)
class FeedConfig:
    """Format options for a source of readings.

    ``time_formats`` is a semicolon-separated list of patterns for the date and time joined by a
    space; the first match is used. ``multiline`` allows line breaks inside CSV values.
    """

    time_formats: str = TIME_FORMAT
    multiline: bool = False


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a reading with ``line_id`` and a ``malformed`` flag."""
    records = parse_csv(lines.filter(F.trim("line") != ""), READING_SCHEMA)
    return records.select("line_id", *READING_SCHEMA, "malformed")


def stream_readings(
    spark: SparkSession,
    location: str,
    files_per_batch: int | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Return a streaming DataFrame of readings from typed Parquet files or CSV files."""
    if is_parquet(spark, location):
        readings = stream_files(
            spark, location, "parquet", READING_SCHEMA, files_per_batch
        )
    else:
        readings = stream_csv(
            spark, location, READING_SCHEMA, files_per_batch, feed.multiline
        )
    return with_time_formats(readings, feed.time_formats)


def event_time(time_formats: str = TIME_FORMAT) -> Column:
    """Parse a reading's date and time into a timestamp, or null if no format matches.

    See `FeedConfig` for the syntax of ``time_formats``.
    """
    raw_timestamp = F.concat("read_date", F.lit(" "), "read_time")
    default_timestamp = parse_timestamp("read_date", "read_time")
    formats = time_formats.split(";")
    candidates = [
        (
            default_timestamp
            if fmt == TIME_FORMAT
            else parse_formatted_timestamp(raw_timestamp, fmt)
        )
        for fmt in formats
    ]
    return F.coalesce(*candidates)


def with_time_formats(readings: DataFrame, time_formats: str) -> DataFrame:
    """Add ``event_time`` parsed with ``time_formats``; a no-op for the default format.

    `filter_timed_readings`, and therefore all window and timeline functions, reuse this column.
    """
    if time_formats == TIME_FORMAT:
        return readings
    return with_column_no_pushdown(readings, "event_time", event_time(time_formats))


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add a nullable ``event_time`` column unless one already exists."""
    if "event_time" in readings.columns:
        return readings
    return with_column_no_pushdown(readings, "event_time", event_time())


def filter_timed_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null ``event_time``, adding the column if it is missing."""
    return with_event_time(readings).filter(F.isnotnull("event_time"))


def select_pressure_timeline(readings: DataFrame) -> DataFrame:
    """Select ``resid``, ``event_time`` and ``psi``, dropping rows where any of them is null."""
    non_null_df = readings.filter(F.isnotnull("resid") & F.isnotnull("psi"))
    return filter_timed_readings(non_null_df).select("resid", "event_time", "psi")


def flag_distinct_pumps(df: DataFrame, flag_col: str) -> DataFrame:
    """Return the distinct non-null pump IDs in ``df``, with ``flag_col`` set to true."""
    return df.select("resid").dropna().distinct().withColumn(flag_col, F.lit(True))


def compute_delivery_quality(readings: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute data quality metrics per delivery.

    Counts rows with a null pump ID, a null pressure, an invalid timestamp or an unregistered
    pump, as well as duplicates. Among identical readings, one in the earliest delivery is the
    original; every other copy counts as ``resent`` in its own delivery.
    """
    pump_counts = readings.groupBy("delivery", "resid").agg(
        F.count("*").alias("readings"),
        F.count_if(F.isnull("psi")).alias("null_psi"),
        F.count_if(event_time().isNull()).alias("bad_time"),
    )

    def count_readings_if(condition):
        return F.sum(F.when(condition, F.col("readings")).otherwise(0))

    delivery_counts = (
        pump_counts.join(flag_distinct_pumps(vendors, "registered"), "resid", "left")
        .groupBy("delivery")
        .agg(
            F.sum("readings").alias("readings"),
            count_readings_if(F.isnull("resid")).alias("null_resid"),
            F.sum("null_psi").alias("null_psi"),
            F.sum("bad_time").alias("bad_time"),
            count_readings_if(F.isnotnull("resid") & F.isnull("registered")).alias(
                "unknown_pump"
            ),
        )
    )
    original_counts = (
        readings.groupBy(*READING_SCHEMA)
        .agg(F.min("delivery").alias("delivery"))
        .groupBy("delivery")
        .agg(F.count("*").alias("originals"))
    )
    return (
        delivery_counts.join(original_counts, "delivery", "left")
        .withColumn("resent", F.col("readings") - F.zeroifnull("originals"))
        .drop("originals")
    )
