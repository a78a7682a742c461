"""A table catalog for running SQL without leaving temporary views in the session."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.functions.clock import to_utc_date
from gaugeway.operators.measures import Fold, IncrementalAggregate
from gaugeway.pumps.alerts import is_low_pressure
from gaugeway.pumps.readings import TIME_FORMAT, event_time
from gaugeway.sinks.output import JobOutput, preview
from gaugeway.sinks.versioned import (
    VersionedTable,
    partition_by_bucket,
    partition_by_day,
)
from gaugeway.sources.schemas import TABLE_SCHEMAS
from gaugeway.sources.tables import read_table, stream_files, get_table_location
from gaugeway.storage import list_names
from gaugeway.streaming.job import TriggerConfig, StreamJob

_TABLE_ALIASES = {
    "vendors": "pump_vendors",
    "maintenance": "pump_maintenance",
    "routes": "air_routes",
}
_DESCRIBE_PATTERN = re.compile(r"desc(?:ribe)?\s+(?:table\s+)?(\w+)")


class Catalog:
    """The tables in a data directory, queryable by name.

    Also provides the aliases ``vendors``, ``maintenance`` and ``routes``, and two derived tables:
    ``readings``, which adds ``event_time``, and ``alerts``, its low-pressure rows. Pass
    ``readings`` to derive those two from a stream or micro-batch instead of the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        readings: DataFrame | None = None,
        time_formats: str = TIME_FORMAT,
    ):
        self._spark = spark
        existing_tables = {
            name.removesuffix(".parquet") for name in list_names(spark, data_dir)
        }
        self._tables: dict[str, Callable[[], DataFrame]] = {
            name: partial(read_table, spark, data_dir, table)
            for name, table in (
                {name: name for name in TABLE_SCHEMAS} | _TABLE_ALIASES
            ).items()
            if table in existing_tables
        }
        load_readings = (
            self._tables.get("sensor_readings")
            if readings is None
            else lambda: readings
        )
        if load_readings:
            time_columns = {"event_time": event_time(time_formats)}
            self._tables["readings"] = lambda: load_readings().withColumns(time_columns)
            self._tables["alerts"] = (
                lambda: load_readings()
                .filter(is_low_pressure())
                .withColumns(time_columns)
            )

    def columns(self) -> dict[str, dict[str, str]]:
        """Return the column names and types of every table."""
        return {
            name: dict(read().dtypes) for name, read in sorted(self._tables.items())
        }

    def add(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as the table ``name``."""
        if not name.isidentifier():
            raise ValueError(f"not a table name: {name!r}")
        self._tables[name.lower()] = lambda: df

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run one query or ``DESCRIBE name``, binding ``:name`` markers to ``parameters``.

        Referenced tables are bound as common table expressions, so they cannot collide with
        session views or another catalog's tables. Unreferenced tables are not loaded.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        tables = {name: read() for name, read in self._tables.items() if name in tokens}
        query = statement.strip().rstrip(";")
        if (
            describe_match := _DESCRIBE_PATTERN.fullmatch(query.lower())
        ) and describe_match[1] in tables:
            query = f"DESCRIBE QUERY SELECT * FROM {{_{describe_match[1]}}}"
        elif tables:
            ctes = ", ".join(
                f"{name} AS (SELECT * FROM {{_{name}}})" for name in tables
            )
            query = f"WITH {ctes} (\n{query.replace('{', '{{').replace('}', '}}')}\n)"
        table_bindings = {f"_{name}": df for name, df in tables.items()}
        return self._spark.sql(query, parameters or None, **table_bindings)


def list_tables(spark: SparkSession, data_dir: str, output: str) -> JobOutput:
    """Report the queryable tables in a data directory, with their schemas."""
    return JobOutput(spark, output).report(**Catalog(spark, data_dir).columns())


def run_sql(
    spark: SparkSession, data_dir: str, statement: str, output: str
) -> JobOutput:
    """Run a query over the catalog tables and write the output to ``result``."""
    job_output = JobOutput(spark, output)
    result_df = job_output.write("result", Catalog(spark, data_dir).sql(statement))
    return job_output.report(preview=preview(result_df))


def run_stream_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    output: str,
    aggregates: bool = False,
    keys: str | None = None,
    combine: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    time_formats: str = TIME_FORMAT,
) -> dict[str, DataFrame]:
    """Run a query on the sensor readings stream, appending to ``result``.

    For an aggregation, set ``aggregates`` to overwrite the full result after every batch. For
    large results, pass comma-separated grouping ``keys`` (timestamp first, if there is one) to
    upsert only the groups that changed in each batch.

    Both modes keep streaming state for every group. To avoid that, also pass ``combine``, the
    expressions that merge partial aggregates for a key, such as 'sum(n) AS n; max(psi) AS psi'.
    The query then runs on each micro-batch separately.
    """
    location = get_table_location(data_dir, "sensor_readings")
    columns = TABLE_SCHEMAS["sensor_readings"]
    stream = stream_files(spark, location, "parquet", columns, pace.files_per_batch)

    def apply_query(readings):
        return Catalog(readings.sparkSession, data_dir, readings, time_formats).sql(
            statement
        )

    result_df = apply_query(stream)
    job = StreamJob(spark, output, pace)
    if keys:
        key_columns = [name.strip() for name in keys.split(",")]
        has_time_key = dict(result_df.dtypes)[key_columns[0]] == "timestamp"
        partitioning = (
            partition_by_day(to_utc_date(key_columns[0]))
            if has_time_key
            else partition_by_bucket(key_columns)
        )
        if combine:
            aggregate = IncrementalAggregate(
                apply_query, Fold(key_columns, combine.split(";")), lambda df: df
            )
            job.accumulate("result", stream, aggregate, partitioning)
        else:
            job.upsert("result", result_df, key_columns, partitioning)
    elif combine:
        raise ValueError("results can be combined only by their keys")
    elif aggregates:
        job.republish("result", result_df)
    else:
        job.append_table("result", result_df)
    return job.run()


def snapshot(spark: SparkSession, table: str, output: str) -> JobOutput:
    """Export the current version of a versioned table as a plain table named ``rows``."""
    versioned_table = VersionedTable(spark, table)
    job_output = JobOutput(spark, output)
    job_output.write("rows", versioned_table.read(), row_count=F.count("*"))
    return job_output.report(
        version=versioned_table.version, superseded_folders=versioned_table.superseded()
    )
