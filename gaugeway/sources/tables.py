"""Parquet table readers. Each table is a ``NAME.parquet`` file or folder in a data directory."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gaugeway.sources.schemas import TABLE_SCHEMAS, Columns, to_ddl
from gaugeway.storage import join_path, glob_exists, is_file, new_scratch_location

T = TypeVar("T")


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the location, or a file directly inside it, ends in ``.parquet``.

    Anything else is read as text, so a Parquet input directory that starts out empty must have
    the suffix in its own name.
    """
    if str(location).rstrip("/").endswith(".parquet"):
        return True
    return glob_exists(spark, join_path(location, "*.parquet"))


def get_table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, location: str, columns: Columns) -> DataFrame:
    """Read Parquet with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its schema in ``TABLE_SCHEMAS``."""
    return read_parquet(spark, get_table_location(data_dir, name), TABLE_SCHEMAS[name])


def run_on_tables(
    job: Callable[..., T],
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    **options,
) -> T:
    """Run ``job(spark, *inputs, output)`` on the named tables, writing to a scratch location."""
    inputs = [get_table_location(data_dir, name) for name in table_names]
    return job(spark, *inputs, new_scratch_location(spark, job.__name__), **options)


def stream_files(
    spark: SparkSession,
    location: str,
    file_format: str,
    columns: Columns,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a stream, processing the oldest files first."""
    reader = (
        spark.readStream.format(file_format).schema(to_ddl(columns)).options(**options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, location):
        # Spark's file source requires a directory or a glob, so turn the file name into a glob.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return reader.load(location)
