"""Parsing and validation of the three ``::``-delimited text files that a rating site exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.plans.reuse import with_column_no_pushdown
from gaugeway.plans.sizing import repartition_if_small
from gaugeway.sinks.output import JobOutput
from gaugeway.sinks.quarantine import write_with_quarantine
from gaugeway.sources.lines import read_lines
from gaugeway.sources.records import RecordLayout, parse_delimited
from gaugeway.sources.schemas import TABLE_SCHEMAS
from gaugeway.sources.tables import is_parquet, read_parquet
from gaugeway.storage import join_path

SEPARATOR = "::"

# The record layout of each NAME.dat file. Rating timestamps and genres are not parsed.
LAYOUTS = {
    "ratings": RecordLayout(
        SEPARATOR,
        {
            "user_id": "bigint",
            "movie_id": "bigint",
            "rating": "float",
            "rated_at": None,
        },
    ),
    "movies": RecordLayout(
        SEPARATOR, {"movie_id": "bigint", "title": "string", "genres": None}
    ),
    "users": RecordLayout(
        SEPARATOR,
        {
            "user_id": "bigint",
            "gender": "string",
            "age": "int",
            "occupation": "int",
            "zip": "string",
        },
    ),
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``file_name`` and ``line`` from an export directory or a Parquet table."""
    if is_parquet(spark, path):
        return repartition_if_small(
            read_parquet(spark, path, TABLE_SCHEMAS["export_lines"]), "line_id"
        )
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )


def load_file(
    out: JobOutput,
    export: str,
    name: str,
    strict: bool = False,
    for_draws: bool = False,
) -> DataFrame:
    """Parse the export's 'ratings', 'movies' or 'users' file into a table of the same name.

    Set ``for_draws`` to get deterministic line ids, as needed for a reproducible random split.
    """
    if is_parquet(out.spark, export):
        lines = read_export(out.spark, export).filter(
            F.col("file_name") == f"{name}.dat"
        )
    else:
        lines = read_lines(out.spark, join_path(export, f"{name}.dat"), for_draws)
    layout = LAYOUTS[name]
    return write_with_quarantine(
        parse_delimited(lines, layout), layout.columns, out, name, strict
    )


def with_rejection_reason(export_lines: DataFrame) -> DataFrame:
    """Add a rejection ``reason``: 'unknown_file', 'field_count', 'bad_number', or null if valid."""
    file_name = F.col("file_name")
    fields = F.col("_fields")
    reason = F.when(
        ~file_name.isin([f"{name}.dat" for name in LAYOUTS]), "unknown_file"
    )
    for name, layout in LAYOUTS.items():
        parse_error = layout.fault(fields, layout.values(fields).values())
        reason = reason.when(file_name == f"{name}.dat", parse_error)
    split_lines = with_column_no_pushdown(
        export_lines, "_fields", F.split("line", SEPARATOR)
    )
    return split_lines.select(*export_lines.columns, reason.alias("reason"))
