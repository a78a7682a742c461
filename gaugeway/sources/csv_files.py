"""Readers for headerless CSV files, with columns mapped by position.

Numeric parsing is consistent across readers: they accept the same strings as `parse_number`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeway.functions.numbers import parse_value
from gaugeway.sources.records import parse_csv
from gaugeway.sources.schemas import Columns, enforce_schema, to_ddl
from gaugeway.sources.tables import is_parquet, read_parquet, stream_files

DIALECT = {"sep": ",", "header": "false", "escape": '"'}

# Exports preserve whitespace and line breaks in values, and write null as an empty field and an
# empty string as "". The reader can only distinguish the two if its nullValue is non-empty.
_EXPORT_DIALECT = {
    **DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_IMPORT_OPTIONS = {**_EXPORT_DIALECT, "multiLine": "true", "nullValue": "\0null\0"}

# Multiline CSV files are not splittable and are each read by a single task, so cap the number of
# records per exported file.
EXPORT_OPTIONS = {**_EXPORT_DIALECT, "maxRecordsPerFile": "250000"}


def read_csv(
    spark: SparkSession, location: str, columns: Columns, multiline: bool = False
) -> DataFrame:
    """Read CSV with a fixed schema. Missing or unparseable fields are null; extra ones are ignored.

    Each non-blank line is a record, and empty fields are null. Use ``multiline`` for exports,
    whose quoted values may be empty or contain line breaks; such files are not splittable.
    """
    if multiline:
        return _cast_columns(
            read_export(spark, location, to_ddl(_to_string_schema(columns))), columns
        )
    return _parse_records(spark.read.text(location).select("value"), columns)


def stream_csv(
    spark: SparkSession,
    location: str,
    columns: Columns,
    files_per_batch: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Stream CSV files as they arrive in a directory, parsing them like `read_csv`."""
    if multiline:
        string_schema = _to_string_schema(columns)
        raw_df = stream_files(
            spark, location, "csv", string_schema, files_per_batch, **_IMPORT_OPTIONS
        )
        return _cast_columns(raw_df, columns)
    lines = stream_files(spark, location, "text", {"value": "string"}, files_per_batch)
    return _parse_records(lines.select("value"), columns)


def read_csv_inferred(
    spark: SparkSession, location: str, columns: Columns, multiline: bool = False
) -> DataFrame:
    """Read with `read_csv` and validate Spark's inferred schema against ``columns``.

    Inference is used only for validation, so a string such as ``007`` is preserved. A field count
    mismatch raises ValueError, and an incompatible type raises as in `enforce_schema`. Empty files
    and all-null columns are compatible with any type.
    """
    reader = spark.read.options(**DIALECT, inferSchema=True, multiLine=multiline)
    df = read_csv(spark, location, columns, multiline)
    if df.isEmpty():
        return df
    inferred_df = reader.csv(location)
    if len(inferred_df.columns) != len(columns):
        raise ValueError(
            f"{location} has {len(inferred_df.columns)} fields, not {len(columns)}"
        )
    renamed_df = inferred_df.toDF(*columns)
    non_null_counts = renamed_df.agg(*map(F.count, columns)).first()
    enforce_schema(
        renamed_df,
        {
            name: type_name
            for (name, type_name), count in zip(columns.items(), non_null_counts)
            if count
        },
    )
    return df


def read_export(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a directory written with `EXPORT_OPTIONS`, preserving all values exactly."""
    return spark.read.schema(schema).options(**_IMPORT_OPTIONS).csv(location)


def read_lookup_table(
    spark: SparkSession, location: str, columns: Columns
) -> DataFrame:
    """Read a lookup table stored as either Parquet or headerless CSV."""
    read_fn = read_parquet if is_parquet(spark, location) else read_csv
    return read_fn(spark, location, columns)


def _parse_records(lines: DataFrame, columns: Columns) -> DataFrame:
    return parse_csv(lines.toDF("line").filter(F.trim("line") != ""), columns).select(
        *columns
    )


def _to_string_schema(columns: Columns) -> Columns:
    return dict.fromkeys(columns, "string")


def _cast_columns(raw_df: DataFrame, columns: Columns) -> DataFrame:
    return raw_df.select(
        *(
            parse_value(F.col(name), type_name).alias(name)
            for name, type_name in columns.items()
        )
    )
