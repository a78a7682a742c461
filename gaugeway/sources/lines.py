"""Read raw lines from text files or a Parquet table as ``line_id`` and ``line`` columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.operators.sampling import with_row_identity
from gaugeway.plans.sizing import repartition_if_small
from gaugeway.sources.schemas import LINE_SCHEMA
from gaugeway.sources.tables import is_parquet, read_parquet, stream_files


def read_lines(
    spark: SparkSession, location: str, for_draws: bool = False
) -> DataFrame:
    """Read all lines at ``location``.

    Parquet tables supply their own IDs. Text lines get monotonically increasing IDs, which need
    no shuffle but depend on the input splits. For reproducible sampling, ``for_draws`` hashes each
    line's content and occurrence number instead. This costs a shuffle but gives the same IDs
    regardless of file layout.
    """
    if is_parquet(spark, location):
        return repartition_if_small(
            read_parquet(spark, location, LINE_SCHEMA), "line_id"
        )
    lines = spark.read.text(location).select(F.col("value").alias("line"))
    if for_draws:
        return with_row_identity(lines, "line_id").select(*LINE_SCHEMA)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "line")


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines as files arrive at ``location``.

    A streaming query cannot number text lines, so ``line_id`` is a hash of the file path and line
    content. Jobs that persist the ID must apply the transform from `make_line_id_assigner` to
    each micro-batch.
    """
    if is_parquet(spark, location):
        return stream_files(spark, location, "parquet", LINE_SCHEMA, files_per_batch)
    lines = stream_files(spark, location, "text", {"line": "string"}, files_per_batch)
    return lines.select(
        F.xxhash64("_metadata.file_path", "line").alias("line_id"), "line"
    )


def make_line_id_assigner(
    spark: SparkSession, location: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that gives duplicate lines in a file unique IDs, using their batch position."""
    if is_parquet(spark, location):
        return lambda batch_df: batch_df
    unique_id = F.xxhash64("line_id", F.monotonically_increasing_id())
    return lambda batch_df: batch_df.withColumn("line_id", unique_id)
