"""An append-only table partitioned by batch ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeway.sources.csv_files import EXPORT_OPTIONS, read_export
from gaugeway.storage import join_path, glob_exists


@dataclass(frozen=True)
class BatchTable:
    """A table at ``location`` with idempotent writes: replaying a batch overwrites it.

    Data is stored as Parquet, or as headerless CSV if ``as_csv`` is set. With ``partition_by``,
    batch directories are nested under those columns' partition directories.
    """

    spark: SparkSession
    location: str
    partition_by: Sequence[str] = ()
    as_csv: bool = False

    def write(self, batch_id: int, rows: DataFrame) -> None:
        path = join_path(self.location, f"batch={batch_id}")
        writer = rows.write
        if self.partition_by:
            path = self.location
            writer = rows.withColumn("batch", F.lit(batch_id)).write
            writer.partitionBy(*self.partition_by, "batch")
            writer.option("partitionOverwriteMode", "dynamic")
        if self.as_csv:
            writer.options(**EXPORT_OPTIONS).csv(path, "overwrite")
        else:
            writer.parquet(path, "overwrite")

    def read(self, schema: StructType) -> DataFrame:
        """Read all batches, or return an empty DataFrame if none has been written."""
        paths = [self.location] if glob_exists(self.spark, self.location) else []
        if self.as_csv and paths:
            return read_export(self.spark, self.location, schema).select(*schema.names)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)
