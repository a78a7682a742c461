"""Size estimates and limits for choosing a broadcast or sharded shuffle join and sizing tasks."""

from pyspark.sql import DataFrame, SparkSession

SHARD_ROWS_KEY = "spark.gaugeway.shardRows"
DEFAULT_SHARD_ROWS = 100_000

TASK_EDGES_KEY = "spark.gaugeway.taskEdges"
DEFAULT_TASK_EDGES = 500_000

# Minimum compressed input size that justifies a task, and the typical Parquet row group size.
_MIN_TASK_BYTES = 256 << 10
_ROW_GROUP_BYTES = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition a small Parquet table across the available cores before expensive per-row work.

    A scan cannot split a row group, so such a table would otherwise run on a single core.
    Larger tables, and those with at least one file per task, are returned unchanged. Partitioning
    by ``keys`` that uniquely identify a row avoids the sort of a round-robin repartition.
    ``growth`` is the approximate number of output rows per input row.
    """
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        size_bytes * growth // _MIN_TASK_BYTES, get_parallelism(df.sparkSession)
    )
    needs_repartition = (
        num_tasks > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_tasks
    )
    return df.repartition(num_tasks, *keys) if needs_repartition else df


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_shard(spark: SparkSession) -> int:
    """Return the maximum number of rows a join key may produce before it is sharded."""
    return int(spark.conf.get(SHARD_ROWS_KEY, str(DEFAULT_SHARD_ROWS)))


def task_edges(spark: SparkSession) -> int:
    """Return the maximum number of graph edges a task may hold in memory."""
    return int(spark.conf.get(TASK_EDGES_KEY, str(DEFAULT_TASK_EDGES)))
