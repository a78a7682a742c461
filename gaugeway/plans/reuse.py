"""Materialization, checkpointing and caching helpers that tolerate executor loss."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gaugeway.plans.sizing import fits_broadcast
from gaugeway.storage import ScratchFolder, new_scratch_location

# Number of iterations that can run as one plan, provided each reads the loop state only once.
STEPS_PER_CHECKPOINT = 4


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, Column],
    mode: str = "error",
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, dict]:
    """Write a Parquet table, then return it read back along with the metrics observed during the write."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode, list(partition_by) or None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if metrics else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` as a table in the shared checkpoint directory.

    Unlike an RDD checkpoint, the table has accurate size statistics for join planning and
    supports column pruning.
    """
    return materialize_with(rows)[0]


def materialize_with(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the metrics observed during the write."""
    return write_with_metrics(
        rows, new_scratch_location(rows.sparkSession, "table"), metrics
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large batch DataFrame for reuse. Small ones are cheaper to recompute."""
    return rows if rows.isStreaming or fits_broadcast(rows) else materialize(rows)


class StateCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest two checkpoints on disk."""

    def __init__(self) -> None:
        self._folders: deque[ScratchFolder] = deque()

    def advance(self, state: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return it with the metrics observed during the write."""
        self._folders.append(ScratchFolder(state.sparkSession, "state"))
        result = write_with_metrics(state, self._folders[-1].location, metrics)
        if len(self._folders) > 2:
            self._folders.popleft().discard()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor memory and disk, and unpersist on exit."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference. It does not push a filter on a generated column below its generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))
