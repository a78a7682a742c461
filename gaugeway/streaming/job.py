"""Streaming jobs with multiple outputs that run concurrently and resume from checkpoints."""

import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeway.operators.measures import SPLIT_FLAG_COLUMN, IncrementalAggregate
from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import cached
from gaugeway.plans.sizing import get_parallelism, get_shuffle_partitions
from gaugeway.session import configured, is_local
from gaugeway.sinks.batches import BatchTable
from gaugeway.sinks.output import log
from gaugeway.sinks.versioned import RETENTION_SECONDS, Partitioning, VersionedTable
from gaugeway.sources.csv_files import EXPORT_OPTIONS, read_export
from gaugeway.storage import (
    join_path,
    is_file,
    list_names,
    publish_text,
    read_text,
    scratch_scope,
    write_text,
)

BatchHandler = Callable[[DataFrame, int], None]

# Use RocksDB to keep unbounded state off the JVM heap. Explicit session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each store preallocates 4 MB of disk on every start, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_BATCH_CONF = {
    # Batches are skewed toward one day, which a single task would write at the default 64 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Micro-batches are cached too briefly for compression to be worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_POLL_SECONDS = 1

# A checkpoint fixes the state partition count, even if it was created before executors were up.
_MIN_STATE_PARTITIONS = 8

# Marker file holding a random ID shared by a checkpoint and each of its outputs.
_STREAM_ID_MARKER = "_stream_id"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, rate limit and retention settings for a streaming job.

    By default the job processes the available files and stops. With ``interval``, such as
    '1 minute', it keeps polling for new files. ``run_seconds`` limits the run time, and
    ``files_per_batch`` splits a backlog into micro-batches. Files that the run wrote and later
    superseded are deleted after ``retention_seconds``.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    run_seconds: float | None = None
    retention_seconds: float = RETENTION_SECONDS


class StreamJob:
    """A set of streaming outputs under one folder, with exactly-once writes across restarts.

    ``one_scan`` controls how tables written by `accumulate` are read; see `VersionedTable.read`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pace: TriggerConfig = TriggerConfig(),
        one_scan: bool = False,
    ):
        self._spark = spark
        self._folder = folder
        self._pace = pace
        self._one_scan = one_scan
        self._writers: dict[tuple[str, ...], DataStreamWriter] = {}
        self._handlers: dict[DataFrame, dict[str, BatchHandler]] = defaultdict(dict)
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._orders: dict[str, Sequence[str]] = {}
        self._expiring: set[tuple[str, ...]] = set()

    def append_csv(
        self, name: str, stream: DataFrame, state_expires: bool = False
    ) -> None:
        """Append the stream's rows to a folder of headerless CSV files.

        Set ``state_expires`` if the query evicts old state. The state then stays small, so one
        state store per core is enough. Each store adds overhead regardless of its size, as it
        is opened on every start and committed with every batch.
        """
        if state_expires:
            self._expiring.add((name,))
        location = join_path(self._folder, name)
        writer = stream.writeStream.outputMode("append").format("csv")
        self._writers[name,] = writer.options(**EXPORT_OPTIONS, path=location)
        self._readers[name] = lambda: read_export(self._spark, location, stream.schema)

    def append_table(
        self, name: str, stream: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append the stream's rows to a Parquet table."""
        location = join_path(self._folder, name)
        writer = stream.writeStream.outputMode("append").format("parquet")
        self._writers[name,] = writer.partitionBy(*partition_by).option(
            "path", location
        )
        reader = self._spark.read.schema(stream.schema)
        self._readers[name] = lambda: reader.parquet(location).select(*stream.columns)

    def append_batches(
        self,
        name: str,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        as_csv: bool = False,
    ) -> None:
        """Apply ``transform`` to each micro-batch and append the result to a `BatchTable`."""
        table = BatchTable(
            self._spark, join_path(self._folder, name), partition_by, as_csv
        )
        self.each_batch(
            name, stream, lambda rows, batch_id: table.write(batch_id, transform(rows))
        )
        self._readers[name] = partial(table.read, transform(stream).schema)

    def append_unseen(
        self,
        name: str,
        stream: DataFrame,
        partitioning: Partitioning,
        time_columns: Sequence[str],
    ) -> None:
        """Append rows with deduplication, no matter how late a duplicate arrives.

        Stateful deduplication would copy the whole table into the state store. Instead, each
        batch is compared with the stored rows for its ``time_columns`` values.
        """
        table = self._table(name, partitioning)
        self.each_batch(
            name,
            stream,
            lambda rows, batch_id: table.append_unseen(batch_id, rows, time_columns),
        )
        self._readers[name] = partial(table.read, stream.schema)

    def accumulate(
        self,
        name: str,
        stream: DataFrame,
        aggregate: IncrementalAggregate,
        partitioning: Partitioning,
        order: Sequence[str] = (),
    ) -> None:
        """Maintain an aggregate table incrementally by appending each batch's partial aggregates.

        Intended for groups that never expire. No streaming state is needed, and the cost of a
        batch is roughly proportional to its row count.
        """
        table = self._table(name, partitioning, order, aggregate.combine)

        def process_batch(rows, batch_id):
            table.append(batch_id, aggregate.summarise(rows))

        def read_result():
            schema = aggregate.summarise(stream).schema
            df = table.read(schema, ordered=False, one_scan=self._one_scan)
            return df if SPLIT_FLAG_COLUMN in df.columns else aggregate.finish(df)

        self.each_batch(name, stream, process_batch)
        self._readers[name] = read_result

    def upsert(
        self,
        name: str,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning,
        order: Sequence[str] = (),
    ) -> None:
        """Maintain an aggregate table by upserting the groups that changed in each batch."""
        table = self._table(name, partitioning, order)
        self._keep(
            name, aggregate_df, "update", table, partial(table.upsert, keys=keys)
        )

    def republish(
        self, name: str, aggregate_df: DataFrame, order: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with the full aggregate after every batch. Use for small results."""
        table = self._table(name, order=order)
        self._keep(name, aggregate_df, "complete", table, table.replace)

    def each_batch(self, name: str, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler(rows, batch_id)`` per micro-batch. A failed batch is replayed on restart.

        Outputs registered with the same ``stream`` object share one query, so each batch is read
        and parsed only once. Scratch tables created for a batch are deleted when it finishes.
        """
        self._handlers[stream][name] = handler

    def run(self, ordered: bool = True) -> dict[str, DataFrame]:
        """Run all queries and return the output DataFrames by name. If one fails, all stop.

        Raises ValueError before starting any query if an output does not match its checkpoint,
        since it would skip or repeat batches. If ``ordered`` is false, results are not sorted.
        """
        writers = dict(self._writers)
        for stream, handlers in self._handlers.items():
            dispatch_batch = partial(_handle_batch, list(handlers.values()))
            writers[tuple(handlers)] = stream.writeStream.foreachBatch(dispatch_batch)
        checkpoints = [self._checkpoint_of(names) for names in writers]
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with ExitStack() as stack:
            queries = []
            # Each query captures the session configuration when it starts.
            for (names, writer), checkpoint in zip(writers.items(), checkpoints):
                with configured(self._spark, self._settings_of(names)):
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
                    stack.callback(queries[-1].stop)
            _await_all(queries, self._pace.run_seconds)
        for names, query in zip(writers, queries):
            _log_progress(", ".join(names), query)
        tables = {name: read() for name, read in self._readers.items()}
        for name, order in self._orders.items():
            if ordered and order:
                tables[name] = tables[name].orderBy(*order)
        return tables

    def _settings_of(self, names: tuple[str, ...]) -> dict[str, str]:
        spark = self._spark
        settings = _get_unset_conf(self._spark)
        if names in self._expiring:
            num_partitions = min(
                get_shuffle_partitions(spark),
                max(get_parallelism(spark), _MIN_STATE_PARTITIONS),
            )
            settings.setdefault("spark.sql.shuffle.partitions", str(num_partitions))
        return settings

    def _checkpoint_of(self, names: Sequence[str]) -> str:
        """Return the outputs' checkpoint path, after initializing or validating their stream ID."""
        spark = self._spark
        checkpoint = join_path(self._folder, "_checkpoints", "-".join(names))
        if not is_file(spark, join_path(checkpoint, _STREAM_ID_MARKER)):
            publish_text(
                spark, join_path(checkpoint, _STREAM_ID_MARKER), uuid.uuid4().hex
            )
        stream_id = read_text(spark, join_path(checkpoint, _STREAM_ID_MARKER))
        has_run = list_names(spark, join_path(checkpoint, "offsets"))
        for output in (join_path(self._folder, name) for name in names):
            marker_path = join_path(output, _STREAM_ID_MARKER)
            if not has_run and all(
                name.startswith(_STREAM_ID_MARKER) for name in list_names(spark, output)
            ):
                write_text(spark, marker_path, stream_id)
            elif (
                not is_file(spark, marker_path)
                or read_text(spark, marker_path) != stream_id
            ):
                raise ValueError(
                    f"{output} does not belong to the checkpoint {checkpoint}"
                )
        return checkpoint

    def _table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        order: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        """Return a table in the job's folder that is versioned by batch ID."""
        location = join_path(self._folder, name)
        retention = self._pace.retention_seconds
        self._orders[name] = order
        return VersionedTable(
            self._spark, location, partitioning, order, combine, retention
        )

    def _keep(
        self,
        name: str,
        aggregate_df: DataFrame,
        output_mode: str,
        table: VersionedTable,
        write_batch: Callable[[int, DataFrame], None],
    ) -> None:
        def process_batch(rows, batch_id):
            if table.has(batch_id):
                # The table committed this batch before a crash, but the state store still needs
                # it. Spark only saves state as rows are computed, so force a no-op write.
                rows.write.format("noop").mode("append").save()
                return
            # Spark disables AQE for stateful queries. This write is downstream of the stateful
            # operator, and without AQE every task would write a file to every partition.
            with configured(rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
                write_batch(batch_id, rows)

        self._writers[name,] = aggregate_df.writeStream.outputMode(
            output_mode
        ).foreachBatch(process_batch)
        self._readers[name] = partial(table.read, aggregate_df.schema, ordered=False)


def _handle_batch(handlers: list[BatchHandler], rows: DataFrame, batch_id: int) -> None:
    with scratch_scope():
        if len(handlers) == 1:
            handlers[0](rows, batch_id)
            return
        with cached(rows) as batch_df:
            # Materialize the cache first so that each output does not recompute the batch.
            batch_df.count()
            run_concurrently(
                rows.sparkSession, [partial(h, batch_df, batch_id) for h in handlers]
            )


def _get_unset_conf(spark: SparkSession) -> dict[str, str]:
    settings = _STATE_STORE_CONF | _BATCH_CONF
    if is_local(spark):
        # Each partition has a state store, and the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(get_parallelism(spark))
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def _await_all(queries: list[StreamingQuery], timeout_seconds: float | None) -> None:
    """Wait for all queries, polling round-robin so that any failure is raised promptly."""
    deadline = (
        float("inf") if timeout_seconds is None else time.monotonic() + timeout_seconds
    )
    while queries and time.monotonic() < deadline:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]


def _log_progress(name: str, query: StreamingQuery) -> None:
    if log.isEnabledFor(logging.INFO):
        row_counts = [
            batch.numInputRows for batch in query.recentProgress if batch.numInputRows
        ]
        log.info(
            "%s: read %d rows in its last %d batches",
            name,
            sum(row_counts),
            len(row_counts),
        )
