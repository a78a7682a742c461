"""A versioned Parquet table with atomic, idempotent commits.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite loses
data. Each version is therefore written to a new directory, adding a layer to every affected
partition, and then published through a small commit file that lists all current layers. Readers
see the previous snapshot until that file exists; once it does, replaying the version is a no-op.

Layers of similar size are periodically compacted, so both write amplification and the number of
layers per partition are logarithmic in the number of commits. A single writer is assumed.
"""

import json
import time
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeway.operators.measures import SPLIT_FLAG_COLUMN, Fold
from gaugeway.plans.reuse import materialize
from gaugeway.plans.sizing import fits_broadcast
from gaugeway.session import configured
from gaugeway.storage import (
    ManagedFolder,
    join_path,
    get_folder_size,
    list_names,
    publish_text,
    read_text,
)

DEFAULT_NUM_BUCKETS = 8
COMPACTION_LAYERS = 4
RETENTION_SECONDS = 3600.0

_PARTITION_COLUMN = "part"
_VERSION_COLUMN = "_version"

# One open writer per partition lets a task skip sorting. Above this limit it falls back to a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# Maps each partition to the (directory name, size) of its layers, oldest first.
Layers = dict[str, list[tuple[str, int]]]


class Partitioning(NamedTuple):
    """A table's partitioning scheme. The ``part`` expression must depend only on the row's key."""

    name: str
    part: Column


def partition_by_day(day: Column) -> Partitioning:
    """Partition by date, with a separate partition for null dates."""
    return Partitioning("days", F.coalesce(day.cast("string"), F.lit("undated")))


def partition_by_bucket(
    keys: Sequence[str], num_buckets: int = DEFAULT_NUM_BUCKETS
) -> Partitioning:
    """Hash-partition by ``keys`` into a fixed number of buckets."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    return Partitioning(
        f"{num_buckets} buckets of {', '.join(keys)}", bucket.cast("string")
    )


class VersionedTable:
    """A versioned Parquet table stored at ``location``.

    Writers specify the ``partitioning``. If the rows are partial aggregates, ``combine`` merges
    them by key, both during compaction and on read. A `Fold` is persisted in the commit metadata,
    as is the sort ``order`` applied for all readers.

    Directories written by this instance are deleted once they have been unreferenced for
    ``retention_seconds``, so readers must finish within that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning | None = None,
        order: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        retention_seconds: float = RETENTION_SECONDS,
    ):
        self._spark = spark
        self._location = str(location)
        self._layout, self._partition = partitioning or Partitioning(
            "one piece", F.lit("all")
        )
        self._order = order
        self._combine = combine
        self._retention = retention_seconds
        self._last_used: dict[ManagedFolder, float] = {}
        commit_files = list_names(spark, join_path(location, "_commits"))
        versions = [
            int(name.removesuffix(".json"))
            for name in commit_files
            if name.endswith(".json")
        ]
        self.version: int | None = max(versions, default=None)
        self._schema: StructType | None = None
        self._layers: Layers = {}
        if self.version is not None:
            commit = json.loads(read_text(spark, self._commit_file(self.version)))
            if partitioning and commit["layout"] != self._layout:
                raise ValueError(
                    f"{location} is stored in {commit['layout']}, not {self._layout}"
                )
            self._schema = StructType.fromJson(commit["schema"])
            self._layers = commit["layers"]
            self._order = order or commit["order"]
            self._combine = combine or (commit["fold"] and Fold(*commit["fold"]))
            if commit["partial"] and not self._combine:
                raise ValueError(
                    f"{location} holds partial results that only its job can combine"
                )

    @property
    def layers(self) -> int:
        """The maximum number of layers in any partition."""
        return max(map(len, self._layers.values()), default=0)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is already committed. Versions must arrive in ascending order."""
        return self.version is not None and version <= self.version

    def read(
        self,
        schema: StructType | str | None = None,
        ordered: bool = True,
        one_scan: bool = False,
    ) -> DataFrame:
        """Read the current snapshot. ``schema`` is used only if the table has no commits yet.

        Pass ``ordered=False`` to skip the global sort. With ``one_scan``, partial aggregates that
        would need a second scan to merge are returned as stored and flagged in
        `SPLIT_FLAG_COLUMN`. This suits callers that aggregate the result anyway.
        """
        schema = self._schema or schema
        if schema is None:
            raise FileNotFoundError(f"no table has been committed at {self._location}")
        parts_to_merge = {
            part
            for part, part_layers in self._layers.items()
            if self._combine and len(part_layers) > 1
        }
        rows = self._read(self._layers_of(self._layers.keys() - parts_to_merge), schema)
        if parts_to_merge:
            combined_df = self._read_combined(
                self._layers_of(parts_to_merge), schema, one_scan
            )
            rows = rows.unionByName(combined_df, allowMissingColumns=one_scan)
        rows = rows.drop(_VERSION_COLUMN)
        return rows.orderBy(*self._order) if ordered and self._order else rows

    def append(self, version: int, rows: DataFrame, balanced: bool = False) -> None:
        """Append ``rows`` at roughly the cost of a plain write, compacting layers when needed.

        Set ``balanced`` if a shuffle has just distributed the rows evenly across tasks. This skips
        the rebalance unless the table has a sort order; each task then writes one file per table
        partition it holds rows for.
        """
        if self.has(version):
            return
        layers = _append_layers(self._layers, self._write(version, rows, balanced))
        if to_compact := {
            part: tail
            for part, part_layers in layers.items()
            if (tail := part_layers[_count_retained_layers(part_layers) :])
        }:
            stored_df = self._read(to_compact, rows.schema)
            compacted = self._write(
                version, self._combine(stored_df) if self._combine else stored_df
            )
            layers = _append_layers(
                {
                    part: part_layers[: _count_retained_layers(part_layers)]
                    for part, part_layers in layers.items()
                },
                compacted,
            )
        self._commit(version, rows.schema, layers)

    def upsert(self, version: int, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows``, replacing stored rows with the same key. The input must be unique by ``keys``."""
        value_columns = [
            f"`{name}`" for name in (*rows.columns, _VERSION_COLUMN) if name not in keys
        ]
        self._combine = Fold(
            keys,
            [f"max_by({name}, {_VERSION_COLUMN}) AS {name}" for name in value_columns],
        )
        self.append(
            version, rows.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint"))
        )

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if not self.has(version):
            self._commit(version, rows.schema, self._write(version, rows))

    def append_unseen(
        self, version: int, rows: DataFrame, time_columns: Sequence[str]
    ) -> None:
        """Deduplicate ``rows`` and append those not already in the table.

        ``time_columns`` should have low cardinality within a batch. When the batch's values are
        small enough to broadcast, stored rows with other values are pruned as they are read,
        before the deduplication shuffle.
        """
        if self.has(version):
            return
        stored_df = self._read({}, rows.schema)
        if self._layers:
            time_hash = F.xxhash64(*time_columns)
            batch_times_df = rows.select(
                self._partition.alias(_PARTITION_COLUMN), time_hash.alias("_time")
            ).distinct()
            batch_times_df = materialize(batch_times_df)
            affected_parts = [
                part
                for (part,) in batch_times_df.select(_PARTITION_COLUMN)
                .distinct()
                .collect()
            ]
            stored_df = self._read(self._layers_of(affected_parts), rows.schema)
            if fits_broadcast(batch_times_df):
                stored_df = stored_df.join(
                    F.broadcast(batch_times_df), time_hash == F.col("_time"), "semi"
                )
        flagged_df = rows.withColumn("_is_new", F.lit(True))
        flagged_df = flagged_df.unionByName(
            stored_df.withColumn("_is_new", F.lit(False))
        )
        deduplicated_df = flagged_df.groupBy(*rows.columns).agg(
            F.bool_and("_is_new").alias("_is_new")
        )
        self.append(
            version, deduplicated_df.filter("_is_new").drop("_is_new"), balanced=True
        )

    def superseded(self) -> list[str]:
        """List version directories that the current snapshot does not reference.

        Directories left by earlier runs must be removed by a separate retention job.
        """
        version_dirs = {
            n
            for n in list_names(self._spark, self._location)
            if n.startswith("version=")
        }
        stale_dirs = (
            name
            for name in version_dirs - self._in_use()
            if self.has(_parse_version(name))
        )
        return [
            join_path(self._location, name)
            for name in sorted(stale_dirs, key=_parse_version)
        ]

    def _layers_of(self, parts: Iterable[str]) -> Layers:
        return {part: self._layers.get(part, []) for part in sorted(parts)}

    def _in_use(self) -> set[str]:
        return {
            name for part_layers in self._layers.values() for name, _ in part_layers
        }

    def _read(self, layers: Layers, schema: StructType | str) -> DataFrame:
        subpaths = [
            (name, f"{_PARTITION_COLUMN}={part}")
            for part, part_layers in layers.items()
            for name, _ in part_layers
        ]
        return self._spark.read.schema(schema).parquet(
            *(join_path(self._location, *subpath) for subpath in subpaths)
        )

    def _read_combined(
        self, layers: Layers, schema: StructType | str, one_scan: bool
    ) -> DataFrame:
        """Merge layers into one row per key, avoiding a full re-aggregation for a few late rows.

        When the key hashes of the smaller layers can be broadcast, rows in each partition's
        largest layer pass through unchanged unless their key hash matches. With ``one_scan``,
        rows that need merging are only flagged, for the caller's own aggregation to combine.
        """
        if isinstance(self._combine, Fold) and self._combine.keys:
            layers_by_size = {
                part: sorted(part_layers, key=itemgetter(1))
                for part, part_layers in layers.items()
            }
            delta_df = self._read(
                {
                    part: part_layers[:-1]
                    for part, part_layers in layers_by_size.items()
                },
                schema,
            )
            key_hash = F.xxhash64(*self._combine.keys)
            delta_keys_df = delta_df.select(key_hash.alias("_key"))
            if fits_broadcast(delta_keys_df):
                base_df = self._read(
                    {
                        part: part_layers[-1:]
                        for part, part_layers in layers_by_size.items()
                    },
                    schema,
                )
                if one_scan:
                    flagged_df = base_df.withColumn(
                        SPLIT_FLAG_COLUMN, key_hash.isin(F.broadcast(delta_keys_df))
                    )
                    return flagged_df.unionByName(
                        delta_df.withColumn(SPLIT_FLAG_COLUMN, F.lit(True))
                    )
                join_delta_keys = partial(
                    base_df.join,
                    F.broadcast(delta_keys_df),
                    key_hash == delta_keys_df["_key"],
                )
                return join_delta_keys("anti").unionByName(
                    self._combine(join_delta_keys("semi").unionByName(delta_df))
                )
        return self._combine(self._read(layers, schema))

    def _write(self, version: int, rows: DataFrame, balanced: bool = False) -> Layers:
        folder = ManagedFolder(self._spark, self._location, f"version={version}")
        self._last_used[folder] = time.monotonic()
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._partition)
        if balanced and not self._order:
            with configured(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
                partitioned_df.write.parquet(folder.location, None, _PARTITION_COLUMN)
        else:
            partitioned_df = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).sortWithinPartitions(_PARTITION_COLUMN, *self._order)
            partitioned_df.write.parquet(folder.location, None, _PARTITION_COLUMN)
        new_layers = {}
        for name in list_names(self._spark, folder.location):
            if name.startswith(f"{_PARTITION_COLUMN}="):
                size = get_folder_size(self._spark, join_path(folder.location, name))
                new_layers[name.partition("=")[2]] = [(folder.name, size)]
        return new_layers

    def _commit(self, version: int, schema: StructType, layers: Layers) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "layout": self._layout,
            "order": self._order,
            "partial": bool(self._combine),
            "fold": self._combine if isinstance(self._combine, Fold) else None,
            "layers": layers,
        }
        publish_text(self._spark, self._commit_file(version), json.dumps(commit))
        previously_in_use = self._in_use()
        now = time.monotonic()
        self.version, self._schema, self._layers = version, schema, layers
        self._last_used |= {
            folder: now
            for folder in self._last_used
            if folder.name in previously_in_use
        }
        in_use = self._in_use()
        for folder, last_used in list(self._last_used.items()):
            if folder.name not in in_use and now - last_used >= self._retention:
                folder.discard()
                del self._last_used[folder]

    def _commit_file(self, version: int) -> str:
        return join_path(self._location, "_commits", f"{version}.json")


def _append_layers(existing_layers: Layers, new_layers: Layers) -> Layers:
    return existing_layers | {
        part: [*existing_layers.get(part, []), *part_layers]
        for part, part_layers in new_layers.items()
    }


def _count_retained_layers(layers: list[tuple[str, int]]) -> int:
    """Return how many of the oldest layers to exclude from compaction.

    A layer is compacted with all newer layers once their total size is at least twice its own
    and the group contains at least `COMPACTION_LAYERS` layers.
    """
    sizes = [size for _, size in layers]
    candidates = range(len(sizes) - COMPACTION_LAYERS + 1)
    return next(
        (i for i in candidates if 2 * sizes[i] <= sum(sizes[i + 1 :])), len(sizes)
    )


def _parse_version(folder_name: str) -> int:
    return int(folder_name.removeprefix("version=").rpartition("-")[0])
