"""Skew-resistant equi-joins using key salting.

If either side passes the session's broadcast size check, a plain join is used. Otherwise each
hot key is split into shards: its rows on one side are salted across the shards, and matching
rows on the other side are replicated to every shard. The result always equals the plain join.
Adaptive query execution (AQE) alone is not enough: it cannot split a join that reads from an
aggregate, and it measures a join's input size rather than its output fan-out.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gaugeway.plans.reuse import cached, materialize_with
from gaugeway.plans.sizing import (
    fits_broadcast,
    get_max_rows_per_shard,
    get_shuffle_partitions,
)

# Caps the size of the broadcast hot key table. Any key beyond this limit accounts for less
# than 1/10,000 of the work and is joined without salting.
MAX_HOT_KEYS = 10_000

# Sampling this many rows per shard is enough to estimate a key's frequency.
_SAMPLES_PER_SHARD = 100


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table that has few rows per key.

    When chaining lookups, pass the earlier join's input as ``counted_on`` so that hot keys are
    detected without recomputing that join. Streaming input uses a plain join because its keys
    cannot be counted in advance; to salt it, join each micro-batch separately.
    """
    _validate_join_type(how)
    keys = list(keys)
    if rows.isStreaming or fits_broadcast(lookup_df) or fits_broadcast(rows):
        return rows.join(lookup_df, keys, how)
    hot_keys_df, has_hot_keys = _find_hot_keys(
        _estimate_key_counts(rows if counted_on is None else counted_on, keys), keys
    )
    if not has_hot_keys:
        return rows.join(lookup_df, keys, how)
    salted_df = _salt_rows(rows, hot_keys_df, keys, "_shard")
    replicated_df = _replicate_rows(lookup_df, hot_keys_df, keys, "_shard")
    return salted_df.join(replicated_df, [*keys, "_shard"], how).drop("_shard")


def fanout_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join.

    Each hot key is salted over a two-dimensional grid, with more shards for its larger side.
    """
    keys = list(keys)
    if left.isStreaming or is_small_and_even(right, keys):
        return left.join(right, keys)
    counts_df = _count_by_key(left, keys, "_left").join(
        _count_by_key(right, keys, "_right"), keys
    )
    hot_keys_df, has_hot_keys = _find_hot_keys(
        counts_df.withColumn("_load", F.col("_left") * F.col("_right")), keys
    )
    if not has_hot_keys:
        return left.join(right, keys)
    num_shards = F.col("_shard")
    left_shards = F.least(
        F.ceil(F.sqrt(num_shards * F.col("_left") / F.col("_right"))), num_shards
    )
    hot_keys_df = hot_keys_df.withColumns(
        {"_across": left_shards, "_down": F.ceil(num_shards / left_shards)}
    )
    left = _replicate_rows(
        _salt_rows(left, hot_keys_df, keys, "_across"), hot_keys_df, keys, "_down"
    )
    right = _replicate_rows(
        _salt_rows(right, hot_keys_df, keys, "_down"), hot_keys_df, keys, "_across"
    )
    # Set the partition count explicitly, or AQE would coalesce the shards based on their small input.
    join_keys = [*keys, "_across", "_down"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.drop("_across", "_down")


def is_small_and_even(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``rows`` can be broadcast and no key would cause excessive join fan-out."""
    max_fanout = get_max_rows_per_shard(rows.sparkSession) ** 0.5
    return fits_broadcast(rows) and rows_per_key(rows, keys).most <= max_fanout


def rows_per_key(rows: DataFrame, keys: Sequence[str]) -> Row:
    """Return the average (``mean``, rounded up) and maximum (``most``) row count per non-null key."""
    # Coalesce a small table to one partition to count it without a shuffle.
    rows = rows.coalesce(1) if fits_broadcast(rows) else rows
    counts_df = rows.dropna(subset=list(keys)).groupBy(*keys).count()
    mean_count = F.zeroifnull(F.ceil(F.avg("count")))
    max_count = F.zeroifnull(F.max("count"))
    return counts_df.agg(mean_count.alias("mean"), max_count.alias("most")).first()


@contextmanager
def prepared_join(
    rows: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Pre-partition and cache a materialized table for repeated joins in a loop.

    Yields a function that joins a lookup table with few rows per key (the left side) to ``rows``.
    Only the lookup table is shuffled on each call: ``rows`` stays salted, partitioned and sorted on
    the executors, and lost partitions are recomputed from storage. A left join emits an unmatched
    row for each empty shard of a hot key, so use it only in loops that tolerate duplicates.
    """
    _validate_join_type(how)
    keys = list(keys)
    if fits_broadcast(rows):
        yield lambda lookup_df: lookup_df.join(F.broadcast(rows), keys, how)
        return
    join_keys = [*keys, "_shard"]
    hot_keys_df, _ = _find_hot_keys(_estimate_key_counts(rows, keys), keys)
    salted_df = _salt_rows(rows, hot_keys_df, keys, "_shard").repartition(
        get_shuffle_partitions(rows.sparkSession), *join_keys
    )
    with cached(salted_df.sortWithinPartitions(*join_keys)) as cached_df:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield lambda lookup_df: _replicate_rows(
            lookup_df, hot_keys_df, keys, "_shard"
        ).join(cached_df, join_keys, how).drop("_shard")


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"a sharded join is 'inner' or 'left', not {how!r}")


def _count_by_key(rows: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").cast("double").alias(count_col))


def _estimate_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate frequent keys' row counts from a sample. This affects salting, never the join result."""
    fraction = min(_SAMPLES_PER_SHARD / get_max_rows_per_shard(rows.sparkSession), 1.0)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_load"))
    )


def _find_hot_keys(key_loads_df: DataFrame, keys: list[str]) -> tuple[DataFrame, bool]:
    """Return the keys whose ``_load`` needs multiple shards (``_shard``), and whether any exist.

    The result is materialized so that both join sides and any retried tasks see the same keys.
    """
    spark = key_loads_df.sparkSession
    required_shards = F.ceil(F.col("_load") / get_max_rows_per_shard(spark))
    top_keys_df = (
        key_loads_df.filter(required_shards > 1)
        .orderBy(F.desc("_load"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_shards = F.least(required_shards, F.lit(4 * get_shuffle_partitions(spark)))
    hot_keys_df, metrics = materialize_with(
        top_keys_df.withColumn("_shard", num_shards), keys=F.count("*")
    )
    return hot_keys_df, metrics["keys"] > 0


def _with_shard_count(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], shard_col: str
) -> DataFrame:
    # Null keys never match, but a left join still shuffles their rows, so null can be a hot key too.
    aliases = [f"_hot_{key}" for key in keys]
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in zip(keys, aliases)
    ]
    shard_counts_df = F.broadcast(
        hot_keys_df.select(*keys, shard_col).toDF(*aliases, shard_col)
    )
    num_shards = F.coalesce(F.col(shard_col).cast("int"), F.lit(1))
    return rows.join(shard_counts_df, conditions, "left").select(
        *rows.columns, num_shards.alias(shard_col)
    )


def _salt_rows(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], shard_col: str
) -> DataFrame:
    with_counts_df = _with_shard_count(rows, hot_keys_df, keys, shard_col)
    return with_counts_df.withColumn(
        shard_col, _pick_shard(rows.columns, F.col(shard_col))
    )


def _replicate_rows(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], shard_col: str
) -> DataFrame:
    return _with_shard_count(rows, hot_keys_df, keys, shard_col).withColumn(
        shard_col, _explode_shards(F.col(shard_col))
    )


def _pick_shard(columns: Sequence[str], num_shards: Column) -> Column:
    """Return a shard index below ``num_shards`` that is deterministic across task retries.

    The hash includes the input partition ID so that duplicate rows are also spread across shards.
    """
    return F.pmod(F.xxhash64(F.spark_partition_id(), *columns), num_shards).cast("int")


def _explode_shards(num_shards: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_shards - 1))
