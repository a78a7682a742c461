"""Deterministic random splits and class rebalancing.

``randomSplit`` and ``sample`` depend on partitioning. These functions hash a row ID and a seed
instead, so results are stable across reruns, task retries and file rewrites.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeway.plans.sizing import get_max_rows_per_shard, get_shuffle_partitions

_FRACTION_BITS = 53


def uniform_hash(id_col: str, salt: str, seed: int) -> Column:
    """Hash ``id_col`` to a uniform value in [0, 1). Different salts give independent values."""
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), id_col)
    return F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def with_row_identity(df: DataFrame, output_col: str = "row_id") -> DataFrame:
    """Add a surrogate key for sampling, hashed from the row's values and its duplicate index.

    Duplicates are therefore sampled independently, and a heavily repeated row cannot skew a split.
    They are counted before the shuffle and then numbered, in chunks if there are many.
    """
    spark = df.sparkSession
    chunk_size = get_max_rows_per_shard(spark)
    num_copies = F.col("_copies")
    chunk_start = F.col("_first")
    zero = F.lit(0).cast("bigint")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    single_chunk_df = counts_df.filter(num_copies <= chunk_size).withColumn(
        "_first", zero
    )
    multi_chunk_df = (
        counts_df.filter(num_copies > chunk_size)
        .withColumn(
            "_first", F.explode(F.sequence(zero, num_copies - 1, zero + chunk_size))
        )
        .repartition(get_shuffle_partitions(spark), *df.columns, "_first")
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + chunk_size, num_copies) - 1
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn("_copy", F.explode(copy_indices))
        .select(*df.columns, F.xxhash64(*df.columns, "_copy").alias(output_col))
    )


def weighted_choice(
    id_col: str, weights: Mapping[str | int, float], seed: int = 0
) -> Column:
    """Assign each row a key of ``weights``, with probability proportional to its weight."""
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    random_value = uniform_hash(id_col, "split", seed) * sum(weights.values())
    *leading_keys, last_key = weights
    branches, cumulative_weight = [], 0.0
    for key in leading_keys:
        cumulative_weight += weights[key]
        branches.append(F.when(random_value < cumulative_weight, key))
    return F.coalesce(*branches, F.lit(last_key))


def train_test_split(
    df: DataFrame, id_col: str, test_fraction: float, seed: int = 0
) -> DataFrame:
    """Add a ``subset`` column: 'test' for about ``test_fraction`` of the rows, 'train' for the rest."""
    weights = {"train": 1 - test_fraction, "test": test_fraction}
    return df.withColumn("subset", weighted_choice(id_col, weights, seed))


def downsample_negatives(
    df: DataFrame, id_col: str, negative_fraction: float, seed: int = 0
) -> DataFrame:
    """Keep all rows with a nonzero ``label`` and about ``negative_fraction`` of the rest."""
    return df.filter(
        (F.col("label") != 0)
        | (uniform_hash(id_col, "rebalance", seed) < negative_fraction)
    )
