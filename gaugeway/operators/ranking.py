"""Top-N selection and consecutive row numbering. Without a total order, ties are broken arbitrarily."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeway.plans.reuse import materialize_with

SortOrder = Sequence[str | Column]

# monotonically_increasing_id puts the partition ID in the upper bits and the row index in the lower 33.
_ROW_BITS = 33


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``place``. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``place``.

    Spark also applies the limit before the shuffle, so large groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "place", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order without using a single-partition window.

    Rows are range-partitioned, sorted and materialized with their index within each partition.
    Per-partition row counts then give each partition's offset. Materializing fixes the sampled
    range boundaries, so the numbering is stable across task retries.
    """
    indexed_df = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    materialized_df, metrics = materialize_with(
        indexed_df, last_partition=F.max(partition_id)
    )
    partition_sizes = (
        dict(materialized_df.groupBy(partition_id).count().collect())
        if metrics["last_partition"]
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return materialized_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )
