"""Helpers for partitioning rows and computing their positions in a global ordering."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeway.llm.texts import SLICE_BYTES
from gaugeway.plans.sizing import get_shuffle_partitions, repartition_if_small

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def repartition_for_text_udf(df: DataFrame, *keys: str) -> DataFrame:
    """Apply `repartition_if_small` ahead of a Python text UDF and limit the Arrow batch size.

    Several copies of a batch are in memory during transfer, so Spark's default of 64 MB would
    cost hundreds of MB per core. If no batch size is configured, it is set to just under twice
    ``SLICE_BYTES`` for the rest of the session.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, int(1.9 * SLICE_BYTES))
    return repartition_if_small(df, *keys)


def with_prefix_sum(
    df: DataFrame,
    weight: Column,
    output_col: str,
    group_cols: Sequence[str] = (),
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a column with the total ``weight`` of the preceding rows in each row's group.

    Rows are ordered by ``order_cols``, then by the 64-bit hash column ``lot``. The hash's leading
    bits split each group into buckets, so a window only spans one bucket or the bucket totals,
    however large the group. ``df`` is scanned twice, and ``group_cols`` and ``order_cols`` must
    not contain nulls.
    """
    bucket_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    keys = [*group_cols, *order_cols, "_stretch"]
    bucketed = df.withColumn("_stretch", F.shiftright("lot", 64 - bucket_bits))
    bucket_window = Window.partitionBy(F.lit(0), *group_cols).orderBy(
        *order_cols, "_stretch"
    )
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(weight).alias("_sum"))
        .select(
            *keys, _exclusive_prefix_sum(F.col("_sum"), bucket_window).alias("_base")
        )
    )
    row_window = Window.partitionBy(*keys).orderBy("lot", *df.columns)
    joined = bucketed.withColumn(
        "_within", _exclusive_prefix_sum(weight, row_window)
    ).join(bucket_offsets, keys)
    return joined.select(
        *df.columns, (F.col("_base") + F.col("_within")).alias(output_col)
    )


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return upper bounds that split an integer column into ranges of roughly equal row count.

    The last bound is the column's maximum.
    """
    percentages = _array_literal(
        [i / num_ranges for i in range(1, num_ranges + 1)], "double"
    )
    quantiles = F.percentile_approx(column, percentages, max(10_000, 10 * num_ranges))
    bounds, max_value = df.agg(quantiles, F.max(column)).first()
    return (
        []
        if max_value is None
        else sorted({min(bound, max_value) for bound in bounds} | {max_value})
    )


def find_range_index(column: str, upper_bounds: Sequence[int]) -> Column:
    """Count the sorted ``upper_bounds`` below the value, using binary search. Null gives 0."""
    bounds_array = _array_literal(upper_bounds, "bigint")
    strides = F.lit([1 << bit for bit in range(len(upper_bounds).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        exceeds_bound = F.get(bounds_array, index + stride - 1) < F.col(column)
        return F.when(exceeds_bound, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
