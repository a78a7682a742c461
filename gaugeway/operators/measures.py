"""Aggregate measures by key and event-time window, for batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# True for a partial aggregate that may share its key with other rows. All other rows are complete.
SPLIT_FLAG_COLUMN = "_split"

_GUARD_DIGITS = 7


class WindowSpec(NamedTuple):
    """Event-time windows aligned to midnight UTC. Windows are tumbling unless a slide is given."""

    length: str
    slide: str | None = None


class IncrementalAggregate(NamedTuple):
    """An aggregate that can be computed incrementally, batch by batch.

    ``summarise`` computes partial aggregates from rows, ``combine`` merges partial aggregates
    with the same key, and ``finish`` produces the final result.
    """

    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


class Fold(NamedTuple):
    """SQL expressions, such as ``sum(n) AS n``, that merge partial aggregates by ``keys``.

    The expressions are strings, so they can be stored with a table and applied by any reader.
    """

    keys: Sequence[str]
    aggregates: Sequence[str]

    @classmethod
    def by(cls, keys: Sequence[str], **agg_functions: str) -> "Fold":
        """Build a fold from one aggregate function per column, such as ``n="sum"``."""
        return cls(
            keys,
            [
                f"{function}({name}) AS {name}"
                for name, function in agg_functions.items()
            ],
        )

    def __call__(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.keys).agg(*map(F.expr, self.aggregates))


def count_and_mean(
    results_df: DataFrame, fold: Fold, group_col: str, value_col: str
) -> DataFrame:
    """Count results and average ``value_col`` per ``group_col``, which must be one of the fold's keys.

    Rows flagged by `SPLIT_FLAG_COLUMN` are merged first. Complete rows have their other keys set
    to null so that they are aggregated map-side, before the shuffle.
    """
    if SPLIT_FLAG_COLUMN not in results_df.columns:
        return results_df.groupBy(group_col).agg(
            F.count("*").alias("count"), F.avg(value_col).alias("mean")
        )
    masked_keys = {
        key: F.when(F.col(SPLIT_FLAG_COLUMN), F.col(key))
        for key in fold.keys
        if key != group_col
    }
    total_exprs = [
        f"if({SPLIT_FLAG_COLUMN}, 1, count(*)) AS _results",
        f"sum({value_col}) AS _sum",
        f"count({value_col}) AS _values",
    ]
    fold_with_totals = Fold(
        [*fold.keys, SPLIT_FLAG_COLUMN], [*fold.aggregates, *total_exprs]
    )
    value_sum = F.expr(f"sum(if({SPLIT_FLAG_COLUMN}, {value_col}, _sum))")
    value_count = F.expr(
        f"sum(if({SPLIT_FLAG_COLUMN}, nvl2({value_col}, 1, 0), _values))"
    )
    return (
        fold_with_totals(results_df.withColumns(masked_keys))
        .groupBy(group_col)
        .agg(
            F.sum("_results").alias("count"),
            F.try_divide(value_sum, value_count).alias("mean"),
        )
    )


def build_measure_aggregate(
    aggregate_fn: Callable[[DataFrame, list[Column]], DataFrame],
    keys: Sequence[str],
    measures: Sequence[str],
) -> IncrementalAggregate:
    """Build an incremental `min_max_avg_aggregates` over the ``keys`` that ``aggregate_fn`` groups by.

    Averages cannot be merged directly, so partial aggregates also carry sums and counts.
    """
    helper_aggs, merge_exprs = {}, []
    for name in measures:
        helper_aggs |= {f"{name}_sum": F.sum(name), f"{name}_values": F.count(name)}
        merge_exprs += [
            f"max(max_{name}) AS max_{name}",
            f"min(min_{name}) AS min_{name}",
            f"try_divide(sum({name}_sum), sum({name}_values)) AS avg_{name}",
        ]
    partial_aggs = [
        *min_max_avg_aggregates(measures),
        *(agg.alias(name) for name, agg in helper_aggs.items()),
    ]
    fold = Fold(
        keys, [*merge_exprs, *(f"sum({name}) AS {name}" for name in helper_aggs)]
    )
    return IncrementalAggregate(
        lambda df: aggregate_fn(df, partial_aggs),
        fold,
        lambda stats_df: stats_df.drop(*helper_aggs),
    )


def min_max_avg_aggregates(
    measures: Sequence[str], decimals: int | None = None
) -> list[Column]:
    """Return ``max_x``, ``min_x`` and ``avg_x`` aggregates for each measure, ignoring nulls."""
    aggregates = []
    for name in measures:
        mean = F.avg(name) if decimals is None else round_mean(F.avg(name), decimals)
        aggregates += [
            F.max(name).alias(f"max_{name}"),
            F.min(name).alias(f"min_{name}"),
            mean.alias(f"avg_{name}"),
        ]
    return aggregates


def round_mean(mean: str | Column, decimals: int) -> Column:
    """Round a mean in two steps so that floating-point summation error does not decide ties."""
    return F.round(F.round(mean, decimals + _GUARD_DIGITS), decimals)


def aggregate_by_window(
    df: DataFrame,
    keys: Sequence[str],
    windows: WindowSpec,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by keys and ``event_time`` window (``window_start`` inclusive, ``window_end`` exclusive)."""
    aggregated_df = df.groupBy(*keys, F.window("event_time", *windows)).agg(*aggregates)
    return aggregated_df.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *aggregated_df.columns[len(keys) + 1 :],
    )
