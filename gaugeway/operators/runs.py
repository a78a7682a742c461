"""Sessionize time intervals per key in two stages, so that no task sorts all rows for a key."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeway.functions.clock import SECONDS_PER_DAY, to_utc_date


@dataclass(frozen=True)
class SessionRule:
    """Rule for merging intervals with a ``first_time`` and a ``last_time`` into sessions.

    A session continues while the next interval for its ``key`` starts within ``gap_seconds`` and
    has the same ``state`` values. ``totals`` maps the other columns to their aggregate functions.
    """

    key: str
    gap_seconds: int
    totals: Mapping[str, Callable[[str], Column]]
    state: tuple[str, ...] = ()

    def within_days(self, intervals_df: DataFrame) -> DataFrame:
        """Build sessions within each UTC day. Intervals may overlap but must not cross midnight.

        The output is itself valid input, so later intervals can be merged into it incrementally.
        """
        return self._merge(
            intervals_df, to_utc_date("first_time"), lambda prev_end: F.lit(True)
        )

    def across_days(self, daily_sessions_df: DataFrame) -> DataFrame:
        """Merge the output of `within_days` into complete sessions.

        Only the few sessions near midnight are sorted per key; the rest pass through unmerged.
        """
        seconds_since_midnight = F.pmod(
            F.unix_seconds("first_time"), F.lit(SECONDS_PER_DAY)
        )
        seconds_until_midnight = SECONDS_PER_DAY - F.pmod(
            F.unix_seconds("last_time"), F.lit(SECONDS_PER_DAY)
        )
        is_far_from_midnight = (
            F.least(seconds_since_midnight, seconds_until_midnight) > self.gap_seconds
        )
        return self._merge(
            daily_sessions_df,
            F.when(is_far_from_midnight, F.col("first_time")),
            lambda prev_end: to_utc_date(prev_end) < to_utc_date("first_time"),
        )

    def _merge(
        self,
        intervals_df: DataFrame,
        bucket: Column,
        can_merge: Callable[[Column], Column],
    ) -> DataFrame:
        window = Window.partitionBy(self.key, "_lane").orderBy("first_time")
        prev_end = F.max("last_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = self._is_continued(window, prev_end) & can_merge(prev_end)
        return (
            intervals_df.withColumn("_lane", bucket)
            .withColumn("_starts", F.when(continues_session, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(window))
            .groupBy(self.key, "_lane", "_run", *self.state)
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                *(agg_fn(name).alias(name) for name, agg_fn in self.totals.items()),
            )
            .drop("_lane", "_run")
        )

    def _is_continued(self, ordered: WindowSpec, prev_end: Column) -> Column:
        condition = (
            F.unix_seconds("first_time") - F.unix_seconds(prev_end) <= self.gap_seconds
        )
        for name in self.state:
            condition &= F.lag(name).over(ordered) == F.col(name)
        return condition
