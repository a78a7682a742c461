"""As-of join that matches each row to the latest event for its key on or before its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeway.operators.joins import lookup_join
from gaugeway.plans.reuse import materialize, materialize_if_large


def asof_join(
    df: DataFrame, events_df: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Add to each row the columns of its key's latest event on or before its ``date_col``.

    ``events_df`` must have at most one row per key and date. Unmatched rows get nulls.
    To avoid joining each row to every event for its key, matches are resolved once per
    distinct key and date, then joined back.
    """
    df = materialize_if_large(df)
    value_cols = [name for name in events_df.columns if name not in (key_col, date_col)]
    probe_df = df.select(key_col, date_col).distinct()
    event_structs_df = events_df.select(
        key_col, date_col, F.struct(*value_cols).alias("_event")
    )
    is_probe = F.isnull("_event")
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        event_structs_df.unionByName(probe_df, allowMissingColumns=True)
        .dropna(subset=[key_col, date_col])
        .withColumn("_latest", F.last("_event", ignorenulls=True).over(running_window))
        .filter(is_probe & F.isnotnull("_latest"))
        .select(key_col, date_col, "_latest.*")
    )
    return lookup_join(df, materialize(matches_df), [key_col, date_col], "left")
