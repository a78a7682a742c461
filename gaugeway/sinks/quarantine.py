"""Write parsed records and quarantine the lines that failed to parse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.sinks.output import JobOutput


class BadLineError(ValueError):
    """Raised when a load in strict mode encounters an invalid line."""


def write_with_quarantine(
    parsed_df: DataFrame,
    columns: Sequence[str],
    output: JobOutput,
    name: str,
    strict: bool = False,
) -> DataFrame:
    """Write records to ``<name>/outcome=accepted`` and bad lines to ``<name>/outcome=rejected``.

    ``parsed`` has ``line_id``, ``line``, the record's ``columns`` and a ``reason`` that is
    null for good lines. One pass fills both folders and counts their rows for the report;
    ``output`` then knows them as ``<name>`` and ``rejected_<name>``. With ``strict``, a bad
    line raises before anything is written.
    """
    is_invalid = F.isnotnull("reason")
    if strict and (
        invalid_row := parsed_df.filter(is_invalid)
        .select("line_id", "line", "reason")
        .first()
    ):
        raise BadLineError(
            f"{name}: {invalid_row.reason} in line {invalid_row.line_id}: {invalid_row.line!r}"
        )
    classified_df = parsed_df.select(
        "line_id",
        *columns,
        F.when(is_invalid, F.col("line")).alias("line"),
        "reason",
        F.when(is_invalid, "rejected").otherwise("accepted").alias("outcome"),
    )
    metrics = {
        f"accepted_{name}": F.count_if(~is_invalid),
        f"rejected_{name}": F.count_if(is_invalid),
    }
    stored_df = output.write(name, classified_df, partition_by=["outcome"], **metrics)
    rejected_df = stored_df.filter("outcome = 'rejected'").select(
        "line_id", "line", "reason"
    )
    accepted_df = stored_df.filter("outcome = 'accepted'").select("line_id", *columns)
    output.tables.update({name: accepted_df, f"rejected_{name}": rejected_df})
    return accepted_df
