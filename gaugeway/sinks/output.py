"""A batch job's output directory: named Parquet tables and a metrics report."""

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.plans.concurrency import run_concurrently
from gaugeway.plans.reuse import write_with_metrics
from gaugeway.storage import join_path, write_text

PREVIEW_ROWS = 20

log = logging.getLogger("gaugeway")


def preview(
    rows: DataFrame, *order: str | Column, count: int = PREVIEW_ROWS
) -> list[dict]:
    """Collect the first ``count`` rows as dicts for a report, without truncating values.

    If ``order`` is omitted, the choice of rows is arbitrary.
    """
    ordered_df = rows.orderBy(*order) if order else rows
    return [row.asDict() for row in ordered_df.take(count)]


class JobOutput:
    """Write and track a job's outputs. A rerun overwrites only the job's own tables and report.

    ``output[name]`` reads a written table and ``output.figures`` holds the reported metrics.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = str(output_dir)
        self.tables: dict[str, DataFrame] = {}
        self.figures: dict = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def location(self, name: str) -> str:
        return join_path(self.folder, name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column
    ) -> DataFrame:
        """Write a table and return the stored data. ``metrics`` are aggregated in the same pass."""
        stored_df, metric_values = write_with_metrics(
            rows, self.location(name), metrics, "overwrite", partition_by
        )
        self.tables[name] = stored_df
        self.figures.update(metric_values)
        return stored_df

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def summarise(self, name: str, summary_df: DataFrame) -> "JobOutput":
        """Finish the job by writing a one-row summary table and reporting its values as metrics."""
        self.write(
            name, summary_df, **{column: F.max(column) for column in summary_df.columns}
        )
        return self.report()

    def report(self, **metrics) -> "JobOutput":
        """Finish the job by logging all metrics and writing them to ``report.json``."""
        self.figures.update(metrics)
        report_json = json.dumps(
            self.figures, indent=2, default=str, ensure_ascii=False
        )
        write_text(self.spark, self.location("report.json"), report_json)
        log.info("report for %s: %s", self.folder, report_json)
        return self
