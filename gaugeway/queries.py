"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeway.delays import queries as delays
from gaugeway.pumps import queries as pumps
from gaugeway.ratings import queries as ratings
from gaugeway.routes import queries as routes
from gaugeway.sinks.output import JobOutput, preview
from gaugeway.workbench import queries as workbench

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (pumps, routes, ratings, delays, workbench)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> JobOutput:
    """Run a built-in query on a data directory and write its ``result`` table."""
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; choose from: {', '.join(QUERIES)}")
    out = JobOutput(spark, output)
    result = out.write("result", QUERIES[name](spark, data_dir))
    return out.report(preview=preview(result))
