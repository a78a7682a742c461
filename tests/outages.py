"""Fault injection for simulating executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, pause: float = 1.0
) -> Iterator[list[set[int]]]:
    """Simulate executor loss by repeatedly unregistering all shuffle output within the block.

    Yields a list to which the active job IDs are appended on each failure. Failures are at least
    ``pause`` seconds apart and hit each job at most once, so Spark never exhausts its retries.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    failures = []

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and all(
                active_jobs.isdisjoint(affected_jobs) for affected_jobs in failures
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                failures.append(active_jobs)
                stop_event.wait(pause)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield failures
        finally:
            stop_event.set()
            future.result()
