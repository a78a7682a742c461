"""Helpers for running NumPy code inside Spark tasks."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions by value so they ship with the calling tasks.

    Executors then do not need this library installed, provided those functions do not depend
    on any of its other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
