"""Ship this package's Python code to executors that do not have it installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value, so that executors do not need to import the module."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
