"""Ship the small amount of Python code that runs inside tasks to the executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
