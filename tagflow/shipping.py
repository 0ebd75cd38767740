"""Shipping Python code to executors.

Only the pandas functions of grouped and stateful operators run in Python
workers. Their modules are pickled by value, so executors need pandas and
numpy but not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when sent to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
