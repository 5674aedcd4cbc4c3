"""Serialization of the Python functions that run on executors."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_on_executors(function: Callable) -> Callable:
    """Register the module of ``function`` for pickling by value, so executors do not need this package installed.

    The function may use its own module and installed libraries, but no other module of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
