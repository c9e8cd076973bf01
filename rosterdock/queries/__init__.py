"""Job entry points: functions of ``(spark, data_dir)`` that run each job on the tables in a data folder.

The data folder is read-only. A job that writes output uses a new path in the shared folder and returns the
output read back from there. Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the
function holds the equivalent DuckDB query, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_HELPER_MODULES = {"sql_terms", "workspace"}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name, discovered from the public functions defined in this package's modules."""
    queries = {}
    for module_name in {
        module.name for module in pkgutil.iter_modules(__path__)
    } - _HELPER_MODULES:
        module = import_module(f"{__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
