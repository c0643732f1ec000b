"""Query entry points with the signature `(spark, data_dir) -> DataFrame`, one per report or job.

`data_dir` is any location that `shelfwork.open_tables` accepts, and is treated as read-only. Queries that run a job
write its output to a scratch directory and read the result from there.

Each module has a companion `_sql` module with plain, unoptimized DuckDB reference SQL,
in constants named after the queries. The tests compare the results of the two implementations.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in this package's query modules, keyed by name."""
    names = [
        module.name
        for module in iter_modules(__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [import_module(f"{__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
