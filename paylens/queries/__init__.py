"""Named queries that run the library's jobs with standard parameters on one data directory.

Each query takes a session and a directory containing ``<table>.parquet`` for every table, and
returns a DataFrame. Intermediate output is written to scratch space. Where a query can be expressed
in plain SQL, a DuckDB reference query is defined next to it and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` query functions, keyed by name."""
    query_signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    module_names = (
        f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.get_annotations(function) == query_signature
    }
