"""Predefined queries over a directory of Parquet tables (see ``sources.datasets.TABLES``).

Each takes ``(spark, data_dir)`` and returns a DataFrame. A query named after a job runs it end to end, writing to a
new scratch directory. Queries expressible in SQL are tested against a reference implementation in ``sql/<name>.sql``.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "taxonomy",
    "occurrences",
    "cleaning",
    "ecology",
    "genes",
    "runs",
    "streams",
    "models",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
