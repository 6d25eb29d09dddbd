"""Ready-to-run queries over a data directory, each called with ``(spark, data_dir)``.

The directory holds one ``<table>.parquet`` per table in ``schema.TABLE_SCHEMAS`` and is treated as
read-only. Queries that write use a new scratch directory and return the data read back from it.

Where a query can be expressed in SQL, ``sql/<query>.sql`` provides an independent DuckDB reference
implementation, which the tests compare with the Spark result.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Load the available DuckDB reference SQL, keyed by query name."""
    sql_files = (
        entry for entry in (files(__name__) / "sql").iterdir() if entry.is_file()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }
