"""Runnable jobs that apply operators to the tables in a library folder.

Every job takes `(spark, folder)`, then optional settings, and returns a DataFrame. Jobs that write
also take an `output` folder; without one they do a dry run under `spark.checkpoint.dir`.

Jobs that can be expressed in plain SQL have a `<job name>.sql` file next to their module. These
reference queries target DuckDB and favour clarity over speed; tests compare job output to them.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs (the public functions of this package's modules), keyed by name."""
    return {
        name: function
        for module in pkgutil.walk_packages(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and not name.startswith("_")
    }


def get_expected_sql() -> dict[str, str]:
    """Return the available reference queries, keyed by job name. They assume default job settings."""
    subdirs = [entry for entry in files(__name__).iterdir() if entry.is_dir()]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    }
