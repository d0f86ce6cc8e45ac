"""Registry of the built-in study queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortloom import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the functions of every ``queries`` module by name. Each takes a session and a study data directory."""
    queries = {}
    for package in (models, plans, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            if info.name.endswith(".queries"):
                functions = inspect.getmembers(
                    importlib.import_module(info.name), inspect.isfunction
                )
                queries |= {
                    name: function
                    for name, function in functions
                    if function.__module__ == info.name
                }
    return queries
