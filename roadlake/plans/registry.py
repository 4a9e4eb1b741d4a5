"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlake import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `plans.<area>.queries` module, keyed by name."""
    queries = {}
    for area in pkgutil.iter_modules(plans.__path__):
        if area.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{area.name}.queries")
            for name, member in vars(module).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    queries[name] = member
    return queries
