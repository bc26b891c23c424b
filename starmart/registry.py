"""All queries by name. A query takes a session and a folder of input tables, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("ingest", "plans", "quality", "changes", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"starmart.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
