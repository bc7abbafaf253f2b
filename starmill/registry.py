"""Registry of built-in queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "incremental",
    "reports",
    "streaming",
    "identity",
    "learning",
)

#: A query takes a SparkSession and the path to an extract folder. Any additional parameters must have defaults.
Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages, keyed by name. Defaults to all packages."""
    modules = [
        import_module(f"starmill.{package}.queries") for package in packages or PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
