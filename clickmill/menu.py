"""Registry of each package's predefined queries, used to run them by name."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "streaming", "analytics", "models", "operators", "sources")


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions in a package's ``queries`` module, keyed by name."""
    return get_public_functions(
        importlib.import_module(f"{__package__}.{package}.queries")
    )


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
