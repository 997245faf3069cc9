"""Registry of the named queries in each package's `queries` module. Each takes a SparkSession and a dataset folder."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "analytics", "sketches", "models", "streaming")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, keyed by name."""
    functions = {
        name: value
        for name, value in vars(module).items()
        if isfunction(value) and name[0] != "_"
    }
    return {
        name: function
        for name, function in functions.items()
        if function.__module__ == module.__name__
    }


def named_queries() -> dict[str, Query]:
    """Return all named queries in the library, keyed by name."""
    modules = [import_module(f"tripmill.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
