"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "ledger",
    "customers",
    "statements",
    "enrichment",
    "feeds",
    "warehouse",
    "plans",
    "analytics",
    "forecasting",
    "sources",
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir, ...) -> DataFrame`` functions in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"duebook.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }
