"""Discover the package's queries so the CLI can look them up by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadwright import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return public functions in `plans` and `streaming` that require only `(spark, data_dir)`."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: function
                for name, function in functions
                if _is_query(name, function)
            }
    return queries


def _is_query(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_params = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required_params == ["spark", "data_dir"] and not name.startswith("_")
