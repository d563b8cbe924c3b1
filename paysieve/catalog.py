"""Registry of the analyses that run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = [
    "plans",
    "sources",
    "operators",
    "quality",
    "reports",
    "fraud",
    "incremental",
    "streaming",
    "graph",
    "estimates",
    "models",
]


def get_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"paysieve.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
