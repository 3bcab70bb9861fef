"""Catalog of named queries: functions that take ``(spark, data_dir)`` in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "operators", "quality", "kpis", "insights", "streaming", "models")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for package in PACKAGES
        for name, function in vars(import_module(f"desklake.{package}.queries")).items()
        if inspect.isfunction(function)
        and function.__module__.endswith(".queries")
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
