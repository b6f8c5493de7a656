"""Predefined queries over a data folder (see ``sources.tables``).

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write tables take
an optional ``output`` folder, which defaults to a new one in the cluster's shared folder.

Where a query can be expressed in plain SQL, a constant next to it holds a straightforward reference
implementation in DuckDB's dialect. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "overview",
    "demand",
    "gaps",
    "cohorts",
    "panels",
    "context",
    "diagnostics",
    "scoring",
    "forecasts",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
