"""Predefined queries, grouped by topic.

Each query takes a SparkSession and a data directory and returns a DataFrame; all other options are
keyword parameters. A query that runs a job writes its tables under ``root``, or to a temporary
warehouse if none is given. A query whose result can be specified exactly has a ``.sql`` file of
the same name alongside it, which defines that result in plain SQL.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in subpackage order."""
    packages = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    ]
    return {
        name: member
        for package in packages
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
