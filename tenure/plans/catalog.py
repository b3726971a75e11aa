"""Registry of all jobs and the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tenure.plans import (
    lake,
    lifecycle,
    monitoring,
    predictions,
    publishing,
    records,
    reporting,
    streams,
    transfers,
    upkeep,
)

_MODULES = (
    publishing,
    records,
    lifecycle,
    upkeep,
    lake,
    transfers,
    reporting,
    monitoring,
    predictions,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return DuckDB reference queries by job name. They assume default options and a view named after each table."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
