"""Look up plans and their equivalent SQL queries by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from trackside.plans import (
    archives,
    history,
    learning,
    loads,
    monitoring,
    network,
    performance,
    snapshots,
    staging,
    streams,
    timetable,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    loads,
    streams,
    staging,
    snapshots,
    archives,
    timetable,
    network,
    history,
    performance,
    monitoring,
    learning,
)


def plans() -> dict[str, Plan]:
    """Return all public functions defined in ``PLAN_MODULES``, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return the plan's equivalent DuckDB SQL over the input tables, or ``None`` if it has none."""
    sql_path = files("trackside.plans") / "sql" / f"{name}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
