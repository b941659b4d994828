"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import (
    alerts,
    estimates,
    fleet,
    flights,
    history,
    monitors,
    photos,
    telemetry,
    violations,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    fleet,
    telemetry,
    alerts,
    history,
    photos,
    violations,
    flights,
    monitors,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
