"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dialgraph.queries import (
    audits,
    builds,
    calls,
    estimates,
    exposure,
    files,
    graph,
    histories,
    ingest,
    models,
    rankings,
    risk,
    streams,
)

TOPICS = (
    ingest,
    builds,
    files,
    calls,
    audits,
    graph,
    exposure,
    rankings,
    risk,
    histories,
    estimates,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def sql_of(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
