"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from meteospark.queries import (
    climatology,
    dashboard,
    ingestion,
    learning,
    live,
    report,
    transfers,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        report,
        dashboard,
        climatology,
        upkeep,
        ingestion,
        transfers,
        live,
        learning,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    if signature(member, eval_str=True).return_annotation is DataFrame
}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None for approximations and models with no SQL equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
