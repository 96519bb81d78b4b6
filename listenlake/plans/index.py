"""Registry of built-in queries for the CLI, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from listenlake.plans import (
    discovery,
    estimates,
    events,
    loads,
    models,
    quality,
    reports,
    rules,
    streams,
    warehouse,
)

QUERY_MODULES = (
    loads,
    rules,
    quality,
    events,
    warehouse,
    reports,
    estimates,
    discovery,
    models,
    streams,
)


class Query(NamedTuple):
    """A query's function, group, description and optional SQL definition."""

    run: Callable[[SparkSession, str], DataFrame]
    group: str
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a Query for each public function in the query modules, in definition order."""
    return {
        name: Query(
            run=member,
            group=module.__name__.rpartition(".")[2],
            purpose=inspect.getdoc(member).splitlines()[0],
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
