"""Catalog for looking up dataset queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidebook.queries import (
    calendars,
    charts,
    formats,
    ingestion,
    models,
    payloads,
    quality,
    streams,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    payloads,
    calendars,
    formats,
    upkeep,
    quality,
    trends,
    charts,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
