"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    climate,
    collector,
    dashboard,
    databases,
    ingestion,
    maps,
    models,
    polling,
    quality,
    steps,
    streams,
    summaries,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (polling, ingestion, summaries, streams, databases, upkeep)
_REPORT_MODULES = (collector, quality, dashboard, climate, maps, models, steps)

QUERIES: dict[str, Query] = {
    name: member
    for module in (*_JOB_MODULES, *_REPORT_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
