"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans import (
    analyses,
    building_blocks,
    dashboards,
    ingest,
    monitors,
    searches,
    seismicity,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    analyses,
    searches,
    dashboards,
    monitors,
    seismicity,
    building_blocks,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
