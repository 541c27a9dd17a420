"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.queries import (
    cleaning,
    features,
    jobs,
    modeling,
    pilot,
    profiling,
    quality,
    rollout,
    streams,
    targeting,
    wave,
)

_QUERY_MODULES = (
    profiling,
    cleaning,
    quality,
    rollout,
    pilot,
    features,
    modeling,
    targeting,
    wave,
    jobs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name in module order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
