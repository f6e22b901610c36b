"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phonolink.queries import (
    changes,
    clusters,
    encoding,
    learning,
    linking,
    privacy,
    profiling,
    recovery,
    sketches,
    storage,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    encoding,
    storage,
    uploads,
    linking,
    recovery,
    profiling,
    privacy,
    changes,
    streams,
    clusters,
    sketches,
    learning,
)


def get_query_registry() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
