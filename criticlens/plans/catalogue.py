"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from criticlens.plans import (
    anomalies,
    critics,
    embeddings,
    forum,
    marts,
    profiles,
    scores,
    sentiment,
    serving,
    staging,
    texts,
    updates,
)

_QUERY_MODULES = (
    staging,
    marts,
    updates,
    profiles,
    critics,
    forum,
    texts,
    sentiment,
    scores,
    embeddings,
    anomalies,
    serving,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
