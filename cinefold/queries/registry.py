"""Registry of the predefined jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from cinefold.queries import (
    changes,
    estimates,
    learning,
    network,
    reports,
    search,
    steps,
    streams,
    sync,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        sync,
        changes,
        steps,
        text,
        search,
        streams,
        reports,
        network,
        estimates,
        learning,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
