"""Lookup of predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from meterledger.queries import (
    loads,
    models,
    properties,
    quality,
    reports,
    service,
    stages,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    properties,
    service,
    loads,
    reports,
    quality,
    usage,
    models,
    streams,
    stages,
)


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
