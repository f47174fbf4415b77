"""Catalog of named queries, discovered by introspecting the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termlens.models import queries as models
from termlens.plans import queries as plans
from termlens.quality import queries as quality
from termlens.reports import extracts
from termlens.reports import queries as reports
from termlens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in (plans, reports, quality, streaming, models, extracts)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
