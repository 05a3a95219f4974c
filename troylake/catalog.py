"""Registry of named queries from all packages. Each query takes a SparkSession and a snapshot directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from troylake.analytics import queries as analytics
from troylake.models import queries as models
from troylake.plans import queries as plans
from troylake.quality import queries as quality
from troylake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, streaming, analytics, quality, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
