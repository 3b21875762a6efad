"""Registry of built-in queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from commitlake.analytics import queries as analytics
from commitlake.audit import queries as audit
from commitlake.graph import queries as graph
from commitlake.ingest import queries as ingest
from commitlake.learning import queries as learning
from commitlake.plans import queries as plans
from commitlake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (analytics, ingest, audit, plans, streaming, graph, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
