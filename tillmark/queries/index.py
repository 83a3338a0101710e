"""Discovery and lookup of the built-in queries."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillmark.queries import (
    customers,
    evaluation,
    exports,
    features,
    kpis,
    lifecycle,
    models,
    purchases,
    reporting,
    sampling,
    segments,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exports,
    purchases,
    customers,
    kpis,
    segments,
    lifecycle,
    features,
    sampling,
    models,
    evaluation,
    reporting,
    updates,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Collect every public function in the query modules that returns a DataFrame, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }


def get_query_sql(query: Query) -> str | None:
    """Return the SQL equivalent of a query, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
