"""Registry of named queries and lookup of their reference SQL."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ticketrail.plans import (
    kitchen,
    layers,
    live,
    maintenance,
    predictions,
    preparation,
    sales,
    transport,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        preparation,
        layers,
        transport,
        maintenance,
        kitchen,
        sales,
        live,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, if any. The SQL expects views named after the input tables."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)
