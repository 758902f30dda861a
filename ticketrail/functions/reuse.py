"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    ``func`` is interpreted rather than compiled. This suits large, rarely evaluated expressions, which would
    otherwise make the generated code for all rows too large for the JVM to optimize.
    """
    return transform(array(value), func)[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown through a ``select`` or ``withColumn``.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    reparse every row once per reference. It does not do this for the output of a generator.
    """
    return explode_outer(array(value))
