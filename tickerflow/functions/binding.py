"""Helpers that avoid re-evaluating an expensive expression that is referenced multiple times."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter it pushes below the projection. Filters
    on a generator's output are not pushed down, so the wrapped expression is evaluated once per row.
    """
    return F.explode(F.array(expr))
