"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries expressible in SQL have a DuckDB reference implementation in ``sql/<name>.sql``; the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerflow.plans import (
    activity,
    ingestion,
    learning,
    monitors,
    prices,
    quality,
    reports,
    service,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            prices,
            service,
            ingestion,
            monitors,
            activity,
            quality,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
