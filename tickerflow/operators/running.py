"""Running aggregates that stay parallel under key skew."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import get_shuffle_partitions

_MIN_BUCKETS = 1024
_BUCKETS_PER_TASK = 4


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position: Column,
    totals: Mapping[str, Column],
    include_current: bool = True,
    ungrouped: DataFrame | None = None,
) -> DataFrame:
    """Replace each column named in ``totals`` with its running aggregate per key.

    A window partitioned only by key would sort all rows of a hot key in one task. Instead, quantiles of ``position``
    split the rows into buckets of roughly equal size, regardless of their distribution. Each (key, bucket) is
    aggregated to one row, those few rows are accumulated per key, and each bucket starts from the preceding total.

    ``position`` must be numeric and non-decreasing along ``order``. Each aggregate may read only the columns named
    in ``totals`` and must be able to merge its own partial results, as ``sum``, ``max`` and ``max_by`` can. If
    ``df`` was itself produced by these aggregates, also pass the ``ungrouped`` rows to avoid recomputing it.
    """
    source = df if ungrouped is None else ungrouped
    bucket = _bucket_index(position, _compute_bucket_bounds(source, position))
    bucket_groups = source.withColumn("_part", bucket).groupBy(*keys, "_part")
    bucket_totals = bucket_groups.agg(
        *(agg.alias(name) for name, agg in totals.items())
    )
    if keys:
        # Repartition explicitly, or Spark would coalesce this small output into very few partitions.
        bucket_totals = bucket_totals.repartition(
            get_shuffle_partitions(df.sparkSession), *keys
        )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = bucket_totals.withColumns(
        {name: agg.over(preceding_window) for name, agg in totals.items()}
    )

    running_window = (
        Window.partitionBy("_part", *keys)
        .orderBy("_is_input", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        df.withColumns({"_part": bucket, "_is_input": F.lit(True)})
        .unionByName(
            prefix_totals.withColumn("_is_input", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns({name: agg.over(running_window) for name, agg in totals.items()})
        .filter("_is_input")
        .drop("_part", "_is_input")
    )


def _compute_bucket_bounds(df: DataFrame, position: Column) -> list[float]:
    """Return ascending quantiles of ``position``. Their number scales with shuffle partitions, not row count."""
    num_buckets = max(
        _MIN_BUCKETS, _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    probabilities = _array_literal([n / num_buckets for n in range(1, num_buckets)])
    return (
        df.agg(
            F.percentile_approx(position.cast("double"), probabilities, 2 * num_buckets)
        ).first()[0]
        or []
    )


def _bucket_index(position: Column, bounds: list[float]) -> Column:
    """Count the bounds below ``position`` using binary search."""
    bounds_array = _array_literal(bounds)
    steps = F.lit(
        [1 << power for power in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < position, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: list[float]) -> Column:
    """Encode a large array as a single literal; ``lit`` would build an expression for each element."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")
