"""Lookup joins with size-checked broadcasting, and as-of joins."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickerflow.operators.running import compute_running_aggregates
from tickerflow.sources.workspace import checkpointed

_BYTES_PER_FIELD = 8
_UNIT_PREFIXES = ("", "k", "m", "g", "t", "p")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, measure its size, and add a broadcast hint only if it is small enough.

    Spark's size estimate for a derived table is usually far too high, and by the time adaptive query execution
    (AQE) has runtime statistics, the large side of the join has been shuffled. A table above the session's
    broadcast threshold gets a sort-merge hint instead, which lets AQE split skewed partitions.
    """
    materialised = checkpointed(df)
    size_bytes = (
        materialised.agg(F.sum(_estimate_row_bytes(materialised))).first()[0] or 0
    )
    return materialised.hint(
        "broadcast"
        if size_bytes <= _get_broadcast_threshold(df.sparkSession)
        else "merge"
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large table or stream to a lookup table, using ``broadcast_if_small`` to choose the join strategy."""
    return facts.join(broadcast_if_small(lookup), on, how)


def asof_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its timestamp.

    Both time columns must be timestamps, and ``right`` must be unique by key and time. The two sides are
    unioned into one timeline that is scanned in equal-sized chunks, which avoids join fan-out.
    """
    value_cols = [name for name in right.columns if name not in (key, right_time)]
    latest_aggs = {name: F.max_by(name, right_time) for name in value_cols} | {
        right_time: F.max(right_time)
    }
    timeline = _timeline(left, F.col(left_time), right, F.col(right_time))
    joined = compute_running_aggregates(
        timeline, [key], ["_at", "_is_left"], F.unix_micros("_at"), latest_aggs
    )
    return joined.filter("_is_left").drop("_at", "_is_left")


def asof_join_daily(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_day: str,
    right_day: str,
    same_day: bool = True,
) -> DataFrame:
    """As-of join two tables with one row per key and date, a grain that keeps window partitions small.

    Rows are matched as in ``asof_join``. If ``same_day`` is false, only right rows with earlier dates match.
    """
    timeline = _timeline(
        left, F.col(left_day), right, F.date_add(right_day, 0 if same_day else 1)
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("_at", "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_values = {
        name: F.max_by(name, right_day).over(running_window)
        for name in right.columns
        if name != key
    }
    return (
        timeline.withColumns(latest_values).filter("_is_left").drop("_at", "_is_left")
    )


def asof_join_facts(
    facts: DataFrame,
    daily: DataFrame,
    key: str,
    fact_day: str,
    daily_day: str,
    same_day: bool = True,
) -> DataFrame:
    """Apply ``asof_join_daily`` to any number of facts per key and date, looking up each distinct pair once."""
    daily_lookup = asof_join_daily(
        facts.select(key, fact_day).distinct(),
        daily,
        key,
        fact_day,
        daily_day,
        same_day,
    )
    return lookup_join(facts, daily_lookup, [key, fact_day])


def _timeline(
    left: DataFrame, left_time: Column, right: DataFrame, right_time: Column
) -> DataFrame:
    return left.withColumns({"_at": left_time, "_is_left": F.lit(True)}).unionByName(
        right.withColumns({"_at": right_time, "_is_left": F.lit(False)}),
        allowMissingColumns=True,
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size_bytes


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(number) * 1024 ** _UNIT_PREFIXES.index(prefix)
