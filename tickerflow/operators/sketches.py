"""Approximate aggregations using mergeable sketches whose size does not grow with group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.numbers import is_finite
from tickerflow.functions.trades import explode_sides
from tickerflow.operators.activity import calendar_day_window, get_dated_checks
from tickerflow.operators.clients import CLIENT_KEY

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with m counters over n rows has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def estimate_amount_quantiles(
    operations: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite trade amounts per ticker and side."""
    amount = F.col("transaction_amount")
    estimates = F.percentile_approx(
        amount, list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        operations.filter(F.col("stock_name").isNotNull() & is_finite(amount))
        .withColumn("side", explode_sides())
        .groupBy("stock_name", "side")
        .agg(
            F.count("*").alias("trade_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def daily_reach(calls: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate the distinct clients checking each ticker per day and trailing week using HyperLogLog.

    Weekly counts merge the daily sketches, so each check is read once. The standard error is
    1.04 / sqrt(2 ** precision_bits), about 1.1% by default.
    """
    week_window = calendar_day_window("check_day", -6, 0)
    return (
        get_dated_checks(calls)
        .dropna(subset=list(CLIENT_KEY))
        .groupBy("stock_name", "check_day")
        .agg(
            F.count("*").alias("checks"),
            F.hll_sketch_agg(F.xxhash64(*CLIENT_KEY), precision_bits).alias("clients"),
        )
        .select(
            "stock_name",
            "check_day",
            "checks",
            F.hll_sketch_estimate("clients").alias("clients_day"),
            F.hll_sketch_estimate(F.hll_union_agg("clients").over(week_window)).alias(
                "clients_week"
            ),
        )
    )


def find_frequent_paths(
    requests: DataFrame, share: float = 0.005, error: float = 0.0004
) -> DataFrame:
    """Find URL paths that account for at least ``share`` of all requests, with estimated counts.

    The count error is at most ``error`` times the request total, so no path below ``share - 2 * error`` is returned.
    Each task shuffles one sketch instead of its long tail of rare paths. The sketches are merged in two
    stages to bound the final task's input regardless of the number of upstream tasks.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    num_counters = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / error))
    top_k = F.lit(math.ceil(1 / (share - 2 * error)))
    total = F.col("total_requests")
    return (
        requests.filter(F.col("url_path").isNotNull())
        .select("url_path", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("url_path"), num_counters
            ).alias("sketch"),
            F.count("*").alias("total_requests"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketch to merge.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
            F.sum(total).alias("total_requests"),
        )
        .select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            total,
        )
        .toDF("url_path", "estimated_count", "total_requests")
        .filter(F.col("estimated_count") >= total * (share - error))
    )
