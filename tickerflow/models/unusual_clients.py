"""Anomaly detection for clients that look automated or abusive.

Each client is described by a few behavioural features. A feature's baseline is estimated from its quantiles across
all clients, weighted equally, so that high-volume clients cannot skew it.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.times import MINUTE_MS, period_index
from tickerflow.operators.clients import CLIENT_KEY, get_client_activity
from tickerflow.operators.joins import lookup_join
from tickerflow.sources.workspace import checkpointed

# Feature -> reason reported when its value is an outlier.
REASONS = {
    "requests": "heavy_traffic",
    "busiest_minute": "bursts",
    "longest_day_hours": "never_rests",
    "ticker_count": "sweeps_tickers",
}

_UPPER_QUANTILE = 0.9

# Floor on the log-scale standard deviation, so small differences in a near-constant feature do not become outliers.
_MIN_SPREAD = 0.4


def compute_client_features(calls: DataFrame, operations: DataFrame) -> DataFrame:
    """Return each client's total requests, peak requests per minute, peak active hours per day and distinct tickers."""
    activity = get_client_activity(calls, operations)
    requests = F.col("requests")
    peak = F.col("busiest_minute")
    aggregates = (
        F.sum(requests).alias("requests"),
        F.max(peak).alias("busiest_minute"),
    )
    request_stats = (
        activity.groupBy(
            *CLIENT_KEY, period_index(F.col("millis"), MINUTE_MS).alias("minute")
        )
        .agg(F.count("*").alias("requests"), F.count("*").alias("busiest_minute"))
        .groupBy(*CLIENT_KEY, F.floor(F.col("minute") / (24 * 60)).alias("day"))
        .agg(
            *aggregates,
            F.bit_count(F.bit_or(_hour_bit(F.col("minute")))).alias("hours")
        )
        .groupBy(*CLIENT_KEY)
        .agg(*aggregates, F.max("hours").alias("longest_day_hours"))
    )
    ticker_counts = activity.groupBy(*CLIENT_KEY).agg(
        F.count_distinct("stock_name").alias("ticker_count")
    )
    return request_stats.join(ticker_counts, list(CLIENT_KEY))


def score_clients(
    calls: DataFrame, operations: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return ``compute_client_features`` with ``score``, ``is_unusual`` and, for unusual clients, ``reason``.

    The score is the client's highest robust z-score across features: the number of standard deviations above the
    median on a log scale, with the standard deviation estimated from the 90th percentile.
    """
    features = checkpointed(compute_client_features(calls, operations))
    feature_quantiles = features.approxQuantile(
        list(REASONS), [0.5, _UPPER_QUANTILE], relativeError=0.0001
    )

    def score_feature(name: str, median: float = 0.0, upper: float = 0.0) -> Column:
        stddev = (
            F.log1p(F.lit(upper)) - F.log1p(F.lit(median))
        ) / NormalDist().inv_cdf(_UPPER_QUANTILE)
        score = (F.log1p(name) - F.log1p(F.lit(median))) / F.greatest(
            stddev, F.lit(_MIN_SPREAD)
        )
        return F.struct(score.alias("score"), F.lit(REASONS[name]).alias("reason"))

    top_feature = F.greatest(
        *(
            score_feature(name, *quantiles)
            for name, quantiles in zip(REASONS, feature_quantiles)
        )
    )
    is_unusual = top_feature["score"] > threshold
    return features.withColumns(
        {
            "score": top_feature["score"],
            "is_unusual": is_unusual,
            "reason": F.when(is_unusual, top_feature["reason"]),
        }
    )


def exclude_unusual_clients(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out the checks or trades of clients flagged by ``score_clients``."""
    flagged = scores.filter("is_unusual").select(*CLIENT_KEY)
    return lookup_join(events, flagged, list(CLIENT_KEY), "left_anti").select(
        *events.columns
    )


def _hour_bit(minute: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1), (F.floor(minute / 60) % 24).cast("int")
    )
