"""K-means clustering of stocks into segments with similar return and risk.

Centroids are initialised from equal-sized volatility bands instead of at random. No iteration can worsen the fit,
so the clusters are at least as compact as those bands, and the result does not depend on input partitioning.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.numbers import is_finite, varies
from tickerflow.operators.archive import compute_daily_returns
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.sources.workspace import checkpointed

# Floating-point sums vary slightly with row order, so fitted values are rounded to this many decimals.
_ROUNDING_DIGITS = 12
_MAX_STEPS = 300

_log = logging.getLogger(__name__)


class Centroid(NamedTuple):
    """A cluster centre in standardised units. Centroids sort by volatility."""

    risk: float
    gain: float


def cluster_stocks(
    bars: DataFrame,
    num_clusters: int = 4,
    min_returns: int = 20,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each ticker's mean daily return, volatility and ``segment``, numbered by ascending volatility.

    Fitting stops once the fraction of tickers closer to another segment's mean is at most ``tolerance``. A ticker
    whose volatility overflows is excluded from the fit and assigned to the most volatile segment.
    """
    features = checkpointed(
        compute_daily_returns(bars)
        .groupBy("stock_name")
        .agg(
            F.avg("daily_return").alias("mean_return"),
            F.stddev_pop("daily_return").alias("volatility"),
            F.count("*").alias("returns"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    has_finite_volatility = is_finite(F.col("volatility"))
    points, num_points = _standardise_features(features.filter(has_finite_volatility))
    segment = (
        _fit_kmeans(points, num_points, num_clusters, tolerance)
        if num_points
        else F.lit(0)
    )
    clustered = points.select(*features.columns, segment.alias("segment"))
    most_volatile_segment = F.coalesce(
        clustered.agg(F.max("segment")).scalar(), F.lit(0)
    )
    return clustered.union(
        features.filter(~has_finite_volatility).withColumn(
            "segment", most_volatile_segment
        )
    )


def _standardise_features(features: DataFrame) -> tuple[DataFrame, int]:
    """Add a z-score column for each ``Centroid`` field and return the result with its row count."""
    sources = {"risk": F.col("volatility"), "gain": F.col("mean_return")}
    aggregates = [
        F.struct(F.avg(x), F.when(varies(x), F.stddev_pop(x))).alias(name)
        for name, x in sources.items()
    ]
    stats = features.agg(F.count("*").alias("tickers"), *aggregates).first()
    for name, source in sources.items():
        mean, stddev = stats[name]
        features = features.withColumn(
            name,
            (
                F.round((source - mean) / stddev, _ROUNDING_DIGITS)
                if stddev
                else F.lit(0.0)
            ),
        )
    return features, stats["tickers"]


def _fit_kmeans(
    points: DataFrame, num_points: int, num_clusters: int, tolerance: float
) -> Column:
    """Run Lloyd's algorithm with one aggregation per iteration and return the segment assignment expression."""
    centroids = list(
        _update_centroids(
            _with_volatility_band(points, num_points, num_clusters),
            F.col("band"),
            F.col("band"),
        )[0].values()
    )
    means, _ = _update_centroids(
        points, _nearest_centroid(centroids), _nearest_centroid(centroids)
    )
    for _ in range(_MAX_STEPS):
        next_centroids = list(means.values())
        if len(means) < num_clusters:
            next_centroids += _find_farthest_point(points, next_centroids)
        next_means, num_reassigned = _update_centroids(
            points,
            _nearest_centroid(next_centroids),
            _cluster_index(_nearest_centroid(centroids), list(means)),
        )
        if (
            len(next_centroids) == len(means)
            and num_reassigned <= tolerance * num_points
        ):
            break
        centroids, means = next_centroids, next_means
    else:
        _log.warning(
            "the segments have not settled after %d steps: %d tickers still move",
            _MAX_STEPS,
            num_reassigned,
        )
    return _cluster_index(_nearest_centroid(centroids), sorted(means, key=means.get))


def _with_volatility_band(
    points: DataFrame, num_points: int, num_bands: int
) -> DataFrame:
    """Add each point's volatility ``band``. Equivalent to ``ntile``, but avoids a single-partition sort."""
    ones = points.withColumn("rank", F.lit(1))
    ranked = compute_running_aggregates(
        ones,
        [],
        ["volatility", "stock_name"],
        F.col("volatility"),
        {"rank": F.sum("rank")},
    )
    band_size, remainder = divmod(num_points, num_bands)
    upper_bounds = [
        band * band_size + min(band, remainder) for band in range(1, num_bands)
    ]
    return ranked.withColumn(
        "band",
        sum(((F.col("rank") > bound).cast("int") for bound in upper_bounds), F.lit(0)),
    )


def _update_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[dict[int, Centroid], int]:
    """Return the centroid of each non-empty cluster, ordered by cluster ID, and the number of reassigned points."""
    rows = (
        points.withColumns({"group": cluster, "group_before": previous_cluster})
        .groupBy("group")
        .agg(
            *(_stable_mean(F.col(axis)).alias(axis) for axis in Centroid._fields),
            F.count_if(F.col("group") != F.col("group_before")).alias("moved"),
        )
        .collect()
    )
    return {row.group: Centroid(row.risk, row.gain) for row in sorted(rows)}, sum(
        row.moved for row in rows
    )


def _stable_mean(column: Column) -> Column:
    """Return an aggregate for the rounded mean, or the exact value when all values are equal."""
    return F.when(varies(column), F.round(F.avg(column), _ROUNDING_DIGITS)).otherwise(
        F.min(column)
    )


def _centroid_distances(centroids: list[Centroid]) -> Column:
    coordinates = F.array(*(F.lit(list(centroid)) for centroid in centroids))
    return F.transform(
        coordinates,
        lambda coord: F.hypot(F.col("risk") - coord[0], F.col("gain") - coord[1]),
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _centroid_distances(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _cluster_index(cluster: Column, ordered_ids: list[int]) -> Column:
    return (F.array_position(F.lit(ordered_ids), cluster) - 1).cast("int")


def _find_farthest_point(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return the point farthest from its nearest centroid to seed a new cluster; empty if all lie on a centroid."""
    candidates = points.withColumn(
        "distance", F.array_min(_centroid_distances(centroids))
    ).filter(F.col("distance") > 0)
    farthest = (
        candidates.orderBy(F.desc("distance"), *Centroid._fields)
        .select(*Centroid._fields)
        .limit(1)
    )
    return [Centroid(*row) for row in farthest.collect()]
