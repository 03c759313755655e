"""Stock similarity and correlation based on daily returns.

The full set of ticker pairs is never materialised. Return series are compared as matrices in tiles (block
pairs) of bounded size, and each tile emits only a few rows per ticker. The series are checkpointed once as
blocks, which avoids reshuffling them for every tile they belong to.
"""

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions import kernels
from tickerflow.functions.binding import bind
from tickerflow.functions.numbers import correlation, is_positive_finite, slope
from tickerflow.operators.archive import get_adjusted_closes, compute_daily_returns
from tickerflow.operators.components import connected_components
from tickerflow.operators.joins import lookup_join
from tickerflow.operators.running import compute_running_aggregates
from tickerflow.sources.workspace import checkpointed

MIN_COMMON_DAYS = 30
BLOCK_SIZE = 1024

# Each task loads two partitions of the series. These cap the tickers and cells (tickers x days) per partition.
_PART_SIZE = 4096
_CELLS_PER_PARTITION = 2**22


def compute_watchlist_correlations(
    watchlist: DataFrame, bars: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute the correlation and beta of every ticker (``peer_name``) against each watchlist ticker.

    Each pair uses its common days. Every return joins to one row per watchlist ticker and is partially
    aggregated within the same task.
    """
    watchlist_bars = lookup_join(
        bars, watchlist.select("stock_name"), "stock_name", "left_semi"
    )
    peers = compute_daily_returns(bars).withColumnsRenamed(
        {"stock_name": "peer_name", "daily_return": "peer_return"}
    )
    stock_return = F.col("daily_return")
    peer_return = F.col("peer_return")
    # Order the two series by ticker name so that (A, B) and (B, A) give exactly the same correlation.
    in_order = F.col("stock_name") < F.col("peer_name")
    x = F.when(in_order, stock_return).otherwise(peer_return)
    y = F.when(in_order, peer_return).otherwise(stock_return)
    return (
        lookup_join(peers, compute_daily_returns(watchlist_bars), "bar_date")
        .where(F.col("stock_name") != F.col("peer_name"))
        .groupBy("stock_name", "peer_name")
        .agg(
            F.count("*").alias("common_days"),
            correlation(x, y).alias("correlation"),
            slope(peer_return, stock_return).alias("beta"),
        )
        .where(F.col("common_days") >= min_days)
    )


def similar_stocks(
    bars: DataFrame,
    peers: int = 5,
    min_similarity: float = 0.5,
    recall: float = 0.99,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find each ticker's ``peers`` nearest neighbours by cosine similarity, treating missing returns as 0.

    Random-hyperplane LSH (Charikar, 2002) assigns tickers to buckets of about ``block_size``, and only
    tickers that share a bucket are compared. The number of independent hash tables is chosen so that a pair at
    ``min_similarity`` collides with probability ``recall``; more similar pairs collide more often. Reported
    similarities are exact.
    """
    norm = F.sqrt(F.aggregate("returns", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = bind(
        norm, lambda magnitude: F.transform("returns", lambda x: x / magnitude)
    )
    vectors = checkpointed(
        _collect_return_series(bars)
        .where(is_positive_finite(norm))
        .withColumn("returns", unit_vector)
    )
    num_blocks = max(math.ceil(vectors.count() / block_size), 1)
    num_bits = max(math.ceil(math.log2(num_blocks)), 1)
    collision_probability = (1 - math.acos(min_similarity) / math.pi) ** num_bits
    num_hash_tables = math.ceil(
        math.log1p(-recall) / math.log1p(-collision_probability)
    )

    search_vectors, excess_duplicates = _split_excess_duplicates(
        vectors, keep=peers + 1
    )
    signatures = kernels.hyperplane_signatures(
        F.col("days"), F.col("returns"), num_hash_tables, num_bits, seed
    )
    num_partitions = _choose_partition_count(search_vectors)
    blocked_df = search_vectors.withColumns(
        {
            "signatures": signatures,
            "block": F.pmod(F.xxhash64("stock_name"), F.lit(num_partitions)),
        }
    )
    neighbours = checkpointed(
        _select_nearest_neighbours(
            _build_block_pairs(blocked_df, num_partitions), peers, min_similarity
        )
    )
    duplicate_neighbours = excess_duplicates.join(
        neighbours.withColumnRenamed("stock_name", "stand_in").hint("merge"), "stand_in"
    )
    return neighbours.unionByName(duplicate_neighbours.drop("stand_in"))


def comoving_groups(
    bars: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components of strongly correlated tickers, each named after its first ticker by name.

    The result is exact. Each pair is correlated over its own common days, which no hashing scheme preserves, so the
    cost is quadratic in the number of concurrently listed tickers. Blocks are formed by date range and compared
    only if their ranges overlap by ``min_days``. The full edge list is never materialised: each tile emits only
    an edge count and one connecting edge per ticker.
    """
    series = checkpointed(_collect_return_series(bars))
    eligible_series = series.where(
        (F.size("returns") >= min_days)
        & (F.array_min("returns") < F.array_max("returns"))
    )
    edges = checkpointed(
        _compare_block_pairs(
            _build_overlapping_block_pairs(eligible_series, block_size, min_days),
            lambda tile: kernels.links_in_tile(tile, min_days, min_correlation),
            "stock_name string, first_name string, link_count bigint",
        )
    )
    roots = connected_components(edges.select("stock_name", "first_name")).toDF(
        "stock_name", "root"
    )
    tickers = checkpointed(
        series.select(
            "stock_name",
            F.col("stock_name").alias("root"),
            F.lit(0).alias("link_count"),
        )
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(edges.drop("first_name"), allowMissingColumns=True)
        .groupBy("stock_name")
        .agg(F.min("root").alias("group_name"), F.sum("link_count").alias("link_count"))
    )
    sizes = tickers.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return lookup_join(tickers, sizes, "group_name").select(
        "stock_name", "group_name", "group_size", "link_count"
    )


def _collect_return_series(bars: DataFrame) -> DataFrame:
    """Collect daily ``returns`` and their epoch ``days`` into date-ordered arrays for each ticker with a valid bar."""
    daily_return = F.col("daily_return")
    point = F.when(
        daily_return.isNotNull(),
        F.struct(F.unix_date("bar_date").alias("day"), daily_return),
    )
    return (
        get_adjusted_closes(bars)
        .groupBy("stock_name")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select(
            "stock_name",
            F.col("points.day").alias("days"),
            F.col("points.daily_return").alias("returns"),
        )
    )


def _split_excess_duplicates(
    vectors: DataFrame, keep: int
) -> tuple[DataFrame, DataFrame]:
    """Split into the first ``keep`` tickers per distinct vector and the excess duplicates.

    Identical vectors would skew one bucket of every hash table. Each excess duplicate is mapped to the last
    retained ticker (``stand_in``). Ties are broken by name, so it is never selected as a neighbour, and its
    own neighbours are exactly those of its ``stand_in``.
    """
    hashed_df = vectors.withColumn(
        "digest", F.sha2(F.struct("days", "returns").cast("string"), 256)
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("digest").orderBy("stock_name")
    )
    retained_df = checkpointed(
        hashed_df.withColumn("copy", duplicate_rank).where(F.col("copy") <= keep)
    )
    representatives = retained_df.where(F.col("copy") == keep).select(
        "digest", F.col("stock_name").alias("stand_in")
    )
    excess_df = lookup_join(hashed_df, representatives, "digest").where(
        F.col("stock_name") > F.col("stand_in")
    )
    return retained_df.select(*vectors.columns), excess_df.select(
        "stock_name", "stand_in"
    )


def _select_nearest_neighbours(
    block_pairs: DataFrame, peers: int, min_similarity: float
) -> DataFrame:
    """Select each ticker's top ``peers`` neighbours among candidates that share at least one LSH bucket with it."""
    candidates = _compare_block_pairs(
        block_pairs,
        lambda tile: kernels.nearest_in_tile(tile, peers, min_similarity),
        "stock_name string, peer_name string, similarity double",
    )
    rounded_similarity = F.round("similarity", kernels.RANKING_DIGITS)
    rank_window = Window.partitionBy("stock_name").orderBy(
        rounded_similarity.desc(), "peer_name"
    )
    return (
        candidates.groupBy("stock_name", "peer_name")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= peers)
        .drop("place")
    )


def _build_overlapping_block_pairs(
    series: DataFrame, block_size: int, min_days: int
) -> DataFrame:
    """Build block pairs by date range, keeping members that overlap the other block by at least ``min_days``."""
    spans = series.withColumns(
        {"first": F.array_min("days"), "last": F.array_max("days"), "rank": F.lit(1)}
    )
    # Break ties on the start day with a hash of the trading calendar to co-locate identical calendars.
    spans = spans.withColumn(
        "place", F.col("first") + F.pmod(F.xxhash64("days"), F.lit(2**20)) / 2**20
    )
    ranked_df = compute_running_aggregates(
        spans, [], ["place", "stock_name"], F.col("place"), {"rank": F.sum("rank")}
    )
    blocked_df = ranked_df.select(
        *series.columns,
        "first",
        "last",
        F.floor((F.col("rank") - 1) / block_size).alias("block"),
    )
    span = F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
        "span"
    )
    low_span = F.col("low_span")
    high_span = F.col("high_span")

    def has_min_overlap(left: Column, right: Column) -> Column:
        return (
            F.least(left["last"], right["last"])
            - F.greatest(left["first"], right["first"])
            + 1
            >= min_days
        )

    return (
        _build_block_pairs(blocked_df, _choose_partition_count(series), span)
        .where(has_min_overlap(low_span, high_span))
        .withColumn(
            "low_members",
            F.filter("low_members", lambda member: has_min_overlap(member, high_span)),
        )
        .withColumn(
            "high_members",
            F.filter("high_members", lambda member: has_min_overlap(member, low_span)),
        )
    )


def _choose_partition_count(series: DataFrame) -> int:
    """Choose a partition count so that any two partitions fit in one task and every core gets a pair."""
    num_days = series.select(F.explode("days")).distinct().count()
    partition_size = min(
        max(_CELLS_PER_PARTITION // max(num_days, 1), BLOCK_SIZE), _PART_SIZE
    )
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(series.count() / partition_size, math.sqrt(2 * num_cores)))


def _build_block_pairs(
    blocked_df: DataFrame, num_partitions: int, *aggregates: Column
) -> DataFrame:
    """Return one row per block pair, with each side's ``block``, ``members`` and ``aggregates``.

    Columns are prefixed with ``low_`` and ``high_``. The blocks are checkpointed once to ``num_partitions``
    files, and each join task reads two of them.
    """
    blocks = checkpointed(
        blocked_df.withColumn("part", (F.col("block") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "part")
        .groupBy("part", "block")
        .agg(
            F.collect_list(F.struct(*blocked_df.columns)).alias("members"), *aggregates
        )
    )
    low_df, high_df = (
        blocks.toDF(*(f"{side}_{name}" for name in blocks.columns))
        for side in ("low", "high")
    )
    return low_df.join(
        high_df.hint("shuffle_replicate_nl"), F.col("low_block") <= F.col("high_block")
    )


def _compare_block_pairs(
    pairs: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Call ``compare`` once per pair from ``_build_block_pairs``, passing the members of both blocks."""
    is_same_block = F.col("low_block") == F.col("high_block")
    members = F.when(is_same_block, F.col("low_members")).otherwise(
        F.concat("low_members", "high_members")
    )
    return pairs.select("low_block", "high_block", F.inline(members)).mapInPandas(
        lambda batches: map(compare, kernels.iter_complete_tiles(batches)), schema
    )
