"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.sources.workspace import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots get no row of their own. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star. The steps never
    increase the edge count, each iteration roughly halves a chain, and no component has to fit in one task.
    """
    endpoint_cols = edges.columns
    stars = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        stars = checkpointed(stars.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(stars):
            return stars
        stars = _small_star(_large_star(stars))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``smallest``, the minimum of the node in ``endpoint_col`` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("end")).agg(
        F.min("root").alias("smallest")
    )
    joined = edges.join(
        checkpointed(min_neighbours).hint("merge"),
        F.col(endpoint_col) == F.col("end"),
        "left",
    )
    return joined.select(
        "node", "root", F.coalesce("smallest", endpoint_col).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(edges, "root").select(
        "node", F.col("smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(edges, "node").select(
        F.explode(F.array("node", "root")).alias("node"),
        F.col("smallest").alias("root"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("position", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("position").alias("position")
    )
    return degrees.filter((F.col("position") == 0) & (F.col("degree") > 1)).isEmpty()
