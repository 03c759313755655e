"""Near-duplicate detection with bottom-k MinHash sketches.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Build an inverted index on the rarer values of each sketch. Sets that can match share a posting list, while
   passages common to many documents are rarely indexed, and most documents are not indexed at all.
3. Compare each indexed set with its leader, the most typical member of its longest posting list. Sets that match the
   same leader form a cluster and need no pairwise comparison, so a large cluster costs one comparison per member.
4. Prune candidates by their unique shingle counts. Many candidates with the same leader may be variants of one
   template, and these counts prove that most of them cannot match each other, without comparing any pairs.
5. Compare the remaining sets that share a posting list in bounded-size tiles, which emit spanning links rather than
   all pairs. Posting lists are never truncated, so no link is lost however long a list is.
6. Compute the connected components of the links in Spark.

Every comparison first estimates the similarity from the union of two sketches and then verifies it on the full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.bottom_k import Similarity
from tickerflow.llm.frames import map_texts, split_by_id_bitmap, materialize
from tickerflow.operators.components import connected_components
from tickerflow.session import get_shuffle_partitions

# Approximate maximum number of sets and shingles on each side of a tile.
_BLOCK_SETS = 512
_BLOCK_SHINGLES = 500_000

# Guests that share the host cell's leader (``are_kin``) are tiled separately from its other guests.
_CELL_PAIR_KEYS = ["host", "are_kin"]


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_sets: int = _BLOCK_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Full texts are compared after ASCII lowercasing. Null, empty or blank texts have no shingles and match nothing.
    Rows that share an id are treated as one document, with the links of all their texts. Rows with a null id cannot
    be referenced, so they have no links or component and are always kept. Empty input returns an empty result.
    """

    def compute_sketches(texts: pa.Array) -> Iterator[tuple]:
        sets = similarity.shingle_sets(texts)
        return zip(
            *(
                (
                    len(hashes),
                    xxhash.xxh3_128_digest(hashes),
                    hashes[: similarity.sketch_size],
                )
                for hashes in sets
            )
        )

    schema = "n_shingles long, fingerprint binary, sketch array<long>"
    sketches = materialize(
        map_texts(documents, ["doc_id"], "text", schema, lambda: compute_sketches),
        "sketches",
    )
    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    exact_links = materialize(
        _link_exact_duplicates(sketches.filter(can_link)), "exact_copies"
    )
    postings = _build_postings(sketches.filter(can_link), similarity)
    sets = _get_candidate_sets(documents, postings, similarity)
    members = _group_by_leader(sets, similarity)
    cell_pairs = _build_cell_pairs(members, postings, block_sets)
    tile_assignments = _assign_tiles(
        _with_private_counts(members, block_sets), cell_pairs, similarity, block_sets
    )
    links = members.filter("in_team").select("doc_id", F.col("leader").alias("partner"))
    links = links.union(_links_in_tiles(tile_assignments, sets, similarity)).union(
        exact_links
    )

    roots = connected_components(materialize(links, "links")).select(
        F.col("node").alias("doc_id"), "root"
    )
    component = F.coalesce("root", "doc_id").alias("component_id")
    grouped = sketches.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
    return grouped.select(
        "doc_id", "n_shingles", component, F.col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row per group from ``near_duplicate_groups``, plus all rows with a null id.

    If several rows share the retained id, the text hash is used as a tiebreaker.
    """
    groups = near_duplicate_groups(documents, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = materialize(duplicate_ids, "duplicate_ids")
    candidates, non_candidates = split_by_id_bitmap(documents, duplicate_ids)
    unique_rows = non_candidates.unionByName(
        candidates.join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
    )
    repeated_id_rows = documents.join(
        materialize(duplicate_ids.filter("kept"), "repeated_ids"), "doc_id", "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias("chosen")
    )
    return unique_rows.unionByName(deduplicated.select("chosen.*"))


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each exact duplicate to the smallest ``doc_id`` with the same shingle set."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("partner"), F.count("*").alias("rows")
    )
    return sketches.join(
        materialize(groups.filter("rows > 1"), "copied_sets"), "fingerprint"
    ).select("doc_id", "partner")


def _build_postings(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index: ``value``, ``doc_id`` and a score for how ``typical`` the sketch is of the corpus.

    Uses prefix filtering: a sketch that must share n values with a match can skip its n - 1 most frequent values,
    because both sketches still index their rarest shared value. Values that occur in only one sketch are not indexed.
    """
    distinct = sketches.groupBy("fingerprint", "n_shingles", "sketch").agg(
        F.min("doc_id").alias("doc_id")
    )
    min_overlap = F.least(
        F.ceil(F.col("n_shingles") * similarity.percent / 100),
        F.lit(similarity.least_shared),
    )
    version = F.hash("fingerprint").alias("version")
    distinct = distinct.select(
        "doc_id", version, min_overlap.alias("must_share"), "sketch"
    )
    sketch_values = (
        materialize(distinct, "distinct_sketches")
        .withColumn("value", F.explode("sketch"))
        .drop("sketch")
    )
    frequencies = materialize(
        sketch_values.groupBy("value").count().filter("count > 1"), "shared_values"
    )

    sketch_window = Window.partitionBy("doc_id", "version")
    ranked = sketch_values.join(frequencies, "value").withColumns(
        {
            "rank": F.row_number().over(
                sketch_window.orderBy(F.desc("count"), "value")
            ),
            "typical": F.sum(F.floor(100 * F.log("count"))).over(sketch_window),
        }
    )
    return materialize(
        ranked.filter("rank >= must_share").select("value", "doc_id", "typical"),
        "postings",
    )


def _get_candidate_sets(
    documents: DataFrame, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the full ``shingles`` of each document that shares a posting list.

    Each row also has the ``value`` and ``leader`` of the document's longest posting list.
    """
    leader = F.min_by("doc_id", F.struct(-F.col("typical"), "doc_id"))
    posting_lists = (
        postings.groupBy("value")
        .agg(F.count("*").alias("length"), leader.alias("leader"))
        .filter("length > 1")
    )
    entries = postings.join(materialize(posting_lists, "lists"), "value")
    longest = entries.groupBy("doc_id").agg(
        F.max(F.struct("length", "value", "leader")).alias("list")
    )
    longest = materialize(
        longest.select("doc_id", "list.value", "list.leader"), "longest_lists"
    )
    leaders = (
        longest.filter("leader != doc_id")
        .selectExpr("leader AS doc_id", "true AS is_followed")
        .distinct()
    )
    candidates = longest.join(leaders, "doc_id", "left")

    def pack_sets(texts: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                (len(hashes), hashes.tobytes())
                for hashes in similarity.shingle_sets(texts)
            )
        )

    texts = (
        split_by_id_bitmap(documents.select("doc_id", "text"), longest)[0]
        .join(candidates.hint("merge"), "doc_id")
        .distinct()
    )
    return materialize(
        map_texts(
            texts,
            candidates.columns,
            "text",
            "size long, shingles binary",
            lambda: pack_sets,
        ),
        "sets",
    )


def _group_by_leader(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each candidate with its ``leader`` and assign it a blocking key, ``cell``.

    ``in_team`` is true if it matches the leader, and ``beyond`` holds its shingles that the leader lacks.
    Matching documents are grouped by leader, and the rest by their longest posting list.
    """

    @F.arrow_udf("boolean")
    def is_linked(doc_sets: pa.Array, leader_sets: pa.Array) -> pa.Array:
        return pa.array(
            map(
                similarity.is_linked, _unpack_sets(doc_sets), _unpack_sets(leader_sets)
            ),
            pa.bool_(),
        )

    @F.arrow_udf("array<long>")
    def difference(doc_sets: pa.Array, leader_sets: pa.Array) -> pa.Array:
        pairs = zip(_unpack_sets(doc_sets), _unpack_sets(leader_sets))
        return pa.array(
            [np.setdiff1d(*pair, assume_unique=True) for pair in pairs],
            pa.list_(pa.int64()),
        )

    leaders = sets.filter("is_followed").selectExpr(
        "doc_id AS leader", "shingles AS leader_shingles"
    )
    followers = sets.filter("leader != doc_id").join(leaders, "leader")
    pair = ("shingles", "leader_shingles")
    compared = followers.select(
        *sets.columns,
        is_linked(*pair).alias("in_team"),
        difference(*pair).alias("beyond"),
    )
    members = compared.union(
        sets.filter("leader = doc_id").select("*", F.lit(True), F.lit(None))
    )
    cell = F.when(F.col("in_team"), F.concat(F.lit("team "), "leader")).otherwise(
        F.concat(F.lit("list "), "value")
    )
    members = members.withColumns({"cell": cell, "version": F.xxhash64("shingles")})
    return materialize(
        members.select(
            "doc_id", "version", "size", "leader", "in_team", "beyond", "cell"
        ),
        "teams",
    )


def _with_private_counts(members: DataFrame, block_sets: int) -> DataFrame:
    """Add ``private``, the number of a set's shingles found in neither its leader nor any other set with that leader.

    Counts are computed only where pruning saves work. They default to 0 for leader groups that form a single cluster
    or fit in one block.
    """
    group_stats = members.groupBy("leader").agg(
        F.count("*").alias("members"), F.every("in_team").alias("is_team")
    )
    large_groups = materialize(
        group_stats.filter((F.col("members") > block_sets) & ~F.col("is_team")),
        "crowded_leaders",
    )
    shingles = members.join(large_groups, "leader", "left_semi").select(
        "leader", "version", F.explode("beyond").alias("value")
    )
    frequencies = shingles.groupBy("leader", "value").agg(
        F.count("*").alias("holders"), F.min("version").alias("version")
    )
    counts = (
        frequencies.filter("holders = 1")
        .groupBy("leader", "version")
        .agg(F.count("*").alias("private"))
    )
    return members.join(
        materialize(counts, "private_counts"), ["leader", "version"], "left"
    ).fillna({"private": 0})


def _block_count(block_sets: int) -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group of sets needs."""
    return F.greatest(F.count("*") / block_sets, F.sum("size") / _BLOCK_SHINGLES)


def _build_cell_pairs(
    members: DataFrame, postings: DataFrame, block_sets: int
) -> DataFrame:
    """Build the pairs of cells to compare.

    When two cells share a posting list, the smaller is the guest (``cell``) and the larger is the ``host``. A cell
    whose members do not match their leader is also paired with itself. ``are_kin`` is true if both cells have the
    same leader, and ``smallest`` is the host's minimum set size.
    A posting list spans few cells, since each cell is derived from a list that is at least as long.
    """
    aggregates = (
        F.count("*").alias("members"),
        _block_count(block_sets).alias("load"),
        F.min("size").alias("smallest"),
    )
    cells = members.groupBy("cell", "leader", "in_team").agg(*aggregates)
    cells = materialize(
        cells.withColumn("guest", F.struct("load", "cell", "leader", "smallest")),
        "cells",
    )
    cell_postings = (
        members.join(postings, "doc_id")
        .select("value", "cell")
        .distinct()
        .join(cells, "cell")
    )
    cell_postings = materialize(cell_postings.select("value", "guest"), "cell_postings")
    cross_pairs = cell_postings.join(
        cell_postings.withColumnRenamed("guest", "host"), "value"
    ).filter("guest < host")
    unmatched_cells = cells.filter("members > 1 AND NOT in_team")
    cell_pairs = (
        cross_pairs.select("guest", "host")
        .union(unmatched_cells.select("guest", "guest"))
        .distinct()
    )
    columns = (
        "guest.cell",
        "host.cell AS host",
        "guest.leader = host.leader AS are_kin",
        "host.smallest",
    )
    return materialize(cell_pairs.selectExpr(*columns), "visits")


def _assign_tiles(
    members: DataFrame, cell_pairs: DataFrame, similarity: Similarity, block_sets: int
) -> DataFrame:
    """Assign documents to tiles. A tile pairs one ``block`` of a ``host`` cell with one block of guests (``party``).

    Between sets with the same leader, a set's unique (``private``) shingles are never in the intersection and always
    add to the other set's size in the union. A set is pruned if the resulting upper bound on similarity is below the
    threshold even against the ``smallest`` set on the other side.
    """
    num_unique = F.when(F.col("are_kin"), F.col("private")).otherwise(0)
    min_union_size = F.greatest("size", num_unique + F.col("smallest"))
    can_link = 100 * (F.col("size") - num_unique) >= similarity.percent * min_union_size
    num_blocks = F.ceil(_block_count(block_sets))
    columns = ("doc_id", "size", *_CELL_PAIR_KEYS)

    guests = materialize(
        members.join(cell_pairs, "cell").filter(can_link).select(*columns), "guests"
    )
    guest_stats = materialize(
        guests.groupBy(_CELL_PAIR_KEYS).agg(
            num_blocks.alias("parties"), F.min("size").alias("smallest")
        ),
        "parties",
    )
    hosts = materialize(
        members.join(guest_stats, F.col("cell") == F.col("host"))
        .filter(can_link)
        .select(*columns),
        "hosts",
    )
    grids = materialize(
        hosts.groupBy(_CELL_PAIR_KEYS)
        .agg(num_blocks.alias("blocks"))
        .join(guest_stats, _CELL_PAIR_KEYS),
        "grids",
    )

    def salt_and_replicate(
        side: DataFrame, salt_column: str, replicate_column: str
    ) -> DataFrame:
        return side.join(grids, _CELL_PAIR_KEYS).select(
            "doc_id",
            *_CELL_PAIR_KEYS,
            F.lit(side is guests).alias("is_guest"),
            F.pmod(F.xxhash64("doc_id"), salt_column).alias(salt_column),
            F.explode(F.sequence(F.lit(0), F.col(replicate_column) - 1)).alias(
                replicate_column
            ),
        )

    assignments = salt_and_replicate(
        guests, "parties", replicate_column="blocks"
    ).unionByName(salt_and_replicate(hosts, "blocks", replicate_column="parties"))
    return materialize(
        assignments.withColumnsRenamed({"blocks": "block", "parties": "party"}), "seats"
    )


def _links_in_tiles(
    seats: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return links that span all guest-host matches in each tile, given the tile assignments in ``seats``."""

    def find_links(tile: pa.Table) -> pa.Table:
        is_guest, links = tile["is_guest"].to_numpy(), []
        if is_guest.any() and not is_guest.all():
            side_indices = np.flatnonzero(is_guest), np.flatnonzero(~is_guest)
            links = list(
                similarity.spanning_links(
                    list(_unpack_sets(tile["shingles"])), *side_indices
                )
            )
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table(
            {
                "doc_id": tile["doc_id"].take(pairs[:, 0]),
                "partner": tile["doc_id"].take(pairs[:, 1]),
            }
        )

    tile_keys = (*_CELL_PAIR_KEYS, "block", "party")
    tiled_sets = split_by_id_bitmap(sets.select("doc_id", "shingles"), seats)[0].join(
        seats, "doc_id"
    )
    tiles = tiled_sets.repartition(
        get_shuffle_partitions(tiled_sets.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        find_links, sets.selectExpr("doc_id", "doc_id AS partner").schema
    )


def _unpack_sets(sets: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(packed.as_buffer(), np.int64) for packed in sets)
