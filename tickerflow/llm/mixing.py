"""Weighted data mixing: allocate a token budget top-down over a tree of domains, languages and sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.frames import group_key, materialize
from tickerflow.llm.text import WORD, null_to_empty, word_count
from tickerflow.operators.joins import lookup_join, broadcast_if_small

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Weights, token budget and sampling settings for a data mixture.

    ``domains`` maps sources to their domain. ``weights`` maps each of the ``LEVELS`` to per-value weights, which
    are normalized over the siblings present in the data. Unlisted values, including null, default to weight 1, and
    weight 0 excludes a branch. The budget is ``tokens`` if set, otherwise ``corpus_share`` times the corpus token
    count. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "general"
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"weights can be given for {LEVELS} only")
        amounts = [
            self.tokens or 0,
            self.corpus_share,
            *(w for level in self.weights.values() for w in level.values()),
        ]
        if self.max_epochs < 1 or not all(
            0 <= amount < float("inf") for amount in amounts
        ):
            raise ValueError(
                "weights and budgets must be finite and not negative, and max_epochs at least 1"
            )

    def domain(self, source: Column) -> Column:
        """Map a source to its domain."""
        return _lookup_or_default(self.domains, source, self.default_domain)

    def weight(self, level: str) -> Column:
        """Return the weight of each row's node at the given level."""
        return _lookup_or_default(
            {name: float(w) for name, w in self.weights.get(level, {}).items()},
            F.col(level),
            1.0,
        )


def mix_documents(
    documents: DataFrame, config: MixtureConfig, epoch_column: str | None = "epoch"
) -> DataFrame:
    """Return one row per sampled copy of a document, with its zero-based epoch in ``epoch_column`` if set.

    Tokens are counted as words. Each leaf of the tree samples its documents epoch by epoch, with a different seeded
    order per epoch, up to and including the document that reaches its quota. Only this cutoff is computed, from
    token counts; the documents are then joined to the small cutoff table.

    Null and empty texts have no tokens and are never sampled, and long texts are never truncated. A null language or
    source is treated as a regular node. Ids may be null. Duplicate rows each contribute their tokens, share a sort
    key and are sampled together. An existing column named ``epoch_column`` is overwritten. Empty input returns no rows.
    """
    token_counts = _count_tokens(documents, config)
    cutoffs = broadcast_if_small(
        _compute_cutoffs(
            token_counts,
            broadcast_if_small(_allocate_quotas(token_counts, config)),
            config,
        )
    )
    in_last_epoch = (
        _seeded_sort_key(_document_hash(documents), cutoffs["full_epochs"], config)
        <= cutoffs["last_place"]
    )
    num_copies = cutoffs["full_epochs"] + F.when(in_last_epoch, 1).otherwise(0)
    sampled = (
        documents.filter(null_to_empty("text").rlike(WORD))
        .join(cutoffs, _leaf_key(documents) == cutoffs["leaf"])
        .filter(num_copies > 0)
    )
    epoch = F.explode(F.sequence(F.lit(0), num_copies - 1)).alias("draw")
    sampled = sampled.select(F.struct(documents["*"]).alias("own"), epoch)
    if epoch_column is None:
        return sampled.select("own.*")
    return sampled.select(
        F.col("own").withField(epoch_column, F.col("draw")).alias("own")
    ).select("own.*")


def compute_leaf_quotas(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the available ``tokens`` and allocated ``quota`` for each (domain, language, source) in the mixture."""
    return _allocate_quotas(_count_tokens(documents, config), config).select(
        *LEVELS, "tokens", "quota"
    )


def _count_tokens(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    token_counts = documents.select(
        _leaf_key(documents).alias("leaf"),
        config.domain(F.col("source")).alias("domain"),
        "lang",
        "source",
        _document_hash(documents).alias("identity"),
        word_count("text").alias("size"),
    )
    return materialize(token_counts, "token_counts").filter(F.col("size") > 0)


def _allocate_quotas(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget top-down to get a quota for each leaf.

    A node falls short only when all its children are at capacity. A child's shortfall is therefore redistributed to
    its siblings first, and only the remainder goes to its parent's siblings.
    """
    leaves = token_counts.groupBy("leaf", *LEVELS).agg(
        F.count("*").alias("documents"), F.sum("size").alias("tokens")
    )
    leaves = materialize(leaves, "leaves")
    budget = config.tokens
    if budget is None:
        budget = config.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    leaves = leaves.filter(F.least(*map(config.weight, LEVELS)) > 0)

    nodes = None
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        children = leaves.groupBy(*path).agg(
            (F.sum("tokens") * config.max_epochs).alias("capacity")
        )
        children = children.withColumns(
            {"parent": group_key(*path[:-1]), "weight": config.weight(level)}
        )
        with_budget = (
            children.join(nodes, "parent")
            if depth
            else children.withColumn("budget", F.lit(float(budget)))
        )
        nodes = _allocate_child_shares(with_budget).select(
            group_key(*path).alias("parent"), F.col("share").alias("budget")
        )
    quotas = leaves.join(nodes, group_key(*LEVELS) == F.col("parent"))
    return quotas.select(
        "leaf",
        *LEVELS,
        "documents",
        "tokens",
        F.round("budget").cast("long").alias("quota"),
    )


def _allocate_child_shares(children: DataFrame) -> DataFrame:
    """Add each child's ``share`` of its parent's budget, proportional to its weight and capped at its capacity.

    Uses water-filling: children saturate in order of capacity per unit weight. For each child, assuming that all
    preceding children are saturated gives a rate per unit weight for the rest. The highest rate uses up the budget.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "weight"
    )
    prior_capacity = F.coalesce(
        F.sum("capacity").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    prior_weight = F.coalesce(
        F.sum("weight").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    rates = children.withColumn(
        "rate",
        F.try_divide(
            F.col("budget") - prior_capacity,
            F.sum("weight").over(sibling_window) - prior_weight,
        ),
    )
    return rates.withColumn(
        "share",
        F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window)),
    )


def _compute_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and the cutoff sort key (``last_place``) of its partial epoch, if any.

    The n documents of a leaf are split by sort key into about sqrt(n) range buckets. Bucket totals identify where
    the quota is reached, and only that bucket is sorted, so a large leaf is never shuffled to a single task.
    """
    epochs = quotas.withColumn("full_epochs", F.expr("int(quota div tokens)"))
    keyed = token_counts.join(epochs, "leaf").withColumn(
        "place", _seeded_sort_key(F.col("identity"), F.col("full_epochs"), config)
    )
    bucket = F.floor(F.col("place") / 2.0**64 * F.sqrt("documents"))
    keyed = keyed.select(
        "leaf",
        "place",
        "size",
        bucket.alias("stretch"),
        F.expr("quota % tokens").alias("wanted"),
    )

    cutoff_buckets = _find_cumulative_cutoff(keyed, "stretch")
    cutoff_keys = _find_cumulative_cutoff(
        lookup_join(keyed.drop("wanted"), cutoff_buckets, ["leaf", "stretch"]), "place"
    )
    return epochs.join(cutoff_keys, "leaf", "left").select(
        "leaf", "full_epochs", F.col("place").alias("last_place")
    )


def _find_cumulative_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """For each leaf, find the ``order_column`` value at which the running total of ``size`` reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy("leaf", "wanted", order_column).agg(F.sum("size").alias("size"))
    prior_tokens = F.sum("size").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - F.col("size")
    remaining = totals.withColumn("wanted", F.col("wanted") - prior_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("size"))).select(
        "leaf", order_column, "wanted"
    )


def _leaf_key(documents: DataFrame) -> Column:
    return group_key(documents["lang"], documents["source"])


def _document_hash(documents: DataFrame) -> Column:
    return F.xxhash64(documents["doc_id"], documents["text"])


def _seeded_sort_key(doc_hash: Column, epoch: Column, config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), epoch, doc_hash)


def _lookup_or_default(mapping: Mapping, key: Column, default) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))
