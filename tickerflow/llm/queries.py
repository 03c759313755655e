"""Queries that run each operator on its full input table, given a Spark session and the input data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.bottom_k import Similarity
from tickerflow.llm.hash_forest import HashForest
from tickerflow.llm.language_model import train_language_model
from tickerflow.llm.licenses import scan_licenses
from tickerflow.llm.main_text import extract_main_text
from tickerflow.llm.mixing import MixtureConfig, mix_documents
from tickerflow.llm.near_duplicates import near_duplicate_groups
from tickerflow.llm.pieces import Vocabulary, encode_documents
from tickerflow.llm.quality import assess_quality
from tickerflow.llm.secret_scan import PATTERNS, scan_secrets
from tickerflow.llm.text import word_count
from tickerflow.llm.url_filter import ALLOW, BLOCK, SiteRule, filter_urls

TRAINING_RECIPE = MixtureConfig(
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "news",
        "src4": "news",
        "src5": "news",
        "src6": "science",
    },
    default_domain="web",
    weights={
        "domain": {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15},
        "lang": {"en": 10, "de": 4, "fr": 3, "es": 3},
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=2024,
)

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=4, percent=80)

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents using ``TRAINING_RECIPE``, with each sample's epoch, domain, language, source and tokens."""
    samples_df = mix_documents(
        read_table(spark, data_dir, "documents"), TRAINING_RECIPE
    )
    domain = TRAINING_RECIPE.domain(F.col("source")).alias("domain")
    return samples_df.select(
        "doc_id",
        "epoch",
        domain,
        "lang",
        "source",
        word_count("text").alias("n_tokens"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = HashForest.build(vectors_df).nearest(
        vectors_df.filter(F.col("vec_id") % 100 == 0), neighbours=10
    )
    return neighbours_df.orderBy("query_id", "rank")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier rule."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokens_df = encode_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(model_path),
        with_decoded=True,
    )
    return tokens_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``PATTERNS`` matches, plus the spans of all detected secrets."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", spans)

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_findings(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions, the licenses matched by name or notice, and the top score."""
    matches = F.col("matches")
    name_matches = F.filter(matches, lambda match: match["is_name"])

    def format_labels(license_matches: Column) -> Column:
        return F.concat_ws(
            ",", F.sort_array(F.array_distinct(license_matches["label"]))
        )

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram language model trained on an 80% split of the documents."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(documents_df.filter(~is_held_out))
    scores_df = model.score(
        documents_df, keep=["doc_id", is_held_out.alias("held_out")]
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
