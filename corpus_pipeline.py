"""Pipeline that turns raw documents into a tokenized training mixture. Part of ``tickerflow.llm``.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns,
including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerflow.llm.frames import materialize
from tickerflow.llm.mixing import mix_documents
from tickerflow.llm.near_duplicates import drop_near_duplicates
from tickerflow.llm.pieces import Vocabulary, encode_documents
from tickerflow.llm.quality import filter_by_quality
from tickerflow.llm.queries import TRAINING_RECIPE, read_table
from tickerflow.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers per language and source (including null groups).

    Each row is evaluated on its full text, so duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (linked by 80% overlap of five-word shingles).

    Full texts are compared. Rows with a null id or no words never match another row.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped; null, empty and clean texts are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents using the training recipe's weights; a document sampled in two epochs appears twice.

    Texts with no words are excluded, a null language or source has weight 1, and duplicate rows are sampled together.
    """
    return mix_documents(docs, TRAINING_RECIPE, epoch_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text, keeping duplicates. Return ``doc_id``, ``ids`` (empty if null) and ``n_tokens``."""
    return encode_documents(docs, Vocabulary.load()).selectExpr(
        "*", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
