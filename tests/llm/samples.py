"""Small test tables for the corpus operators. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id content cohort count kept epoch leaf own draw size value rank score ids findings sketch shingles chosen
    n_words words host path vector shard root matches full_epochs""".split()

_SYLLABLES = "ba ko ri tun mel sa do vin ul pe gra no".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate lines of random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    generated_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice(" " * 15 + "\n") for word in generated_words
    ).strip()


def split_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "one",
    "Two WORDS",
    "É é KK \U0001f600 x\x00y z\x1fz",
    prose(0, 30_000),
]


def make_document_rows(texts, first_id: int = 0, **overrides) -> list[dict]:
    defaults = {"lang": "en", "source": "crawl"} | overrides
    return [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        | defaults
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build rows with edge-case texts, a null in every column, a duplicate row, and two texts that share an id."""
    rows = make_document_rows(EDGE_CASE_TEXTS) + make_document_rows(
        map(prose, range(100, 106)), 100
    )
    for row, column in zip(rows[-6:], ("doc_id", "lang", "source", "n_chars")):
        row[column] = None
    return [
        *rows,
        rows[-1],
        rows[-2] | {"text": prose(200)},
        dict.fromkeys(DOCUMENTS_SCHEMA.names),
    ]


def make_df(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def write_input_table(
    directory, table: str, rows: list[dict], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> str:
    pq.write_table(pa.Table.from_pylist(rows, schema), directory / f"{table}.parquet")
    return str(directory)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    return {row[key]: row for row in df.toArrow().to_pylist()}
