"""Column expressions for normalizing text and for splitting and counting words."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """Split text on the ``separator`` regex and drop empty tokens."""
    return F.array_remove(F.split(null_to_empty(text), separator), "")


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")
