"""Column expressions for text processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName

# A word is any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_COLUMNS = ["id", "variant"]


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def document_key() -> list[Column]:
    """Return ``id`` and ``variant`` columns that identify and order documents, even with a null or duplicate ``doc_id``.

    Null ids sort last, and a text hash distinguishes different texts that share an id.
    """
    max_long = F.lit((1 << 63) - 1)
    return [
        F.coalesce(F.col("doc_id").cast("long"), max_long).alias("id"),
        F.hash(null_to_empty("text")).alias("variant"),
    ]


def extract_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return F.size(extract_words(text)).cast("long")


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL with or without a scheme, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))
