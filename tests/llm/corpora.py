"""Small test corpora. All texts are synthetic, either generated from random syllables or handwritten."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """
    row id variant size copies rate score spans leaks found host words lines set digest tokens runs draw
    toxic slice target sender number weight
""".split()


def generate_text(
    seed: int,
    words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo zu",
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (assigned sequential IDs) or tuples of the leading columns."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def build_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (5, generate_text(5, 80), "aa", "web")
    return [
        (0, None, "aa", "web"),
        (1, "", None, "web"),
        (2, " \t\r\n", "aa", None),
        (3, generate_text(3, 60_000), "aa", "books"),
        (4, "Ünïcödé 😀 text with odd\x00characters İß " * 5, "bb", "bøøks"),
        duplicate_row,
        duplicate_row,
        (6, generate_text(6, 70), "bb", "web"),
        (6, generate_text(7, 70), "bb", "web"),
        (None, generate_text(8, 70), "aa", "web"),
        (-(2**63), "x" * 3000, "aa", ""),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_sample_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
