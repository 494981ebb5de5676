"""Small synthetic text corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Mixed-case names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "Found",
    "found_",
    "row",
    "place",
    "size",
    "plan",
    "block",
    "visit",
    "skip",
    "language",
    "verdict",
    "count",
    "spans",
    "rank",
    "root",
    "host",
    "start",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from random words, including long and non-ASCII ones."""
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        f"{('w', 'é', 'Longerthaneight', '語')[n % 4]}{n}" for n in word_ids
    )


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), 10**6
        ).split()
    return " ".join(words)


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long texts, extreme and repeated IDs, and duplicates."""
    rng = random.Random(7)
    passage, other_passage = (
        "\n".join(generate_text(rng, 20) for _ in range(4)) for _ in range(2)
    )
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "one"),
        (6, "\0\0 nul\0bytes \0"),
        (7, "no break \x1c\x85 😀"),
        (8, passage),
        (8, passage),
        (8, generate_text(rng, 50)),
        (None, other_passage),
        (None, other_passage + " and more"),
        (None, None),
        (-(2**63), " " + passage.replace(" ", " \t") + "\n"),
        (2**63 - 1, f"{generate_text(rng, 130_000)}\n{other_passage}"),
        (9, "x" * 3000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``n_partitions`` partitions."""
    return create_dataframe(spark, rows, "doc_id BIGINT, text STRING").repartition(
        n_partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def check_and_drop_conflicting_columns(df: DataFrame) -> DataFrame:
    """Filter to rows whose conflicting columns are unchanged, then drop those columns."""
    return df.filter(
        F.array(*CONFLICTING_COLUMNS) == F.lit(list(CONFLICTING_COLUMNS))
    ).drop(*CONFLICTING_COLUMNS)
