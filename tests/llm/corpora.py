"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "block",
    "rank",
    "version",
    "copy",
    "result",
    "spans",
    "score",
    "overlap",
    "start",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 漢字 🙂 a b c\x1cd\x85e\x00f",
    "x" * 5_000,
    "la " * 700,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 2_000) -> str:
    """Generate synthetic words with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("ka lé mi no Pu ra sü te vo zi".split()[int(d)] for d in str(n))
        for n in word_ids
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def generate_overlapping_texts(seed: int, n_texts: int = 60) -> list[str | None]:
    """Generate a corpus with duplicates, near-duplicates, shared and repeated excerpts, and edge cases."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 120)]
    while len(texts) < n_texts:
        source = rng.choice(texts)
        words = source.split(" ")
        excerpt = " ".join(
            words[(start := rng.randrange(len(words))) : start + rng.randrange(5, 60)]
        )
        candidates = [
            generate_text(rng, rng.randrange(1, 150)),
            source,
            mutate_text(rng, source, 1),
            f"{generate_text(rng, 30)}\n{excerpt}\t {generate_text(rng, 9)}",
            f" {excerpt} {excerpt} {excerpt}\r\n",
        ]
        texts.append(rng.choice(candidates))
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding a null ``lang`` and the conflicting columns."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            "lang string",
            *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return spark.createDataFrame(
        [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
    ).coalesce(3)


def collect_by_id(df: DataFrame) -> dict[int | None, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()
