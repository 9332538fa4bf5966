"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket",
    "block",
    "digest",
    "locator",
    "score",
    "size",
    "group",
    "ids",
    "_metadata",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12 34 !!",
    "Ünïcödé 字字 🙂 é  nbsp  wide　\n\n end\x00nul \x1c ",
    "it's<|endoftext|> a <|endoftext|>.. token,,  twice  ",
    "w" * 3_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ko ri mu ne so la vi pe du"
) -> str:
    """Generate `n_words` words of one to four random syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Replace `n_changes` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_documents_table(rows: list[tuple], **columns: list) -> pa.Table:
    """Build an Arrow table from (`doc_id`, `text`) rows and any extra columns."""
    ids, texts = ([row[index] for row in rows] for index in range(2))
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return pa.table(base_columns | columns)


def documents(spark: SparkSession, rows: list[tuple], **columns: list) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    conflicting = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        make_documents_table(rows, **conflicting, **columns)
    ).repartition(3)


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from a dataset directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def rows_equal_unordered(actual, expected) -> bool:
    """Return whether two collections contain the same rows, counting duplicates and ignoring order."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
