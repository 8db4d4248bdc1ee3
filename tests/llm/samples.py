"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "É 𝒳\u00a0ß\x00z",
    "a\n\n b \n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key row row_no node score spans length ids digest count c0 first page".split()
)


def generate_words(seed: int, word_count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(word_count)]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that must not affect any operator."""
    return add_conflicting_columns(frame(spark, rows, "doc_id BIGINT, text STRING"))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sort_rows_null_safe(rows: Iterable[Iterable]) -> list[str]:
    """Return the rows as sorted ``repr`` strings, so rows containing nulls can be compared."""
    return sorted(repr(tuple(row)) for row in rows)
