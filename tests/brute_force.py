"""Brute-force reference implementations of the operators, and small test data generators."""

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.operators.baskets import Baskets


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting arrays to tuples."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def collect_as_dict(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping the leading columns to the last one, asserting keys are unique."""
    rows = collect_sorted_tuples(df, *columns)
    mapping = {(row[:-1] if len(row) > 2 else row[0]): row[-1] for row in rows}
    assert len(mapping) == len(rows)
    return mapping


def make_basket_df(
    spark: SparkSession, baskets: Mapping[str, Iterable[str]]
) -> DataFrame:
    rows = [(key, item) for key, items in baskets.items() for item in items]
    return frame(spark, rows, "basket_key STRING, item STRING")


def make_baskets(spark: SparkSession, baskets: Mapping[str, Iterable[str]]) -> Baskets:
    return Baskets.from_rows(make_basket_df(spark, baskets))


def generate_skewed_baskets(seed: int, count: int = 50) -> dict[str, list[str]]:
    """Generate baskets with duplicate items, one hot item and a few oversized baskets."""
    rng = random.Random(seed)
    items = ["bag", "100", "97", " 97", "é", "𝒳", "ｚ", "a", "b", "c", "d", "e"]
    weights = [8, 4, 3, 3, 2, 2, 2, 1, 1, 1, 1, 1]
    baskets = {
        f"b{n}": rng.choices(items, weights, k=rng.randint(1, 7)) for n in range(count)
    }
    baskets |= {f"long{n}": rng.sample(items, rng.randint(8, 9)) for n in range(5)}
    return baskets | {"everything": items * 3}


def supports(
    baskets: Iterable[Iterable[str]], min_support: float = 1
) -> dict[tuple, int]:
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(set(basket)) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def group_nodes_by_label(labels: Mapping) -> set[frozenset]:
    return {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(r"\w\w+", (text or "").lower()))


def compute_cosine_scores(texts: Mapping) -> dict[tuple, float]:
    """Compute pairwise TF-IDF cosine similarity, treating all texts as one corpus."""
    counts_by_doc = {name: count_terms(text) for name, text in texts.items()}
    doc_freqs = Counter(
        term for term_counts in counts_by_doc.values() for term in term_counts
    )
    vectors = {}
    for name, term_counts in counts_by_doc.items():
        tfidf = {
            t: n * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[t])))
            for t, n in term_counts.items()
        }
        vectors[name] = {
            term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
        }
    return {
        (a, b): sum(
            weight * vectors[b].get(term, 0) for term, weight in vectors[a].items()
        )
        for a, b in combinations(sorted(texts), 2)
    }


def compute_folder_cosine_scores(files: Mapping[str, str | None]) -> dict[tuple, float]:
    """Apply ``compute_cosine_scores`` to the Python files in each folder."""
    folders: dict[str, dict] = {}
    for path, text in files.items():
        if path.endswith(".py"):
            folders.setdefault(path.rpartition("/")[0], {})[path] = text
    return {
        pair: score
        for texts in folders.values()
        for pair, score in compute_cosine_scores(texts).items()
    }


def generate_near_duplicate_files(seed: int) -> dict[str, str | None]:
    """Generate exact and near duplicates of a few synthetic texts, plus files with no terms."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    weights = [1 / (rank + 1) for rank in range(60)]
    originals = [rng.choices(words, weights, k=rng.randint(5, 40)) for _ in range(4)]
    files: dict[str, str | None] = {}
    for i in range(36):
        tokens = [word for word in rng.choice(originals) if rng.random() > 0.1]
        tokens += rng.choices(words, k=rng.randint(0, 3))
        files[f"{rng.choice(['x', 'x', 'x/y'])}/f{i}.py"] = " ".join(tokens)
    files |= {f"x/copy{i}.py": " ".join(originals[0]) for i in range(8)}
    files |= {
        "x/loud.py": "\r\n".join(reversed(originals[0])).upper(),
        "top.py": "w1 w2",
    }
    return files | {
        "x/empty.py": "",
        "x/null.py": None,
        "x/a.py": "a + b",
        "x/b.py": "a + b",
    }
