"""Test the similarity operators against brute force. All inline texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from basketloom.operators.corpus import Corpus
from basketloom.operators.jaccard import find_similar_baskets_lsh, find_similar_baskets
from basketloom.operators.originality import count_borrowed_lines
from basketloom.operators.passages import find_common_passages, remove_common_lines
from basketloom.operators.score_matrix import ScoreMatrix
from basketloom.queries.similarity import renamed_copies
from basketloom.sources.submissions import PYTHON_EXTENSION, to_documents
from tests.brute_force import (
    make_arrow_table,
    make_basket_df,
    compute_cosine_scores,
    compute_folder_cosine_scores,
    frame,
    collect_as_dict,
    generate_near_duplicate_files,
    generate_skewed_baskets,
    collect_sorted_tuples,
)

FILES = generate_near_duplicate_files(seed=1)
SCORED_PAIR_COLUMNS = ("doc_a", "doc_b", "score")


def documents(spark, files):
    return to_documents(
        frame(spark, files.items(), "file_path STRING, file_text STRING"),
        PYTHON_EXTENSION,
    )


def filter_by_threshold(scores, threshold):
    return {pair: score for pair, score in scores.items() if score >= threshold - 1e-12}


def test_renamed_copies_matches_short_files_but_not_different_keywords(spark, tmp_path):
    files = {
        "imports.py": "import os\nimport sys\nimport json",
        "others.py": "del cache\nassert ready\nraise Stop",
        "original.py": "def area(width, height):\n    return width * height  # '#'",
        "renamed.py": "def size(across, down):\n\treturn across * down",
    }
    table = make_arrow_table(files.items(), "file_path STRING, file_text STRING")
    pq.write_table(table, tmp_path / "submission_files.parquet")
    copies_df = renamed_copies(spark, str(tmp_path))
    assert collect_sorted_tuples(copies_df, "path_a", "path_b") == [
        ("original.py", "renamed.py")
    ]


def test_renamed_copies_precision_against_grader_labels(spark, data_dir):
    detected_pairs = set(
        map(
            frozenset,
            collect_sorted_tuples(renamed_copies(spark, data_dir), "path_a", "path_b"),
        )
    )
    requests = (
        pq.read_table(f"{data_dir}/comparison_requests.parquet").drop_null().to_pylist()
    )
    labels = [
        row["copied"]
        for row in requests
        if {row["path_a"], row["path_b"]} in detected_pairs
    ]
    assert sum(labels) >= 0.9 * len(labels) > 5


def test_borrowed_lines_are_attributed_to_earliest_document_unless_same_owner(spark):
    rows = [
        ("first", 1, 1, "abcd"),
        ("tied", None, 1, "abc-xyz"),
        ("same owner", 1, 2, "abcd"),
        ("no owner", None, 3, "xyz"),
        ("both", 2, 4, "xyzbcd.abcd"),
        ("even", 2, 5, "xyz+abc"),
        ("short", 3, 0, "ab"),
    ]
    multiline_rows = [(*row[:3], " \r\n\n".join(row[3])) for row in rows] + [
        ("null", 4, 0, None)
    ]
    files_df = frame(
        spark, multiline_rows, "doc STRING, owner INT, written_at INT, text STRING"
    )
    assert {row[0]: row[1:] for row in count_borrowed_lines(files_df, 3).collect()} == {
        "first": (4, 0, 0, None),
        "tied": (7, 3, 1, "first"),
        "same owner": (4, 0, 0, None),
        "no owner": (3, 3, 1, "tied"),
        "both": (11, 10, 2, "first"),
        "even": (7, 6, 2, "first"),
        "short": (2, 0, 0, None),
        "null": (0, 0, 0, None),
    }


def test_all_pairs_nearest_and_outliers(spark, any_limits):
    files = FILES | {
        "alike/a.py": "same",
        "alike/b.py": "same",
        "void/a.py": "",
        "void/b.py": "?",
    }
    scores = compute_folder_cosine_scores(files)
    matrix = ScoreMatrix.of(Corpus.of(documents(spark, files), ["folder"]))
    assert collect_as_dict(matrix.all_pairs(), *SCORED_PAIR_COLUMNS) == pytest.approx(
        scores
    )

    symmetric_scores = scores | {(b, a): score for (a, b), score in scores.items()}
    nearest = {}
    for path in files:
        candidates = [
            (-round(s, 9), b)
            for (a, b), s in symmetric_scores.items()
            if a == path and s > 0
        ]
        nearest |= {
            (path, rank): b for rank, (_, b) in enumerate(sorted(candidates)[:2], 1)
        }
    assert collect_as_dict(matrix.nearest(2), "doc_a", "rank_no", "doc_b") == nearest

    outliers = {}
    for folder in ("x", "x/y"):
        folder_scores = {
            pair: s
            for pair, s in scores.items()
            if pair[0].rpartition("/")[0] == folder
        }
        mean = sum(folder_scores.values()) / len(folder_scores)
        stddev = (
            sum((s - mean) ** 2 for s in folder_scores.values()) / len(folder_scores)
        ) ** 0.5
        outliers |= filter_by_threshold(
            {pair: (s - mean) / stddev for pair, s in folder_scores.items()}, 1.5
        )
    assert collect_as_dict(
        matrix.outliers(1.5), "doc_a", "doc_b", "z_score"
    ) == pytest.approx(outliers)


def test_long_texts_are_not_truncated(spark):
    prefix = " ".join(f"w{i}" for i in range(9000))
    files = {"a.py": prefix, "b.py": prefix + " late" * 90, "c.py": "late"}
    matrix = ScoreMatrix.of(Corpus.of(documents(spark, files), ["folder"]))
    assert collect_as_dict(matrix.all_pairs(), *SCORED_PAIR_COLUMNS) == pytest.approx(
        compute_cosine_scores(files)
    )


def test_jaccard_joins(spark, any_limits):
    baskets = generate_skewed_baskets(seed=6)
    sets = {key: set(items) for key, items in baskets.items() if len(set(items)) >= 3}
    expected = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    df = make_basket_df(spark, baskets)
    assert collect_sorted_tuples(find_similar_baskets(df, Fraction(1, 2), 3)) == sorted(
        expected
    )

    lsh_pairs = set(
        collect_sorted_tuples(find_similar_baskets_lsh(df, Fraction(1, 2), 3))
    )
    assert {row for row in expected if row[3] == 1} <= lsh_pairs <= expected
    assert len(lsh_pairs) >= 0.9 * len(expected)


def test_passages_in_repetitive_files(spark, any_limits):
    rng = random.Random(2)
    choices = ["x = 1", "\tx = 1 \r", "X = 1", ""]
    files = {f"{n}.py": "\n".join(rng.choices(choices, k=30)) for n in range(4)}
    files |= {"same.py": "x = 1\n" * 12, "null.py": None}

    expected = []
    for path_a, path_b in permutations(files, 2):
        a, b = (
            [
                (n, s.strip())
                for n, s in enumerate((files[path] or "").split("\n"), 1)
                if s.strip()
            ]
            for path in (path_a, path_b)
        )
        matches = {
            (i, j) for i in range(len(a)) for j in range(len(b)) if a[i][1] == b[j][1]
        }
        for i, j in matches - {(i + 1, j + 1) for i, j in matches}:
            length = next(n for n in range(1, 99) if (i + n, j + n) not in matches)
            if length >= 3:
                expected.append((path_a, path_b, a[i][0], b[j][0], length))

    pairs_df = frame(spark, permutations(files, 2), "doc_a STRING, doc_b STRING")
    assert collect_sorted_tuples(
        find_common_passages(pairs_df, documents(spark, files), 3)
    ) == sorted(expected)


def test_removes_only_lines_common_to_most_files_in_folder(spark):
    files = {f"big/{n}.py": f" given\r\nown {n}" + "\nhalf" * (n < 3) for n in range(5)}
    files |= {"big/null.py": None, "small/a.py": "given", "small/b.py": "given"}
    stripped_df = remove_common_lines(
        documents(spark, files), ["folder"], min_holders=3
    )
    texts = collect_as_dict(
        stripped_df.withColumn("text", F.split("text", "\n")), "doc", "text"
    )
    assert len(texts) == len(files)
    assert texts["big/0.py"] == ("own 0", "half")
    assert texts["small/a.py"] == ("given",)
