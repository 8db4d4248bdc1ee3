"""Test the vertically partitioned Jaccard join against an all-pairs comparison of shingle sets."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from basketloom.llm import jaccard_join
from basketloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from tests.brute_force import find_connected_components, collect_as_dict
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows_null_safe,
    documents,
    generate_words,
)


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [f"e{rng.randrange(4)}"]
    return words


def generate_corpus():
    """Generate near-duplicates around each threshold, chained sliding windows, and edge cases."""
    rng = random.Random(1)
    originals = [
        generate_words(seed, size, 40) for seed, size in enumerate([12, 30, 80, 200])
    ]
    texts = [apply_random_edits(rng.choice(originals), rng, n % 5) for n in range(120)]
    texts += [generate_words(9, 200)[start : start + 100] for start in range(0, 60, 4)]
    long_doc = generate_words(10, 60_000)
    texts += [long_doc, long_doc[:-50], long_doc[:45_000] + generate_words(11, 15_000)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2, "two WORDS"]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    num_shingles = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(
        tuple(words[start : start + width]) for start in range(num_shingles)
    )


def brute_force_clusters(rows, width, threshold):
    shingles = [shingle_set(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    for component in find_connected_components([*edges, *zip(range(len(rows)))]):
        component_id = min(
            {rows[index][0] for index in component} - {None}, default=None
        )
        yield from (
            (rows[index][0], len(shingles[index]), component_id) for index in component
        )


def assert_clusters_match_reference(spark, rows, width, threshold):
    actual_df = jaccard_groups(documents(spark, rows), width, threshold).drop(
        "row_key", "is_first"
    )
    assert sort_rows_null_safe(actual_df.collect()) == sort_rows_null_safe(
        brute_force_clusters(rows, width, threshold)
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, Fraction(9, 10)), (1, Fraction(3, 4))]
)
def test_clusters_match_brute_force_connected_components(spark, width, threshold):
    assert_clusters_match_reference(spark, generate_corpus(), width, threshold)


def test_clustering_handles_hot_keys_and_null_or_duplicate_ids(spark, tiny_limits):
    rows = [row for row in generate_corpus() if len(row[1] or "") < 150]
    rows += [
        (None, rows[0][1]),
        (None, "nobody has this"),
        (rows[1][0], rows[2][1]),
        rows[3],
    ]
    assert_clusters_match_reference(spark, rows, 5, Fraction(3, 5))


def test_links_list_all_similar_pairs_of_distinct_sets_with_scores(spark, any_limits):
    rows = [row for row in generate_corpus() if len(row[1] or "") < 1000]
    shingles = {doc_id: shingle_set(text, 3) for doc_id, text in rows}
    canonical_ids = {
        n: (
            min(m for m in shingles if shingles[m] == doc_shingles)
            if doc_shingles
            else n
        )
        for n, doc_shingles in shingles.items()
    }
    expected = [
        (a, b, overlap, overlap / len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(set(canonical_ids.values())), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 4 * overlap >= 3 * len(shingles[a] | shingles[b])
    ]
    members_df, pairs_df = jaccard_links(documents(spark, rows), 3, Fraction(3, 4))
    actual = pairs_df.select(
        "key_a.doc_id", "key_b.doc_id", "overlap", "jaccard"
    ).collect()
    assert len(expected) > 100 and sort_rows_null_safe(actual) == sort_rows_null_safe(
        expected
    )
    assert (
        dict(members_df.select("doc_id", "first_key.doc_id").collect()) == canonical_ids
    )


def test_links_handle_duplicate_rows_null_ids_and_empty_input(spark):
    text = " ".join(generate_words(1, 24))
    rows = [(2, text), (2, text), (None, f"{text} more"), (None, None)]
    members_df, pairs_df = jaccard_links(documents(spark, rows))
    assert members_df.count() == len(rows)
    assert pairs_df.select("key_a.doc_id", "key_b.doc_id", "overlap").collect() == [
        (2, None, 20)
    ]
    assert [df.count() for df in jaccard_links(documents(spark, []))] == [0, 0]


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words(1, 102)
    rows = [(1, " ".join(words)), (2, " ".join(words[:92])), (3, " ".join(words[11:]))]
    clusters_df = jaccard_groups(documents(spark, rows), 3, Fraction(9, 10))
    assert collect_as_dict(clusters_df, "doc_id", "component_id") == {1: 1, 2: 1, 3: 3}


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verify
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("node_a", "node_b").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    words = generate_words(1, 150)
    rows = [
        (n, " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    component_ids = collect_as_dict(
        jaccard_groups(documents(spark, rows)), "doc_id", "component_id"
    )
    assert component_ids == dict.fromkeys(range(3000), 0)
    assert sum(candidate_counts) < 20 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 100))
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
        (6, "x"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sort_rows_null_safe(
        row[:2] for row in deduplicated_df.collect()
    ) == sort_rows_null_safe([(2, text), *rows[4:]])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold above 0"):
        jaccard_groups(documents(spark, []), threshold=Fraction(0))
