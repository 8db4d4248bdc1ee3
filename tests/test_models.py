"""Test the models on held-out data, synthetic data and inputs too small to train on."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from basketloom.models.communities import find_communities
from basketloom.models.copy_classifier import copy_features, copy_probabilities
from basketloom.models.item_vectors import learn_item_vectors
from basketloom.models.segments import segment_customers
from basketloom.operators.corpus import Corpus
from basketloom.queries import learning
from basketloom.queries.inputs_sql import REVIEWS, TILL, frequent_itemsets_ctes
from tests.brute_force import (
    make_basket_df,
    frame,
    group_nodes_by_label,
    collect_as_dict,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql


def test_recommender_beats_popularity_baseline_on_held_out_reviews(spark, data_dir):
    sql = f"WITH {REVIEWS} SELECT basket_key, item, loaded_at < '2024-01-01' AS known FROM reviews"
    train, holdout = {}, {}
    for row in run_sql(sql, data_dir).to_pylist():
        (train if row["known"] else holdout).setdefault(row["basket_key"], set()).add(
            row["item"]
        )
    user_counts = Counter(business for basket in train.values() for business in basket)
    popular = sorted(
        user_counts, key=lambda business: (-user_counts[business], business)
    )

    recommendations = {}
    for user, _, business, score in collect_sorted_tuples(
        learning.business_recommender(spark, data_dir)
    ):
        recommendations.setdefault(user, {})[business] = score
    assert recommendations.keys() == train.keys()
    for user, scores in recommendations.items():
        assert len(scores.keys() & (user_counts.keys() - train[user])) == 10
        assert list(scores.values()) == sorted(scores.values(), reverse=True)

    eval_users = train.keys() & holdout.keys()
    hits = sum(
        bool(holdout[user] & recommendations[user].keys()) for user in eval_users
    )
    baseline_hits = sum(
        bool(
            holdout[user].intersection(
                [b for b in popular if b not in train[user]][:10]
            )
        )
        for user in eval_users
    )
    assert hits >= 1.5 * baseline_hits > 0


def test_copy_classifier_auc_on_held_out_labels(spark, data_dir):
    rows = learning.copy_classifier(spark, data_dir).collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(row.predicted == (row.probability >= 0.5) for row in rows)
    positives, negatives = (
        [r.probability for r in rows if r.copied is label] for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 30
    assert np.mean(np.subtract.outer(positives, negatives) > 0) >= 0.8


def test_copy_features_are_symmetric_and_detect_renamed_copies(spark):
    # Synthetic programs.
    texts = {
        "a": "aa = 1\nif aa:\n  bb(aa)",
        "b": "cc = 1\nif cc:\n  dd(cc)",
        "null": None,
    }
    corpus = Corpus.of(frame(spark, texts.items(), "doc STRING, text STRING"))
    requests = [(1, "a", "b", True), (2, "b", "a", None), (3, "a", "null", True)]
    requests += [(4, "a", None, False)]
    schema = "request_id BIGINT, path_a STRING, path_b STRING, copied BOOLEAN"
    features_df = copy_features(frame(spark, requests, schema), corpus)

    features = collect_as_dict(features_df, "request_id", "features")
    assert features[1] == features[2]
    assert features[1][0] < 0.5 < 0.999 < features[1][1]
    assert features[3] == (0, 0)
    assert (
        collect_sorted_tuples(
            copy_probabilities(features_df, features_df), "probability"
        )
        == [(0.5,)] * 3
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, data_dir):
    sql = """SELECT customer_id, product_subclass[:2] AS division, count(*) AS n
             FROM retail_transactions WHERE customer_id <> '' AND division <> '' GROUP BY ALL"""
    purchases_pdf = run_sql(sql, data_dir).to_pandas()
    counts = purchases_pdf.pivot(
        index="customer_id", columns="division", values="n"
    ).fillna(0)
    counts = counts[counts.sum(axis=1) > 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        learning.customer_segments(spark, data_dir).toPandas().set_index("customer_id")
    )
    result = result.sort_index()
    assert result.row_count.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert distances[range(len(result)), result.segment] == pytest.approx(
        result.centre_distance
    )
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (result.centre_distance**2).sum() <= 0.6 * total_sum_of_squares


def test_itemsets_are_mined_per_segment(spark, data_dir):
    members = collect_sorted_tuples(
        learning.customer_segments(spark, data_dir), "customer_id", "segment"
    )
    sql = f"""WITH RECURSIVE {TILL},
        members(customer_id, segment) AS (VALUES {", ".join(map(str, members))}),
        {frequent_itemsets_ctes("till JOIN members USING (customer_id)", 50, "segment")}
        SELECT grp AS segment, itemset, k, support FROM frequent"""
    assert_same_rows(learning.segment_itemsets(spark, data_dir), run_sql(sql, data_dir))


def test_fewer_profiles_than_segments(spark):
    rows = [
        ("a", "10"),
        ("a", "10"),
        ("b", "10"),
        ("b", "10"),
        ("b", "10"),
        ("rare", "20"),
    ]
    purchases_df = frame(spark, rows, "customer_id STRING, division STRING")
    assert collect_sorted_tuples(segment_customers(purchases_df, 6, 1)) == [
        ("a", 2, 0, 0.0),
        ("b", 3, 0, 0.0),
    ]
    assert segment_customers(purchases_df, 6, 5).collect() == []


def test_substitutes_have_similar_vectors_without_cooccurrence(spark):
    rng = random.Random(1)
    baskets = {"alone": ["loner"]}
    for i in range(300):
        aisle = i % 6
        staples = rng.sample([f"{aisle} staple {n}" for n in range(8)], 3)
        baskets[f"b{i}"] = ["bag", *staples, f"{aisle} brand {rng.randrange(10)}"]
    vectors = collect_as_dict(
        learn_item_vectors(make_basket_df(spark, baskets)), "item", "vector"
    )

    assert all(math.hypot(*vector) == pytest.approx(1) for vector in vectors.values())
    brands = [item for item in vectors if "brand" in item]
    for brand in brands:
        nearest = max(
            set(brands) - {brand}, key=lambda b: np.dot(vectors[b], vectors[brand])
        )
        assert nearest[0] == brand[0]


def test_rare_product_vectors_cluster_by_division_without_labels(spark, data_dir):
    sql = f"WITH {TILL} SELECT item, mode(product_subclass[:2]) AS division FROM till GROUP BY item"
    products = learning.product_vectors(spark, data_dir).toPandas()
    products = products.merge(run_sql(sql, data_dir).to_pandas(), how="right")
    vectors = np.stack(products.vector)
    divisions = products.division.to_numpy()
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    random_baseline = (products.division.value_counts(normalize=True) ** 2).sum()
    assert (
        np.mean((divisions[nearest] == divisions)[products.support < 50])
        > 3 * random_baseline
    )


def test_planted_communities_are_recovered(spark):
    rng = random.Random(2)
    edges = {
        (f"{community}-{user}", f"{community}-{business}")
        for community in range(4)
        for user in range(20)
        for business in rng.sample(range(10), 6)
    } | {(f"{community}-0", f"{(community + 1) % 4}-0") for community in range(4)}
    members_df = find_communities(
        frame(spark, edges, "member_a STRING, member_b STRING")
    )
    labels = collect_as_dict(members_df, "side", "member", "community")
    assert group_nodes_by_label(labels) == group_nodes_by_label(
        {node: node[1][0] for node in labels}
    )
    assert len(labels) == 120


def test_review_communities_have_high_coverage_and_modularity(spark, data_dir):
    # Modularity is below 1 - 1/k for k communities, so use the larger dataset, which has more.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    edges = run_sql(f"WITH {REVIEWS} SELECT * FROM reviews", data_dir).to_pylist()
    members = learning.review_communities(spark, data_dir).collect()
    labels = {(row.side, row.member_id): row.community_id for row in members}
    internal_edge_count = sum(
        labels["user", e["basket_key"]] == labels["business", e["item"]] for e in edges
    )
    assert sum(row.inside_degree for row in members) == 2 * internal_edge_count
    assert sum(row.degree for row in members) == 2 * len(edges)
    assert internal_edge_count > 0.7 * len(edges)
    assert max(Counter(labels.values()).values()) < len(members) / 2
    volumes = Counter()
    for row in members:
        volumes[row.community_id] += row.degree / (2 * len(edges))
    modularity = internal_edge_count / len(edges) - sum(
        volume**2 for volume in volumes.values()
    )
    assert modularity > 0.8
