"""Test that item vectors are shuffled once per block of baskets, using synthetic baskets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketloom.models import item_vectors
from basketloom.plans.limits import TASK_CELLS
from tests.brute_force import make_basket_df, collect_as_dict, generate_skewed_baskets


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_vectors_match_dense_matrix_reference(spark, any_limits):
    baskets = generate_skewed_baskets(seed=3) | {"alone": ["single"]}
    baskets_df = make_basket_df(spark, baskets | {None: ["a", "b"]})
    sign_cols = (
        F.xxhash64("item", F.lit(0), F.lit(f"x{n}")).bitwiseAND(2) - 1.0
        for n in range(8)
    )
    initial_vectors = collect_as_dict(
        baskets_df.select("item", F.array(*sign_cols).alias("signs")).distinct()
    )
    incidence = np.array(
        [[item in basket for item in initial_vectors] for basket in baskets.values()],
        float,
    )
    supports = incidence.sum(axis=0) + np.isin(list(initial_vectors), ["a", "b"])
    cooccurrence = incidence.T @ (
        incidence / np.sqrt(incidence.sum(axis=1, keepdims=True))
    )
    np.fill_diagonal(cooccurrence, 1e-3)
    expected = l2_normalize(np.array(list(initial_vectors.values())))
    for _ in range(2):
        propagated = l2_normalize(
            cooccurrence @ (expected / np.sqrt(supports)[:, None])
        )
        expected = l2_normalize(
            propagated - propagated.sum(axis=0) / (len(propagated) + 1)
        )

    actual = collect_as_dict(
        item_vectors.learn_item_vectors(baskets_df, dimensions=8), "item", "vector"
    )
    assert list(actual) == list(initial_vectors)
    assert np.array(list(actual.values())) == pytest.approx(expected, abs=1e-10)


def test_vectors_are_replicated_to_few_blocks_rather_than_per_basket(
    spark, monkeypatch
):
    rng = random.Random(4)
    baskets = {
        f"b{basket_id}": [
            f"shop {basket_id % 60} item {n}" for n in rng.sample(range(20), 5)
        ]
        for basket_id in range(3000)
    }
    replication_stats = []
    original_block_items = item_vectors.block_items

    def spy_block_items(blocks_df):
        replication_stats.append(
            (blocks_df.count(), original_block_items(blocks_df).count())
        )
        return original_block_items(blocks_df)

    monkeypatch.setattr(item_vectors, "block_items", spy_block_items)
    spark.conf.set(TASK_CELLS.setting, 4000)
    try:
        vectors_df = item_vectors.learn_item_vectors(
            make_basket_df(spark, baskets), 8, passes=1
        )
    finally:
        spark.conf.unset(TASK_CELLS.setting)
    [(block_count, vector_copy_count)] = replication_stats
    assert vectors_df.count() == 1200
    assert block_count >= 8 and vector_copy_count < 1.5 * 1200
