"""Test the linear-chain CRF against brute force, and the quality classifier on held-out texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from basketloom.llm.chain_crf import forward_backward
from basketloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.brute_force import frame, collect_as_dict
from tests.llm.samples import EDGE_CASE_TEXTS, sort_rows_null_safe, documents

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_line(rng, is_high_quality):
    """Generate a sentence of random words, or a deliberately low-quality variant of it."""
    num_words = rng.randint(8, 30)
    words = [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    noisy_variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * num_words),
    ]
    return (
        " ".join(words).capitalize() + "."
        if is_high_quality
        else rng.choice(noisy_variants)
    )


def generate_text(seed, *line_labels):
    rng = random.Random(seed)
    return "\n".join(generate_line(rng, label) for label in line_labels)


@pytest.fixture(scope="module")
def model(spark):
    """Fit on high- and low-quality texts; some of the latter start or end with a clean line."""
    label_patterns = [
        [1, 1, 1],
        [1],
        [1] * 6,
        [0, 0],
        [0],
        [1] + [0] * 5,
        [0] * 5 + [1],
    ]
    rows = [(n, generate_text(n, *label_patterns[n % 7])) for n in range(350)] + [
        (350, None),
        (None, "x"),
    ]
    labels = [(n, min(label_patterns[n % 7])) for n in range(351)]
    labels += [(0, 1), (1, None), (None, 0), (999, 0)]
    return fit_quality_model(documents(spark, rows), frame(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = np.array([1, 7, 2, 9])
    scores = np.random.default_rng(1).normal(0, 3, lengths.sum())
    expected = []
    for chain in np.split(scores, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        agreements = np.array(
            [sum(a == b for a, b in pairwise(labels)) for labels in labellings]
        )
        weights = np.exp(labellings @ chain + coupling * agreements)
        expected += list(weights @ labellings / weights.sum())
    assert forward_backward(scores, lengths, coupling) == pytest.approx(expected)


def test_marginals_are_numerically_stable_for_long_chains_and_extreme_scores():
    scores = np.tile([1e6, -1e6], 100_000)
    marginals = forward_backward(scores, np.array([len(scores)]), 5.0)
    assert marginals == pytest.approx(1.0 * (scores > 0))


def test_classifies_held_out_texts(spark, model):
    rows = [(n, generate_text(n, *[n % 2] * (1 + n % 5))) for n in range(1000, 1200)]
    scores = collect_as_dict(
        score_quality(documents(spark, rows), model), "doc_id", "score"
    )
    assert all((score >= 0.7) == doc_id % 2 for doc_id, score in scores.items())


def test_long_document_score_is_length_weighted_mean_of_all_line_scores(spark, model):
    line_labels = [1] * 5000 + [0] * 10_000
    text = generate_text(1, *line_labels)
    row = score_quality(documents(spark, [(1, text)]), model).first()
    assert np.mean(np.round(row.line_scores) == line_labels) > 0.99
    lengths = list(map(len, text.split("\n")))
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_cases_and_drops_blank_documents(spark, model):
    clean_text = generate_text(1, 1, 1)
    input_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, clean_text),
            (9, clean_text),
            (9, clean_text),
        ],
    )
    scores = [row.score for row in score_quality(input_df, model).collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_low_quality(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert sort_rows_null_safe(filtered_df.collect()) == sort_rows_null_safe(
        row for row, s in zip(input_df.collect(), scores) if s >= 0.7
    )
    assert min(scores[-3:]) >= 0.7


def test_empty_training_set_gives_neutral_line_scores(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), frame(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, []), untrained_model).collect() == []
    assert score_quality(documents(spark, [(1, None)]), untrained_model).first() == (
        1,
        0.0,
        [],
    )
    assert score_quality(documents(spark, [(1, "a\nb")]), untrained_model).first() == (
        1,
        0.5,
        [0.5, 0.5],
    )
