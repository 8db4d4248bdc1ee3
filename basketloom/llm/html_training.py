"""Train the HTML extractor's block classifier on pages with ground-truth main text.

Executors label the blocks of all pages and count them by feature vector. Six features are binary
and two are rounded to one decimal place, so the aggregate has fewer than 22,000 rows regardless of
the number of pages. A logistic regression is fitted to these counts.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.batches import with_arrow_columns
from basketloom.llm.columns import text_of
from basketloom.llm.html_blocks import parse_page
from basketloom.llm.html_extraction import Weights, block_features

_MOST_STEPS, _SETTLED = 200, 1e-6


def fit_block_weights(
    examples: DataFrame, prior: Weights = Weights(), prior_strength: float = 0.1
) -> Weights:
    """Fit weights for ``extract_main_text`` from rows of ``html`` and ground-truth ``text``.

    A block is labelled as content if all its word unigrams and bigrams appear in that text. The
    weights are regularized towards ``prior``, whose edge costs are kept unchanged. Rows with null
    text are ignored, empty text marks a page as all boilerplate, and rows are not deduplicated.
    Returns ``prior`` if there are no blocks.
    """
    if prior_strength <= 0:
        raise ValueError(f"the prior's strength must be above 0, not {prior_strength}")

    def label_blocks(pages: pa.Array, texts: pa.Array) -> list[list]:
        return [
            list(map(list, map(_labelled_blocks, pages.to_pylist(), texts.to_pylist())))
        ]

    train_df = examples.where(F.col("text").isNotNull())
    schema = "blocks ARRAY<STRUCT<features: ARRAY<DOUBLE>, is_content: BOOLEAN>>"
    counts = (
        with_arrow_columns(
            train_df,
            label_blocks,
            [text_of("html"), text_of()],
            schema,
            drop=train_df.columns,
        )
        .select(F.inline("blocks"))
        .groupBy("features")
        .agg(F.count("*").alias("blocks"), F.count_if("is_content").alias("content"))
        .orderBy("features")
        .toArrow()
    )
    if not counts.num_rows:
        return prior
    columns = (np.array(column.to_pylist()) for column in counts.columns)
    coefficients = _fit_logistic_regression(
        *columns, np.array(prior.per_feature), prior_strength
    )
    return Weights(*coefficients.tolist(), prior.adjacency, prior.tree_proximity)


def _labelled_blocks(page: str, text: str) -> Iterator[tuple[list[float], bool]]:
    def get_ngrams(passage: str) -> set:
        words = passage.split()
        return {*words, *pairwise(words)}

    parsed = parse_page(page)
    true_ngrams = get_ngrams(text)
    for block, features in zip(parsed.blocks, block_features(parsed)):
        yield [round(float(value), 1) for value in features], get_ngrams(
            block.text
        ) <= true_ngrams


def _fit_logistic_regression(
    features: np.ndarray,
    totals: np.ndarray,
    positives: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit by damped Newton's method, capping log-odds changes at 1 per step to avoid divergence."""
    weights = prior.astype(float)
    for _ in range(_MOST_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (totals * probs - positives) + prior_strength * (
            weights - prior
        )
        hessian = features.T * (totals * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + prior_strength * np.eye(len(prior)), gradient)
        max_logit_change = np.abs(features @ step).max()
        weights -= step / max(max_logit_change, 1)
        if max_logit_change < _SETTLED:
            break
    return weights
