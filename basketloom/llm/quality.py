"""Document quality scoring with a linear-chain CRF that labels each line as good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines.
A document's score is the expected fraction of its characters that belong to good lines.
The model is trained on document-level labels. Scoring is row-local and requires no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.batches import with_arrow_columns
from basketloom.llm.chain_crf import ChainCrf, Chains, fit_chain_crf
from basketloom.llm.columns import text_of
from basketloom.llm.line_features import LINE_FEATURE_COUNT, extract_line_features
from basketloom.llm.ragged import Ragged, to_ragged

MIN_SCORE = 0.7

# A line's feature vector holds its own features (excluding length) and those of both neighbours,
# plus a missing-value indicator for each neighbour.
_FEATURE_COUNT = 3 * LINE_FEATURE_COUNT - 1
_BYTES_PER_LINE = 4 * LINE_FEATURE_COUNT


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_lines: int = 300,
) -> ChainCrf:
    """Train the model on ``documents`` with a ``quality`` in ``labels`` (1 for good, 0 for bad).

    Samples at most ``max_documents`` labelled documents by a hash of their ids. Documents with no
    lines or more than ``max_lines`` are excluded, which limits the sample to about 70 MB of
    features by default. Null ids and labels are ignored, and multiple labels for one id are
    averaged. With no training examples, the model assigns every line a probability of 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .orderBy(sample_order)
        .limit(max_documents)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_arrow_columns(
            texts, _pack_line_features, [text_of()], "lines BINARY", drop=["text"]
        )
        .where(F.length("lines").between(1, max_lines * _BYTES_PER_LINE))
        .orderBy(*sample_order, "lines")
        .limit(max_documents)
        .toArrow()
    )
    if not examples.num_rows:
        return ChainCrf(np.zeros(_FEATURE_COUNT), 0.0, 0.0)
    values, offsets = to_ragged(examples["lines"], "f4")
    chains = _build_chains(
        values.reshape(-1, LINE_FEATURE_COUNT), offsets // LINE_FEATURE_COUNT
    )
    return fit_chain_crf(chains, examples["target"].to_numpy())


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``(doc_id, score, line_scores)`` for each row, based only on its full ``text``.

    ``line_scores`` holds the probability that each non-blank line is good, and ``score`` is their
    length-weighted mean. A null, empty or blank text has no lines and scores 0.
    """
    schema = "score DOUBLE, line_scores ARRAY<DOUBLE>"
    texts = documents.select("doc_id", "text")
    return with_arrow_columns(
        texts, partial(_score_texts, model), [text_of()], schema, drop=["text"]
    )


def drop_low_quality(
    documents: DataFrame, model: ChainCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all input columns."""
    scored = with_arrow_columns(
        documents.select(F.struct("*").alias("row")),
        lambda texts: _score_texts(model, texts)[:1],
        [text_of("row.text")],
        "score DOUBLE",
    )
    return scored.where(F.col("score") >= min_score).select("row.*")


def _pack_line_features(texts: pa.Array) -> list[pa.Array]:
    line_features, offsets = extract_line_features(texts)
    return [Ragged(line_features.ravel(), offsets * LINE_FEATURE_COUNT).to_binary()]


def _build_chains(line_features: np.ndarray, offsets: np.ndarray) -> Chains:
    current = line_features[:, 1:].astype(float)
    features = [current]
    for shift, boundaries in ((1, offsets[:-1]), (-1, offsets[1:] - 1)):
        neighbour = np.column_stack(
            [np.roll(current, shift, axis=0), np.zeros(len(current))]
        )
        neighbour[boundaries] = np.column_stack(
            [current[boundaries], np.ones(len(boundaries))]
        )
        features.append(neighbour)
    return Chains(np.hstack(features), line_features[:, 0].astype(float), offsets)


def _score_texts(model: ChainCrf, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines = extract_line_features(texts)
    chains = _build_chains(lines.values, np.unique(lines.offsets))
    marginals = model.marginals(chains)
    scores = np.zeros(len(texts))
    scores[lines.lengths > 0] = np.clip(chains.sum(chains.shares() * marginals), 0, 1)
    return scores, Ragged(marginals, lines.offsets).to_lists()
