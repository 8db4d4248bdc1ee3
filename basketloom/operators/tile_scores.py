"""Matrix multiplication kernel for all-pairs scoring of one document tile within a task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_TERMS_PER_MATMUL = 4096
RANK_DECIMALS = 9

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_tile(
    tile: pa.Table, passthrough_cols: list[str], top_k: int | None
) -> pa.Table:
    """Score all document pairs between two blocks, or within a single block.

    Returns ``passthrough_cols``, ``doc_a < doc_b`` and ``score`` for pairs scoring above the
    tile's ``floor``. If ``top_k`` is set, a pair must also rank in the top k for at least one of
    its documents, ordered by rounded score with ties broken by document.
    """
    tile = tile.sort_by("doc")
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)

    scores = _dot_products(tile, left, right)
    keep_mask = (scores > tile["floor"][0].as_py()) & (left[:, None] != right)
    if top_k is not None:
        sort_keys = np.where(keep_mask, -scores.round(RANK_DECIMALS), np.inf)
        top_k_mask = np.zeros_like(keep_mask)
        for keys, mask in ((sort_keys, top_k_mask), (sort_keys.T, top_k_mask.T)):
            np.put_along_axis(
                mask, keys.argsort(axis=1, kind="stable")[:, :top_k], True, axis=1
            )
        keep_mask &= top_k_mask

    rows, columns = np.nonzero(
        np.triu(keep_mask) if low_block == high_block else keep_mask
    )
    idx_a = np.minimum(left[rows], right[columns])
    idx_b = np.maximum(left[rows], right[columns])
    return pa.table(
        {
            **{name: tile[name].take(idx_a) for name in passthrough_cols},
            "doc_a": tile["doc"].take(idx_a),
            "doc_b": tile["doc"].take(idx_b),
            "score": scores[rows, columns],
        }
    )


def _dot_products(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute sparse dot products in dense chunks, skipping terms that occur only once."""
    term_lists = tile["terms"].combine_chunks()
    doc_idx = term_lists.value_parent_indices().to_numpy()
    weights = tile["weights"].combine_chunks().flatten().to_numpy()
    _, term_ids, doc_freqs = np.unique(
        term_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    col_idx = np.where(doc_freqs > 1, np.cumsum(doc_freqs > 1) - 1, -1)[term_ids]
    num_terms = col_idx.max(initial=-1) + 1

    scores = np.zeros((len(left), len(right)))
    for start in range(0, num_terms, _TERMS_PER_MATMUL):
        dense_chunk = np.zeros(
            (tile.num_rows, min(_TERMS_PER_MATMUL, num_terms - start))
        )
        in_chunk = (col_idx >= start) & (col_idx < start + _TERMS_PER_MATMUL)
        dense_chunk[doc_idx[in_chunk], col_idx[in_chunk] - start] = weights[in_chunk]
        scores += dense_chunk[left] @ dense_chunk[right].T
    return scores
