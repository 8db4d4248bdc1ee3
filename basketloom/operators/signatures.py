"""Weighted MinHash signatures of term vectors, computed within a Spark task."""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SIGNATURE_SCHEMA = "text_no BIGINT, terms ARRAY<STRUCT<term_no: BIGINT, weight: DOUBLE>>, buckets ARRAY<BIGINT>"
_MISS_RATE_AT_THRESHOLD = 0.1
_MIN_HASHES_PER_BAND = 3
# Approximate factor by which each extra hash in a band reduces collisions of low-similarity texts.
_COLLISION_REDUCTION_PER_HASH = 16
_MAX_BANDS = 1024

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def choose_band_layout(text_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for a corpus of this size.

    Hashes per band grow logarithmically with the corpus, which keeps chance collisions per text
    roughly constant. The band count gives 90% recall for pairs exactly at the threshold, whose
    hashes collide about as often as those of two equal-sized sets with that overlap. Hashes per
    band are reduced if this would require more than 1,024 bands.
    """
    collision_prob = min(threshold / (2 - threshold), 0.9)
    max_hashes = max(
        _MIN_HASHES_PER_BAND,
        math.ceil(math.log(text_count + 1, _COLLISION_REDUCTION_PER_HASH)) + 1,
    )
    for hashes_per_band in range(max_hashes, 0, -1):
        band_count = math.ceil(
            math.log(_MISS_RATE_AT_THRESHOLD)
            / math.log1p(-(collision_prob**hashes_per_band))
        )
        if band_count <= _MAX_BANDS:
            break
    return band_count, hashes_per_band


def compute_signatures(
    batches: Iterable[pa.RecordBatch], band_count: int, hashes_per_band: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add ``buckets``, one per band, to rows with non-empty ``terms`` of ``(term_no, weight)``.

    Each MinHash selects the term with the smallest exponential variate, using its squared weight
    as the rate. A term's underlying uniform value is the same in all texts.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**63, size=(band_count, hashes_per_band), dtype=np.uint64
    )
    for batch in filter(len, batches):
        term_ids, weights = (
            field.to_numpy() for field in batch["terms"].flatten().flatten()
        )
        term_ids = term_ids.view(np.uint64)
        inverse_rates = (1 / weights**2).astype(np.float32)
        lengths = batch["terms"].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        buckets = np.zeros((batch.num_rows, band_count), np.uint64)
        for (band, _), multiplier in np.ndenumerate(2 * multipliers + 1):
            hashes = term_ids * multiplier
            uniform = ((hashes >> 41).astype(np.int32).astype(np.float32) + 0.5) / 2**23
            variates = -np.log(uniform) * inverse_rates
            is_min = variates == np.repeat(
                np.minimum.reduceat(variates, starts), lengths
            )
            buckets[:, band] += np.add.reduceat(hashes * is_min, starts)
        offsets = np.arange(0, buckets.size + 1, band_count, dtype=np.int32)
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))
        yield batch.append_column("buckets", bucket_lists)
