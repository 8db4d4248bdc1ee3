"""Shingle sets of near-duplicate candidates, sorted in a global order with the rarest first.

Counting is partitioned vertically: the hash space is split into ranges, and each range is counted
in its own task. Rows hold packed arrays and are pre-aggregated before the shuffle, so a shingle
that occurs in every document is shuffled once per block of documents, not once per document.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.exact import ceil_fraction_of
from basketloom.llm.batches import slice_batches, with_arrow_columns
from basketloom.llm.columns import row_key, text_of
from basketloom.llm.ragged import Ragged, to_ragged, run_offsets
from basketloom.llm.words import WHITE_SPACE, shingles, split_words
from basketloom.plans.limits import TASK_CELLS, broadcast_if_small, task_count
from basketloom.plans.scratch import store, store_with_metrics
from basketloom.plans.skew import KeyCounts

# A shingle's sort key is its frequency band followed by this many hash bits.
HASH_BITS = 58
_MAX_BAND = 31
# Screening scans this fraction of the hash space on top of the allowed mismatch, 1 - threshold.
_SCREENING_MARGIN = Fraction(3, 20)
_MULTIPLE_OWNERS = -1
# Sorting needs several arrays, so each shingle uses multiple cells of a task's budget.
_CELLS_PER_SHINGLE = 8


def screen_documents(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``(row_key, n_shingles, node, first_key, may_link)`` for each row.

    Rows with the same non-empty shingle set share a ``node`` and ``first_key``, their minimum key.
    ``may_link`` flags one representative row per node, unless so many of its shingles in the
    leading hash ranges are unique to its set that it cannot meet the threshold.
    """
    hash_cutoff = int(min(1, 1 - threshold + _SCREENING_MARGIN) * 2**HASH_BITS)
    summaries = with_arrow_columns(
        _keyed_texts(documents),
        partial(_summarise_shingle_sets, width, hash_cutoff),
        [F.col("text")],
        "n_shingles BIGINT, digest BINARY, head BINARY",
        drop=["text"],
    )
    summaries, metrics = store_with_metrics(
        summaries.withColumn("row_no", F.monotonically_increasing_id()),
        head_bytes=F.zeroifnull(F.sum(F.length("head"))),
    )
    members, duplicate_count = _group_identical_sets(summaries.drop("head"))
    duplicates = members.where(F.col("row_no") != F.col("node")).select("row_no")

    span = math.ceil(hash_cutoff / _group_count(summaries, metrics["head_bytes"] // 8))
    unique_shingle_counts = (
        summaries.join(
            broadcast_if_small(duplicates, duplicate_count), "row_no", "left_anti"
        )
        .select("row_no", "head")
        .mapInArrow(
            partial(_build_owner_cells, span),
            "part BIGINT, shingles BINARY, owners BINARY",
        )
        .groupBy("part")
        .applyInArrow(_unique_shingle_owners, "row_no BIGINT")
        .groupBy("row_no")
        .count()
    )
    size = F.col("n_shingles")
    can_meet_threshold = size - F.zeroifnull("count") >= ceil_fraction_of(
        size, threshold
    )
    may_link = (F.col("row_no") == F.col("node")) & (size > 0) & can_meet_threshold
    return members.join(unique_shingle_counts, "row_no", "left").select(
        "row_key", size, "node", "first_key", may_link.alias("may_link")
    )


def ordered_sets(
    documents: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize ``(node, size, segments)`` for the candidate sets with enough shared shingles.

    Shingles are ordered globally by frequency band (log2 of the number of sets containing them,
    rounded up), then by hash. Each band is one fragment, and a segment holds a set's sorted
    shingles in one fragment. Shingles unique to one set are omitted but still count in ``size``.
    """
    candidates = members.where("may_link")
    n_sets, n_shingles = candidates.agg(
        F.count("*"), F.zeroifnull(F.sum("n_shingles"))
    ).first()
    n_groups = _group_count(members, n_shingles)
    blocks = (
        _keyed_texts(documents)
        .join(
            broadcast_if_small(candidates.select("row_key", "node"), n_sets), "row_key"
        )
        .select(
            F.pmod(F.xxhash64("node"), F.lit(n_groups)).alias("block"), "node", "text"
        )
        .distinct()
        .groupBy("block")
    )
    bands = (
        blocks.applyInArrow(
            lambda block: _build_count_cells(
                block, width, math.ceil(2**HASH_BITS / n_groups)
            ),
            "part BIGINT, shingles BINARY, counts BINARY, block BIGINT",
        )
        .groupBy("part")
        .applyInArrow(_frequency_bands, "block BIGINT, part BIGINT, bands BINARY")
    )
    return store(
        blocks.cogroup(bands.groupBy("block")).applyInArrow(
            lambda block, cells: _build_segments(block, cells, width, threshold),
            "node BIGINT, size BIGINT, segments ARRAY<ARRAY<BIGINT>>",
        )
    )


def _keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("row_key"), text_of().alias("text"))


def _group_count(df: DataFrame, shingle_count: int) -> int:
    return task_count(df, shingle_count * _CELLS_PER_SHINGLE, TASK_CELLS.of(df))


def _group_identical_sets(summaries: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized rows with ``node`` and ``first_key``, and the duplicate row count."""
    digest_groups = summaries.groupBy("digest").agg(
        F.count("*").alias("rows"),
        F.min("row_no").alias("node"),
        F.min("row_key").alias("first_key"),
    )
    duplicate_groups = KeyCounts.of(
        digest_groups.where(F.col("rows") > 1), ["digest"], "rows"
    )
    has_duplicates = F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    members = duplicate_groups.attach(summaries, "left").select(
        "row_no",
        "row_key",
        "n_shingles",
        F.when(has_duplicates, F.col("node")).otherwise(F.col("row_no")).alias("node"),
        F.when(has_duplicates, F.col("first_key"))
        .otherwise(F.col("row_key"))
        .alias("first_key"),
    )
    members, metrics = store_with_metrics(
        members, copies=F.count_if(F.col("row_no") != F.col("node"))
    )
    return members, metrics["copies"]


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = shingles(split_words(texts, WHITE_SPACE).hashes, width)
    sets = Ragged((hashes >> np.uint64(64 - HASH_BITS)).view(np.int64), offsets)
    sets.sort_rows()
    is_first_occurrence = np.zeros(len(hashes) + 1, bool)
    is_first_occurrence[run_offsets(sets.values)] = is_first_occurrence[offsets] = True
    return sets.where(is_first_occurrence[:-1])


def _summarise_shingle_sets(width: int, hash_cutoff: int, texts: pa.Array) -> tuple:
    sets = _shingle_sets(texts, width)
    digests = list(map(xxhash.xxh3_128_digest, sets.rows()))
    return sets.lengths, digests, sets.where(sets.values < hash_cutoff).to_binary()


def _partition_by_hash_range(
    span: int, hashes: np.ndarray, **aligned: np.ndarray
) -> dict[str, pa.Array]:
    """Split sorted hashes, and any arrays aligned with them, into one row per hash range."""
    partition_ids = hashes // span
    offsets = run_offsets(partition_ids)
    arrays = {"shingles": hashes, **aligned}
    packed = {
        name: Ragged(values, offsets).to_binary() for name, values in arrays.items()
    }
    return {"part": partition_ids[offsets[:-1]], **packed}


def _merge_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    first_idx = order[runs[:-1]]
    return hashes[first_idx], np.where(
        np.diff(runs) == 1, owners[first_idx], _MULTIPLE_OWNERS
    )


def _build_owner_cells(
    span: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 16 << 20):
        prefixes = to_ragged(batch["head"], "i8")
        owners = np.repeat(batch["row_no"].to_numpy(), prefixes.lengths)
        hashes, owners = _merge_owners(prefixes.values, owners)
        yield pa.record_batch(_partition_by_hash_range(span, hashes, owners=owners))


def _unique_shingle_owners(cells: pa.Table) -> pa.Table:
    hashes, owners = (
        to_ragged(cells[name], "i8").values for name in ("shingles", "owners")
    )
    _, owners = _merge_owners(hashes, owners)
    return pa.table({"row_no": np.sort(owners[owners != _MULTIPLE_OWNERS])})


def _build_count_cells(block: pa.Table, width: int, span: int) -> pa.Table:
    hashes, counts = np.unique(
        _shingle_sets(block["text"], width).values, return_counts=True
    )
    cells = _partition_by_hash_range(span, hashes, counts=counts.astype(np.uint32))
    return pa.table(
        {**cells, "block": np.full(len(cells["part"]), block["block"][0].as_py())}
    )


def _frequency_bands(cells: pa.Table) -> pa.Table:
    """Return a band byte per shingle in each cell: 0 for frequency 1, 1 for 2, 2 for 3-4, etc."""
    hashes, offsets = to_ragged(cells["shingles"], "i8")
    _, inverse = np.unique(hashes, return_inverse=True)
    frequencies = np.bincount(inverse, to_ragged(cells["counts"], "u4").values)
    bands = np.minimum(np.ceil(np.log2(frequencies)), _MAX_BAND).astype(np.uint8)[
        inverse
    ]
    packed_bands = Ragged(bands, offsets).to_binary()
    return cells.select(["block", "part"]).append_column("bands", packed_bands)


def _build_segments(
    block: pa.Table, cells: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    sets = _shingle_sets(block["text"], width)
    _, inverse = np.unique(sets.values, return_inverse=True)
    bands = to_ragged(cells.sort_by("part")["bands"]).values[inverse].astype(np.int64)
    shared = Ragged(bands << HASH_BITS | sets.values, sets.offsets).where(bands > 0)
    shared.sort_rows()

    bounds = np.union1d(run_offsets(shared.values >> HASH_BITS), shared.offsets)
    segments = Ragged(
        Ragged(shared.values, bounds).to_lists(),
        np.searchsorted(bounds, shared.offsets),
    )
    table = pa.table(
        {"node": block["node"], "size": sets.lengths, "segments": segments.to_lists()}
    )
    numerator, denominator = threshold.as_integer_ratio()
    return table.filter(shared.lengths * denominator >= sets.lengths * numerator)
