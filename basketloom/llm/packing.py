"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram,
which has at most one entry per length regardless of corpus size. Spark then ranks the pieces
within each length and joins them to their planned slots. The result matches packing the whole
corpus on a single machine: no sequences are wasted at partition boundaries.

Best-two-fit is from Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991).
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.arrays import let
from basketloom.functions.exact import integer_divide
from basketloom.llm.tokens import ID_BYTES
from basketloom.plans.limits import KEY_ROWS, task_count
from basketloom.plans.scratch import store

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split ``(doc_id, ids)`` rows into ``(doc_id, piece, start, length, ids)`` pieces.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder, and all
    later pieces are full. Null or empty ids produce no pieces; duplicate rows are split the same.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")

    def split_ids(ids: Column) -> Column:
        token_count = integer_divide(F.length(ids), ID_BYTES)

        def build_piece(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                F.substring(ids, start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                    "ids"
                ),
            )

        ends = F.sequence(
            (token_count - 1) % capacity + 1, token_count, F.lit(capacity)
        )
        return F.when(token_count > 0, F.transform(ends, build_piece))

    return tokenized.select("doc_id", F.inline(let(F.col("ids"), split_ids)))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    Only ``length`` is required; a null or a value outside 1 to ``capacity`` raises ``ValueError``.
    Duplicate rows each get their own slot. Pieces of equal length are ordered by row hash, so the
    result is independent of input order.
    """
    piece = F.struct(pieces.drop("sequence_id", "offset")["*"])
    materialized = store(
        pieces.select(F.col("length").cast("long"), piece.alias("piece"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    slots = np.array(list(_plan_slots(length_counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), _SLOT_COLUMNS)
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(materialized, max(length_counts.values(), default=0))
        .join(F.broadcast(slots_df), "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "piece.*",
            (
                F.col("first_sequence") + integer_divide(relative_rank, F.col("copies"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + relative_rank % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into ``(sequence_id, doc_ids, offsets, ids)`` rows."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each bin's lengths and its consecutive repeat count.

    Each bin is filled greedily, longest piece first. If it has free space and holds multiple
    pieces, the shortest is replaced by the best-fitting pair of unpacked pieces, provided that
    leaves less free space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        greedy_bin, free_space = _fill_greedily(remaining, capacity)
        best_bin = greedy_bin
        if free_space and greedy_bin.total() > 1:
            unpacked = remaining.copy()
            shortest = min(greedy_bin)
            unpacked[list(greedy_bin)] -= list(greedy_bin.values())
            pair = _best_fit_pair(unpacked, free_space + shortest)
            if sum(pair) > shortest:
                best_bin = greedy_bin - Counter([shortest]) + Counter(pair)

        # The same bin repeats until too few pieces remain of a length in the greedy or final fill.
        required = greedy_bin | best_bin
        repeats = min(
            (remaining[length] - required[length]) // count + 1
            for length, count in best_bin.items()
        )
        remaining[list(best_bin)] -= [repeats * count for count in best_bin.values()]
        yield best_bin, int(repeats)


def _fill_greedily(remaining: np.ndarray, capacity: int) -> tuple[Counter, int]:
    greedy_bin = Counter()
    free_space = capacity
    max_length = capacity
    while (
        candidate_lengths := np.flatnonzero(
            remaining[: min(free_space, max_length) + 1]
        )
    ).size:
        length = int(candidate_lengths[-1])
        greedy_bin[length] = min(int(remaining[length]), free_space // length)
        free_space = free_space - greedy_bin[length] * length
        max_length = length - 1
    return greedy_bin, free_space


def _best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``; ties go to the most balanced pair."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    is_available = (longer > shorter) | (remaining[shorter] > 1)
    shorter = shorter[is_available]
    longer = longer[is_available]
    if not len(shorter):
        return ()
    best_index = np.lexsort([shorter, shorter + longer])[-1]
    return int(longer[best_index]), int(shorter[best_index])


def _plan_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each length in each run of identical bins."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in best_two_fit(length_counts, capacity):
        offset = 0
        for length, copies in lengths.items():
            end_rank = next_rank[length] + copies * repeats
            yield length, next_rank[length], end_rank, copies, first_sequence, offset
            next_rank[length], offset = end_rank, offset + copies * length
        first_sequence += repeats


def _rank_within_length(pieces: DataFrame, max_pieces_per_length: int) -> DataFrame:
    """Rank pieces from 0 within each length, sharding by hash to avoid skew on common lengths."""
    shard_count = task_count(pieces, max_pieces_per_length, KEY_ROWS.of(pieces))
    piece_hash = F.xxhash64("piece")
    sharded = pieces.withColumn(
        "shard", F.shiftright((F.shiftright(piece_hash, 32) * shard_count), 32)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.select(
        "length", "shard", (cumulative_count - F.col("count")).alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy(piece_hash)
    )
    joined = sharded.join(shard_offsets, ["length", "shard"])
    return joined.select(
        "length", "piece", (F.col("before") + rank_in_shard - 1).alias("rank")
    )
