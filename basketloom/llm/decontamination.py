"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional word shingles. A passage that meets the
containment threshold must contain one of the window's rarest shingles (its prefix), so only those
are joined. Shingle frequencies are computed over the whole corpus. Each joined shingle determines
the window's alignment; if the window is within the document's bounds, the words of the aligned
passage are compared exactly.

The corpus is scanned twice and its text is never shuffled. Tasks share only a Bloom filter of
bounded size, so the benchmark does not need to fit on a single machine.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.arrays import let
from basketloom.functions.exact import ceil_fraction_of
from basketloom.llm.batches import slice_batches, with_arrow_columns
from basketloom.llm.columns import filter_by_key, row_key, text_of
from basketloom.llm.ragged import Ragged
from basketloom.llm.words import NOT_ALPHANUMERIC, Words, shingles, split_words
from basketloom.plans.scratch import store, store_with_count, store_with_metrics
from basketloom.plans.skew import KeyCounts, many_to_many

_SHINGLE_WIDTH = 4
# Each shingle sets three bits in one 64-bit Bloom filter slot, selected by these 6-bit hash fields.
_BIT_FIELDS, _SLOT_SHIFT = (0, 6, 12), 18
_SLOTS_PER_SHINGLE, _MOST_SLOTS = 4, 1 << 22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_containment: Fraction = Fraction(1),
) -> DataFrame:
    """Return ``(row_key, doc_id, n_words, hit_words, item_ids)`` for every row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; null text
    has no words. Each benchmark ``text`` is split into sliding windows of ``window`` words, and a
    shorter item with at least one word forms a single window. A window matches a passage of the
    same length that has at least ``min_containment`` of its shingles at the same offsets. The
    default requires an exact match.

    ``hit_words`` holds the zero-based positions of the words covered by a match. ``item_ids`` holds
    the distinct ids of the matched items as sorted strings; an item with a null id contributes only
    to ``hit_words``. Documents with null or duplicate ids are evaluated independently.
    """
    if window < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window must be at least 1, and min_containment above 0 and at most 1"
        )
    texts = documents.select(row_key().alias("row_key"), text_of().alias("text"))
    item_windows = store(_item_windows(benchmark, window))
    shingles_df, metrics = store_with_metrics(
        _window_shingles(item_windows),
        count=F.count("*"),
        widths=F.collect_set("width"),
    )
    widths = sorted(metrics["widths"]) or [_SHINGLE_WIDTH]
    frequencies = _count_corpus_shingles(
        texts, widths, _build_bloom_filter(shingles_df, metrics["count"])
    )
    prefixes, prefix_count = store_with_count(
        _prefix_shingles(shingles_df, frequencies, min_containment)
    )

    probes_df = with_arrow_columns(
        texts,
        partial(
            _probe_texts, widths, _build_bloom_filter(prefixes, prefix_count), window
        ),
        [F.col("text")],
        "n_words BIGINT, probes ARRAY<STRUCT<shingle: BIGINT, place: INT, context: STRING>>",
        drop=["text"],
    )
    probes_df = store(probes_df.withColumn("row_no", F.monotonically_increasing_id()))
    candidates = frequencies.join(
        probes_df.select("row_no", "n_words", F.inline("probes")), prefixes
    )
    hits = _aggregate_hits_per_row(
        store(_verify_candidates(candidates, window, min_containment)), item_windows
    )
    return probes_df.join(hits, "row_no", "left").select(
        "row_key",
        "row_key.doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_containment: Fraction = Fraction(1),
) -> DataFrame:
    """Drop rows whose text matches any benchmark window, preserving all columns."""
    contamination = find_contamination(documents, benchmark, window, min_containment)
    return filter_by_key(
        documents, contamination.where(F.size("hit_words") > 0), "left_anti"
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct ``(item_id, window)`` rows, with each window as space-separated words."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows_df = with_arrow_columns(
        items,
        partial(_extract_windows, window),
        [text_of()],
        "windows ARRAY<STRING>",
        ["text"],
    )
    return windows_df.select(
        "item_id", F.explode(F.array_distinct("windows")).alias("window")
    )


def _window_shingles(item_windows: DataFrame) -> DataFrame:
    """Explode deduplicated windows into ``(window, width, shingle_count, offset, shingle)``."""
    windows = item_windows.select("window").distinct()
    schema = "width INT, shingles ARRAY<BIGINT>"
    return with_arrow_columns(
        windows, _shingle_windows, [F.col("window")], schema
    ).select(
        "window",
        "width",
        F.size("shingles").alias("shingle_count"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )


def _count_corpus_shingles(
    texts: DataFrame, widths: Sequence[int], bloom_filter: Broadcast
) -> KeyCounts:
    """Count the corpus-wide occurrences of each shingle that passes the Bloom filter."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, _, hashes = _filter_shingles(
                split_words(batch["text"], NOT_ALPHANUMERIC), widths, bloom_filter
            )
            yield pa.record_batch(
                [*np.unique(hashes, return_counts=True)], ["shingle", "count"]
            )

    counts = texts.select("text").mapInArrow(
        count_shingles, "shingle BIGINT, count BIGINT"
    )
    totals = counts.groupBy("shingle").agg(F.sum("count").alias("occurrences"))
    return KeyCounts.of(totals, ["shingle"], "occurrences")


def _prefix_shingles(
    shingles_df: DataFrame, frequencies: KeyCounts, min_containment: Fraction
) -> DataFrame:
    """Select each window's prefix: its rarest shingles, one more than a match may be missing."""
    rarest_first = Window.partitionBy("window").orderBy(
        F.zeroifnull("occurrences"), "offset"
    )
    max_missing = F.col("shingle_count") - ceil_fraction_of(
        F.col("shingle_count"), min_containment
    )
    return (
        shingles_df.join(frequencies.frame, "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where((F.col("rank") <= max_missing + 1) & F.col("occurrences").isNotNull())
        .select(
            "shingle",
            "offset",
            "width",
            "window",
            F.split("window", " ").alias("words"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, window: int, min_containment: Fraction
) -> DataFrame:
    """Return ``(row_no, window, span)`` for in-bounds candidates that meet ``min_containment``."""
    start = F.col("start")
    words = F.col("words")
    width = F.col("width")
    context_start = F.greatest(F.col("place") - (window - 1), F.lit(0))
    offsets = F.sequence(F.lit(1), F.size(words) - width + 1)

    def meets_threshold(passage: Column) -> Column:
        matched = F.filter(
            offsets, lambda i: F.slice(passage, i, width) == F.slice(words, i, width)
        )
        return F.size(matched) >= ceil_fraction_of(F.size(offsets), min_containment)

    in_bounds = (start >= 0) & (start + F.size(words) <= F.col("n_words"))
    passage = F.slice(F.split("context", " "), start - context_start + 1, F.size(words))
    aligned_df = candidates.withColumn("start", F.col("place") - F.col("offset"))
    span = F.array(start, start + F.size(words) - 1).alias("span")
    verified_df = aligned_df.where(F.when(in_bounds, let(passage, meets_threshold)))
    return verified_df.select("row_no", "window", span)


def _aggregate_hits_per_row(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the matched word positions and item ids for each row.

    A window can appear in many documents and many items, so the join is many-to-many.
    """
    items = many_to_many(matches.drop("span").distinct(), item_windows, ["window"])
    hit_positions = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span[0], span[1])
    )
    return (
        matches.unionByName(items, allowMissingColumns=True)
        .groupBy("row_no")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_bloom_filter(shingles_df: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter of the shingles, capped at 32 MB.

    If the benchmark saturates it, more false positives reach the join and are discarded there.
    """
    slots = np.zeros(
        min(_MOST_SLOTS, 1 << (_SLOTS_PER_SHINGLE * count).bit_length()), np.int64
    )
    bits = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            _shingle_bit_field(shift, 64).cast("int"),
        )
        for shift in _BIT_FIELDS
    )
    by_slot = shingles_df.groupBy(_shingle_bit_field(_SLOT_SHIFT, len(slots)))
    slot_masks = by_slot.agg(
        F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bits))
    ).toArrow()
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return shingles_df.sparkSession.sparkContext.broadcast(slots)


def _shingle_bit_field(shift: int, size: int) -> Column:
    return F.shiftright("shingle", shift).bitwiseAND(size - 1)


def _extract_windows(window: int, texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    item_idx = words.hashes.row_numbers()
    word_idx = np.arange(len(words.starts))
    item_start = words.hashes.offsets[item_idx]
    item_end = words.hashes.offsets[item_idx + 1]
    is_start = (word_idx + window <= item_end) | (word_idx == item_start)
    starts = Ragged(word_idx, words.hashes.offsets).where(is_start)
    windows = _extract_passages(
        words, starts.values, np.minimum(word_idx + window, item_end)[is_start]
    )
    return [Ragged(windows, starts.offsets).to_lists()]


def _shingle_windows(windows: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    word_hashes = split_words(windows, b" ").hashes
    widths = np.minimum(word_hashes.lengths, _SHINGLE_WIDTH)
    by_width = {
        width: list(shingles(word_hashes, width).rows()) for width in np.unique(widths)
    }
    return widths, [
        by_width[width][row].view(np.int64) for row, width in enumerate(widths)
    ]


def _filter_shingles(
    words: Words, widths: Sequence[int], bloom_filter: Broadcast
) -> np.ndarray:
    """Return the row, position and hash of each shingle passing the Bloom filter, sorted by row."""
    slots, results = bloom_filter.value, []
    for width in widths:
        values, offsets = shingles(words.hashes, width)
        hashes = values.view(np.int64)
        slot_masks = slots.take((hashes >> _SLOT_SHIFT) & (len(slots) - 1))
        indices = np.flatnonzero(slot_masks)
        for shift in _BIT_FIELDS:
            indices = indices[
                (slot_masks[indices] >> (hashes[indices] >> shift & 63) & 1) == 1
            ]
        rows = np.searchsorted(offsets, indices, "right") - 1
        results.append([rows, indices - offsets[rows], hashes[indices]])
    candidates = np.concatenate(results, axis=1)
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _probe_texts(
    widths: Sequence[int], bloom_filter: Broadcast, window: int, texts: pa.Array
) -> tuple:
    """Return each text's word count and its candidate prefix shingles with their context.

    The context covers every word that a window containing the shingle could span.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    rows, positions, hashes = _filter_shingles(words, widths, bloom_filter)
    starts = words.hashes.offsets[rows]
    ends = words.hashes.offsets[rows + 1]
    contexts = _extract_passages(
        words,
        starts + np.maximum(positions - window + 1, 0),
        np.minimum(starts + positions + window, ends),
    )
    probes = pa.StructArray.from_arrays(
        [hashes, positions, contexts], ["shingle", "place", "context"]
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return words.hashes.lengths, Ragged(probes, offsets).to_lists()


def _extract_passages(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.array([b" ".join(words.data[a:b].split()) for a, b in spans], pa.string())
