"""Read and write token ids as compact binary shards, in document order.

Each id is replaced by its corpus frequency rank, so most fit in one byte. Ranks are encoded in
groups of four: a control byte holds the four lengths, and the one to four data bytes per rank go
to a separate stream (Lemire, Kurz and Rupp, "Stream VByte", 2018). Each document is padded to a
whole number of groups.

A folder holds ``shard-NNNNNN.tokens`` and, written last, the Parquet table ``manifest`` with each
shard's ``file``, ``n_documents``, ``n_tokens`` and ``first_token``. Numbers are little-endian::

    shard = "BLTOKEN1", u32 rank count, u32 id per rank, block...
    block = u32 document count, u64 control byte count, u64 data byte count, u32 body CRC-32, body
    body  = i64 doc_ids, u8 null flags, u32 token counts (one each per document), controls, data
"""

import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.llm.batches import slice_batches, with_arrow_columns
from basketloom.llm.files import create_output_folder, open_file, whole_file
from basketloom.llm.ragged import Ragged, to_ragged, lengths_to_offsets, concat_ranges
from basketloom.llm.tokens import ID_BYTES, ID_TYPE
from basketloom.plans.limits import task_count
from basketloom.plans.scratch import store, temporary_steps
from basketloom.sources.folders import Folder

_MAGIC = b"BLTOKEN1"
_SHARD_HEADER, _BLOCK_HEADER = "<8sI", "<IQQI"
_DOCUMENT_FIELDS = ["<i8", "?", "<u4"]
_MAX_VOCAB_SIZE = 1 << 22
# The document sort key; ``tie`` is a hash of the token ids, used as a tiebreaker.
_SORT_COLUMNS = ["doc_id", "tie"]

# Lookup tables by control byte: which of a group's sixteen bytes are stored in the data stream.
_EXTRA_BYTES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_DATA_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[..., None]).reshape(256, 16)
_DATA_BYTE_COUNTS = _DATA_BYTE_MASKS.sum(axis=1)


def write_token_files(
    tokenized: DataFrame, path: str, shard_tokens: int = 1 << 24
) -> None:
    """Write rows with an integer ``doc_id`` and ``ids`` to a new folder, by ascending ``doc_id``.

    Null doc_ids sort first, rows with duplicate doc_ids are all kept and ordered by a hash of their
    token ids, and null ``ids`` are treated as empty. Token ids must be below 2**22, which limits
    the size of the rank lookup table.
    """
    spark = tokenized.sparkSession
    folder = create_output_folder(spark, path)
    with temporary_steps(spark):
        tiebreaker = F.xxhash64("ids").alias("tie")
        df = store(
            tokenized.select(F.col("doc_id").cast("long"), tiebreaker, "ids"),
            compression="zstd",
        )
        ids_by_rank, total_tokens = _rank_ids(df)
        ranking = spark.sparkContext.broadcast(ids_by_rank)
        upper_bounds = _shard_upper_bounds(
            df, task_count(df, total_tokens, shard_tokens)
        )
        encoded = with_arrow_columns(
            df,
            partial(
                _assign_shards_and_encode,
                spark.sparkContext.broadcast(upper_bounds),
                ranking,
            ),
            [F.col(name) for name in (*_SORT_COLUMNS, "ids")],
            "shard INT, n_tokens BIGINT, controls BINARY, data BINARY",
            drop=["ids"],
        )
        shards = (
            encoded.repartitionById(len(upper_bounds) or 1, "shard")
            .sortWithinPartitions(*_SORT_COLUMNS)
            .mapInArrow(
                partial(_write_shard, folder.uri, ranking),
                "file STRING, n_documents BIGINT, n_tokens BIGINT",
            )
        )
        first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
        shards.withColumn("first_token", first_token).write.parquet(
            f"{folder.path}/manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read shards as ``(doc_id, start, n_tokens, ids)``; ``start`` is the global token offset.

    Reading a corrupt or truncated shard raises an error.
    """
    folder = Folder(spark, path)
    manifest = spark.read.parquet(f"{folder.path}/manifest")
    return manifest.repartition(task_count(manifest, manifest.count(), 1)).mapInArrow(
        partial(_read_shards, folder.uri),
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def encode_groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit integers as control and data bytes; their count must be a multiple of four."""
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    controls = sum(extra_bytes[field::4] << 2 * field for field in range(4))
    return controls, values.view(np.uint8).compress(
        _DATA_BYTE_MASKS.take(controls, axis=0).ravel()
    )


def decode_groups(controls: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four integers per control byte, using a lookup table to scatter the data bytes."""
    values = np.zeros(4 * len(controls), ID_TYPE)
    values.view(np.uint8)[np.flatnonzero(_DATA_BYTE_MASKS.take(controls, axis=0))] = (
        data
    )
    return values


def _rank_ids(df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the distinct ids by descending frequency, then ascending id, and the token total."""
    counts = df.select("ids").mapInArrow(_count_ids, "id BIGINT, count BIGINT")
    totals = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ranked = totals.sort_by([("count", "descending"), ("id", "ascending")])
    return (
        ranked["id"].to_numpy().astype(ID_TYPE),
        pc.sum(ranked["count"], min_count=0).as_py(),
    )


def _count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 16 << 20):
        ids = to_ragged(batch["ids"], ID_TYPE).values
        if ids.max(initial=0) >= _MAX_VOCAB_SIZE:
            raise ValueError(f"token id {ids.max()} is not below {_MAX_VOCAB_SIZE}")
        counts = np.bincount(ids)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _shard_upper_bounds(df: DataFrame, shard_count: int) -> np.ndarray:
    """Return the maximum sort key of each shard, in ascending order.

    Range partitioning needs an extra pass, so it runs on the keys alone, without reading token ids.
    """
    keys = df.select(*_SORT_COLUMNS).repartitionByRange(shard_count, *_SORT_COLUMNS)
    max_keys = keys.groupBy(F.spark_partition_id()).agg(
        F.max(F.struct(*_SORT_COLUMNS)).alias("key")
    )
    return np.unique(_sort_keys(*max_keys.select("key.*").toArrow().columns))


def _sort_keys(doc_ids: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
    """Build a record array of keys that matches Spark's sort order, with null doc_ids first."""
    fields = doc_ids.is_valid(), doc_ids.fill_null(0), tiebreakers
    return np.rec.fromarrays(list(map(np.asarray, fields)), formats="?,i8,i8")


def _assign_shards_and_encode(
    upper_bounds: Broadcast,
    ranking: Broadcast,
    doc_ids: pa.Array,
    tiebreakers: pa.Array,
    ids: pa.Array,
) -> tuple:
    shard_ids = np.searchsorted(upper_bounds.value, _sort_keys(doc_ids, tiebreakers))
    return shard_ids, *_encode_documents(ranking, ids)


def _encode_documents(ranking: Broadcast, packed_ids: pa.Array) -> tuple:
    ids = to_ragged(packed_ids, ID_TYPE)
    rank_by_id = np.zeros(ranking.value.max(initial=0) + 1, ID_TYPE)
    rank_by_id[ranking.value] = np.arange(len(ranking.value))
    padding_indices = np.repeat(ids.offsets[1:], -ids.lengths % 4)
    controls, data = encode_groups(
        np.insert(rank_by_id.take(ids.values), padding_indices, 0)
    )
    group_offsets = lengths_to_offsets((ids.lengths + 3) // 4)
    data_offsets = lengths_to_offsets(_DATA_BYTE_COUNTS.take(controls))[group_offsets]
    return (
        ids.lengths,
        Ragged(controls, group_offsets).to_binary(),
        Ragged(data, data_offsets).to_binary(),
    )


def _write_shard(
    folder_uri: str, ranking: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = slice_batches(batches, 1 << 20)
    first_block = next(blocks, None)
    if first_block is None:
        return
    file_name = f"shard-{TaskContext.get().partitionId():06d}.tokens"
    totals = Counter()
    with whole_file(folder_uri, file_name) as file:
        file.write(
            struct.pack(_SHARD_HEADER, _MAGIC, len(ranking.value))
            + ranking.value.tobytes()
        )
        for block in chain([first_block], blocks):
            file.write(_serialize_block(block))
            totals.update(
                n_documents=block.num_rows, n_tokens=pc.sum(block["n_tokens"]).as_py()
            )
    yield pa.RecordBatch.from_pylist([{"file": file_name, **totals}])


def _serialize_block(block: pa.RecordBatch) -> bytes:
    columns = [
        block["doc_id"].fill_null(0),
        block["doc_id"].is_null(),
        block["n_tokens"],
    ]
    fields = [
        np.asarray(column).astype(dtype)
        for column, dtype in zip(columns, _DOCUMENT_FIELDS)
    ]
    controls = to_ragged(block["controls"]).values
    data = to_ragged(block["data"]).values
    body = b"".join(part.tobytes() for part in (*fields, controls, data))
    sizes = block.num_rows, len(controls), len(data)
    return struct.pack(_BLOCK_HEADER, *sizes, zlib.crc32(body)) + body


def _read_shards(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri = f"{folder_uri}/{shard['file']}"
        token_offset = shard["first_token"]
        doc_count = 0
        for doc_ids, ids in _read_blocks(uri):
            starts = token_offset + ids.offsets[:-1]
            packed_ids = ids.to_binary().cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": ids.lengths,
                    "ids": packed_ids,
                }
            )
            token_offset = token_offset + len(ids.values)
            doc_count = doc_count + len(doc_ids)
        if doc_count != shard["n_documents"]:
            raise OSError(
                f"{uri} is damaged: {doc_count} of {shard['n_documents']} documents"
            )


def _read_blocks(uri: str) -> Iterator[tuple[pa.Array, Ragged]]:
    with open_file(uri) as file:
        magic, rank_count = _read_struct(file, _SHARD_HEADER)
        if magic != _MAGIC:
            raise OSError(f"{uri} is not a token shard")
        ids_by_rank = np.frombuffer(file.read(ID_BYTES * rank_count), ID_TYPE)
        while file.tell() < file.size():
            doc_count, control_bytes, data_bytes, checksum = _read_struct(
                file, _BLOCK_HEADER
            )
            field_bytes = [
                doc_count * np.dtype(dtype).itemsize for dtype in _DOCUMENT_FIELDS
            ]
            end_offsets = np.cumsum([*field_bytes, control_bytes, data_bytes])
            body = np.frombuffer(file.read(min(end_offsets[-1], file.size())), np.uint8)
            if zlib.crc32(body) != checksum:
                raise OSError(f"{uri} is damaged before byte {file.tell()}")

            *fields, controls, data = np.split(body, end_offsets[:-1])
            doc_ids, is_null, lengths = map(np.ndarray.view, fields, _DOCUMENT_FIELDS)
            lengths = lengths.astype(np.int64)
            padding = -lengths % 4
            padding_indices = concat_ranges(
                np.cumsum(lengths + padding) - padding, padding
            )
            ranks = np.delete(decode_groups(controls, data), padding_indices)
            ids = Ragged(ids_by_rank.take(ranks), lengths_to_offsets(lengths))
            yield pa.array(doc_ids, mask=is_null), ids


def _read_struct(file: pa.NativeFile, fmt: str) -> tuple:
    return struct.unpack(fmt, file.read(struct.calcsize(fmt)))
