"""Test size-bounded batch slicing, and check tokenization and shingling against plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.llm.batches import slice_batches, with_arrow_columns
from basketloom.llm.words import WHITE_SPACE, shingles, split_words

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_preserve_rows_and_exceed_max_bytes_only_for_single_row():
    batch = pa.record_batch(
        {"text": ["a" * size for size in [10] * 50 + [5000, 0, 10]]}
    )
    slices = list(slice_batches([batch.slice(0, 0), batch], max_bytes=100))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert all(chunk.num_rows == 1 or 0 < chunk.nbytes <= 100 for chunk in slices)


def test_lowers_arrow_batch_size_unless_explicitly_configured(spark):
    for configured, expected in (("1000", "1000"), (None, str(7 << 20))):
        spark.conf.unset(BATCH_SETTING)
        if configured:
            spark.conf.set(BATCH_SETTING, configured)
        with_arrow_columns(
            spark.range(1), lambda ids: [ids], [F.col("id")], "copy BIGINT"
        )
        assert spark.conf.get(BATCH_SETTING) == expected


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*"aA \n\x00é", "abcdefgh"])).map("".join), min_size=1
    ),
    width=st.integers(1, 4),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    shingle_hashes = shingles(
        split_words(pa.array(["skipped", *texts])[1:], WHITE_SPACE).hashes, width
    )
    seen = set()
    for text, hashes in zip(texts, shingle_hashes.rows(), strict=True):
        words = text.encode().lower().split()
        num_shingles = max(len(words) - width + 1, min(len(words), 1))
        seen.update(
            zip(
                hashes,
                (tuple(words[i : i + width]) for i in range(num_shingles)),
                strict=True,
            )
        )
    assert (
        len(seen)
        == len({hash_value for hash_value, _ in seen})
        == len({shingle for _, shingle in seen})
    )
