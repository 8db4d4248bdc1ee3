"""Row-wise Python transformations over Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that fit within ``max_bytes`` or hold a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column],
    fields_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``fields_ddl`` and remove those listed in ``drop``.

    ``func`` takes one Arrow array per input column and returns one sequence per field. Each task
    gets its own copy of it.

    At Spark's default batch size, text data uses about 200 MB of off-heap memory per task across
    the JVM and Python copies. A smaller size is set on the session unless one is already set.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_df = df.drop(*drop, *added_schema.names)
    output_names = [*passthrough_df.columns, *added_schema.names]
    num_passthrough = len(passthrough_df.columns)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are reused, and their pools retain memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for batch in slice_batches(batches):
            results = map(
                _to_arrow_array, func(*batch.columns[num_passthrough:]), arrow_types
            )
            yield pa.record_batch(
                [*batch.columns[:num_passthrough], *results], output_names
            )

    quoted_names = [
        "`" + name.replace("`", "``") + "`" for name in passthrough_df.columns
    ]
    input_df = df.select(*quoted_names, *input_cols)
    renamed_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    return renamed_df.mapInArrow(
        process_batches,
        StructType([*passthrough_df.schema, *added_schema]).toNullable(),
    )


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
