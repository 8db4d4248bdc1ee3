"""Replay a stored table through a streaming job in batches, for example for a backfill."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.functions.dates import timestamp_ntz_literal
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.scratch import scratch_path
from basketloom.sources.folders import Folder
from basketloom.streaming.job import StreamJob

_QUANTILE_ACCURACY = 100


def order_by_time(column: str) -> Column:
    """Convert a timestamp column to epoch seconds for use as a replay sort key."""
    return F.timestamp_diff(
        "SECOND", timestamp_ntz_literal("1970-01-01"), F.col(column)
    )


def replay(
    job: StreamJob, source_df: DataFrame, sort_key: Column, num_batches: int
) -> None:
    """Split the source into ``num_batches`` batches of similar size and run the job on each.

    Rows are delivered in ascending order of ``sort_key``, which must be numeric and non-null.
    Rows with equal keys go in the same batch, and a batch may span multiple files. Each run
    resumes from the previous run's checkpoint.
    """
    quantiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    upper_bounds = (
        source_df.agg(
            F.percentile_approx(sort_key, quantiles, _QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    batch_index = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    columns = (
        F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(job.input_schema)
    )
    input_df = source_df.select(*columns)

    scratch_dir = Folder(job.spark, scratch_path(job.spark))
    staging_dirs = [
        scratch_dir.child(f"waiting/{batch_no}") for batch_no in range(num_batches)
    ]
    write_tasks = (
        partial(input_df.where(batch_index == i).write.parquet, d.path)
        for i, d in enumerate(staging_dirs)
    )
    run_concurrently(job.spark, *write_tasks)

    landing_dir = scratch_dir.child("landing")
    for batch_no, staging_dir in enumerate(staging_dirs):
        staging_dir.move_into(landing_dir, str(batch_no))
        job.drain(landing_dir.path)
