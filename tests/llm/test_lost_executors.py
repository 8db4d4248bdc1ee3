"""Test that jobs which shuffle or write files return the same rows after shuffle output is lost."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from basketloom.llm.queries import archived_pages, token_file_index
from tests.llm.samples import sort_rows_null_safe

# Use more tasks than cores so a stage has both completed and pending tasks when its input is lost.
MULTI_WAVE_CONFIG = {
    "spark.sql.shuffle.partitions": "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering map outputs, and yield the affected shuffle IDs.

    Outputs are removed while a stage is partially complete, and only once per shuffle so that the
    job can always finish.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    output_tracker = spark_env.mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(
            map(int, output_tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def drop_shuffle_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            if any(0 < stage.numCompletedTasks < stage.numTasks for stage in stages):
                for shuffle_id in (
                    get_shuffle_ids() - preexisting_ids - lost_shuffle_ids
                ):
                    shuffle_status = output_tracker.shuffleStatuses().get(shuffle_id)
                    if (
                        shuffle_status.isDefined()
                        and shuffle_status.get().findMissingPartitions().isEmpty()
                    ):
                        shuffle_status.get().removeOutputsOnExecutor(
                            spark_env.executorId()
                        )
                        lost_shuffle_ids.add(shuffle_id)

    original_config = {key: spark.conf.get(key) for key in MULTI_WAVE_CONFIG}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs, get_shuffle_ids())
        try:
            for key, value in MULTI_WAVE_CONFIG.items():
                spark.conf.set(key, value)
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            for key, value in original_config.items():
                spark.conf.set(key, value)
        future.result()


@pytest.mark.parametrize("job", [archived_pages, token_file_index])
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, job):
    expected = sort_rows_null_safe(job(spark, data_dir).collect())
    with losing_shuffles(spark) as lost_shuffle_ids:
        actual = sort_rows_null_safe(job(spark, data_dir).collect())
    assert lost_shuffle_ids and expected
    assert actual == expected
