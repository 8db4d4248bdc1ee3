"""Test that plan helpers match plain Spark operations while distributing hot keys across tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketloom.functions.sides import suffix_columns
from basketloom.plans.limits import KEY_ROWS
from basketloom.plans.parallel import run_concurrently
from basketloom.plans.ranking import number_rows, top_per_group
from basketloom.plans.scratch import (
    IterationCheckpoint,
    scratch_path,
    store,
    store_with_count,
    store_with_cleanup,
    temporary_steps,
)
from basketloom.plans.skew import count_keys, tiled_join
from basketloom.queries.baskets import qualified_baskets
from basketloom.sources.folders import Folder
from tests.brute_force import frame, collect_sorted_tuples


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame of 300 rows, about a third of them with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100)
    return store(spark.range(300).withColumn("key", key))


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def count_tasks_with_hot_key(joined_df):
    rows = joined_df.select("key", F.spark_partition_id()).collect()
    return len({partition_id for key, partition_id in rows if key == 0})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, tiny_limits, hot_rows, how):
    right_df = frame(
        spark, [(0, "x"), (0, "y"), (1, "z"), (999, "unmatched")], "key LONG, v STRING"
    )
    salted_df = count_keys(hot_rows, ["key"]).join(hot_rows, right_df, how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        hot_rows.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key(tiny_limits, uncoalesced, hot_rows):
    assert count_tasks_with_hot_key(count_keys(hot_rows, ["key"]).attach(hot_rows)) > 2


def test_join_skips_salting_within_broadcast_limit(hot_rows, capsys):
    hot_rows.sparkSession.conf.set(KEY_ROWS.setting, 10)
    try:
        count_keys(hot_rows, ["key"]).attach(hot_rows).explain()
    finally:
        hot_rows.sparkSession.conf.unset(KEY_ROWS.setting)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_tiled_join_matches_plain_join_and_distributes_hot_key(tiny_limits, hot_rows):
    left_df, right_df = (suffix_columns(hot_rows, side, ["key"]) for side in "ab")
    condition = F.col("id_a") < F.col("id_b")
    tiled_df = tiled_join(left_df, right_df, ["key"], condition)
    assert collect_sorted_tuples(tiled_df) == collect_sorted_tuples(
        left_df.join(right_df, "key").where(condition)
    )
    assert count_tasks_with_hot_key(tiled_df) > 2


def test_rows_are_numbered_across_partitions(uncoalesced, hot_rows):
    numbered_df = number_rows(hot_rows, [F.desc("id")], "place")
    assert collect_sorted_tuples(numbered_df, "place", "id") == [
        (rank, 300 - rank) for rank in range(1, 301)
    ]
    assert number_rows(hot_rows.limit(0), ["id"], "place").collect() == []


def test_top_per_group_applies_limit_before_shuffle(hot_rows, capsys):
    top_per_group(hot_rows, ["key"], ["id"], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_transaction_scan_uses_column_pruning_and_predicate_pushdown(
    spark, data_dir, capsys
):
    qualified_baskets(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "struct<transaction_dt:string,customer_id:string,product_id:string>" in plan
    assert "IsNotNull(customer_id)" in plan.partition("PushedFilters")[2]


def test_store_writes_to_session_checkpoint_dir(spark, tmp_path, monkeypatch):
    overrides = {"spark.checkpoint.dir": tmp_path.as_uri()}
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )
    stored_df, count = store_with_count(spark.range(5))
    assert count == 5
    assert all(str(tmp_path) in path for path in stored_df.inputFiles())


def test_store_does_not_set_context_checkpoint_dir(spark):
    store(spark.range(1))
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        "spark.checkpoint.dir"
    )


def test_intermediate_checkpoints_are_deleted(spark):
    checkpoint, files = IterationCheckpoint(spark), []

    def build():
        for size in (1, 2):
            latest_df, metrics = checkpoint.store(spark.range(size))
            files.append(Folder(spark, latest_df.inputFiles()[0]))
        assert [file.exists() for file in files] == [False, True] and metrics == {
            "rows": 2
        }
        return latest_df

    assert store_with_cleanup(spark, build).count() == 2
    assert not files[1].exists()


def test_temporary_steps_deletes_only_checkpoints_in_its_scope(spark):
    outer_df = store(spark.range(1))
    with temporary_steps(spark):
        inner_path = run_concurrently(spark, lambda: store(spark.range(1)))[
            0
        ].inputFiles()[0]
        assert Folder(spark, inner_path).exists()
    assert not Folder(spark, inner_path).exists()
    assert outer_df.count() == 1


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_limit_must_be_positive(spark, tiny_limits):
    spark.conf.set(KEY_ROWS.setting, 0)
    with pytest.raises(ValueError, match=KEY_ROWS.setting):
        KEY_ROWS.of(spark.range(1))
