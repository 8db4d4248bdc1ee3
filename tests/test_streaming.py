"""Test that streams match their batch queries regardless of arrival order, batching or failures."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from basketloom.functions.itemsets import join_items
from basketloom.plans.limits import KEY_ROWS
from basketloom.queries import streams_sql
from basketloom.sources.batch_log import BatchLog
from basketloom.sources.folders import Folder
from basketloom.sources.tables import read_table
from basketloom.streaming import retail
from basketloom.streaming.reviews import BusinessPairStream
from basketloom.streaming.submissions import SubmissionMatchStream
from tests.brute_force import (
    make_arrow_table,
    frame,
    generate_near_duplicate_files,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql

START = datetime(2024, 1, 1)


def generate_transaction_lines():
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        day = rng.randrange(0, 20, 2)
        transaction_date = rng.choices(
            [f"1/{day + 1}/2024", "someday", None], [30, 2, 1]
        )[0]
        product_id = rng.choice(["x", *["01", "02", "03"] * 3, *map(str, range(40))])
        loaded_at = START + timedelta(
            days=day + rng.choice([0, 0, 0, 1, 9, 30]), hours=day
        )
        rows.append((transaction_date, f"c{rng.randrange(9)}", product_id, loaded_at))
    return rows


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Provide a runner that streams rows in three micro-batches, assigned randomly by default.

    Two failures are injected into the second batch: one after its first table write and one
    after its update completes. The full input is also saved as a table for the reference query.
    """

    def inject_failure_after(patch, target, method_name):
        original = getattr(target, method_name)

        def call_then_fail(*args):
            original(*args)
            raise OSError("stopped on purpose")

        patch.setattr(target, method_name, call_then_fail)

    def run_stream(job, table_name, rows, assign_batch=None):
        rng = random.Random(2)
        row_batch_ids = [
            assign_batch(row) if assign_batch else rng.randrange(3) for row in rows
        ]
        table = make_arrow_table(rows, job.input_schema)
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_id in range(3):
            batch_table = table.filter(
                [row_batch_id == batch_id for row_batch_id in row_batch_ids]
            )
            pq.write_table(batch_table, landing_dir / f"{batch_id}.parquet")
            for target, method_name in (
                [(Folder, "publish"), (job, "update")] if batch_id == 1 else []
            ):
                with monkeypatch.context() as patch:
                    inject_failure_after(patch, target, method_name)
                    with pytest.raises(
                        StreamingQueryException, match="stopped on purpose"
                    ):
                        job.drain(str(landing_dir))
            job.drain(str(landing_dir))

    return run_stream


@pytest.fixture
def assert_specified(tmp_path):
    def assert_matches_sql(result_df, sql):
        expected = run_sql(sql, str(tmp_path)).select(result_df.columns)
        assert expected.num_rows > 0
        assert_same_rows(result_df, expected)

    return assert_matches_sql


def test_export_files(spark, tmp_path, feed, assert_specified):
    lines = ["header", "d,c,,,,1,,,", "d,c,,,,1,,,", "", "header", "d,c,,,,x,,,"]
    rows = [
        (f"f{n}", line_no, line)
        for n in range(5)
        for line_no, line in enumerate(lines[: n + 2])
    ]
    job = retail.ExportFileStream(spark, str(tmp_path / "job"))
    feed(job, "retail_csv_lines", rows, assign_batch=lambda row: int(row[0][1]) % 3)
    assert_specified(job.result(), streams_sql.STREAM_RETAIL_FILE_INGEST)


def test_raw_export_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for names in ("ab", "c", ""):
        for name in names:
            (landing_dir / f"{name}.csv").write_text(
                f"header\nd,{name},,,,1,,,\ncut\nheader"
            )
        job = retail.ExportFileStream(spark, str(tmp_path / "job"))
        job.drain_csv(str(landing_dir), maxFilesPerTrigger=1)
    assert [row[1:] for row in collect_sorted_tuples(job.result())] == [(2, 1, 1)] * 3
    assert collect_sorted_tuples(
        job.loader.records.read(), "customer_id", "line_no"
    ) == [(n, 2) for n in "abc"]


def test_baskets(spark, tmp_path, feed, assert_specified):
    job = retail.BasketStream(spark, str(tmp_path / "job"))
    feed(job, "retail_transactions", generate_transaction_lines())
    result_df = job.result().withColumn("items", join_items("items"))
    assert_specified(result_df, streams_sql.STREAM_BASKET_UPSERT)


def test_item_supports(spark, tmp_path, feed, assert_specified):
    job = retail.ItemSupportStream(spark, str(tmp_path / "job"), size_filter=20)
    feed(job, "retail_transactions", generate_transaction_lines() * 2)
    assert_specified(job.result(), streams_sql.STREAM_ITEM_SUPPORTS)


def test_watchlist_alerts(spark, tmp_path, feed, assert_specified):
    product_lists = [
        ["1"],
        ["02", "1"],
        ["1", "2"],
        ["1", "2", "3"],
        ["4", "5", "6"],
        ["1", "x"],
        None,
    ]
    watchlist_table = make_arrow_table(
        enumerate(product_lists), "watch_id BIGINT, product_ids ARRAY<STRING>"
    )
    pq.write_table(watchlist_table, tmp_path / "itemset_watchlist.parquet")
    watchlist_df = read_table(spark, str(tmp_path), "itemset_watchlist")
    job = retail.WatchlistStream(
        spark, str(tmp_path / "job"), watchlist_df, min_support=50
    )
    feed(job, "retail_transactions", generate_transaction_lines())
    assert_specified(job.result(), streams_sql.STREAM_WATCHLIST_ALERTS)


def test_weekly_pairs(spark, tmp_path, feed, assert_specified):
    job = retail.WeeklyPairStream(spark, str(tmp_path / "job"), min_support=10)
    feed(job, "retail_transactions", generate_transaction_lines())
    job.flush()
    assert_specified(job.result(), streams_sql.STREAM_WEEKLY_PAIRS)


def test_weekly_window_closes_after_allowed_lateness_and_quarantines_late_rows(
    spark, tmp_path
):
    job = retail.WeeklyPairStream(spark, str(tmp_path), min_support=1)
    deadline = START + timedelta(days=14)
    first_batch = [
        ("1/7/2024", "c", "1", START),
        ("1/7/2024", "c", "2", deadline - timedelta(seconds=1)),
    ]
    second_batch = [
        ("1/7/2024", "c", "3", deadline),
        *(("1/8/2024", "c", item, deadline) for item in "45"),
    ]

    job.process(frame(spark, first_batch, job.input_schema), 0)
    assert job.result().collect() == []
    job.process(frame(spark, second_batch, job.input_schema), 1)
    assert collect_sorted_tuples(job.result(), "item_a", "item_b") == [("1", "2")]
    assert collect_sorted_tuples(job.too_late.read(), "item") == [("3",)]
    job.flush()
    assert collect_sorted_tuples(job.result(), "item_a", "item_b") == [
        ("1", "2"),
        ("4", "5"),
    ]


def test_business_pairs(spark, tmp_path, feed, assert_specified):
    rng = random.Random(3)
    users = [None, "", *["traveller"] * 10, *map(str, range(30))]
    businesses = [None, *["popular"] * 8, *map(str, range(25))]
    rows = [
        (rng.choice(users), rng.choice(businesses), START + timedelta(i % 9))
        for i in range(450)
    ]
    job = BusinessPairStream(spark, str(tmp_path / "job"), min_support=4)
    feed(
        job,
        "review_pairs",
        rows,
        assign_batch=lambda _: rng.choices(range(3), [40, 3, 1])[0],
    )
    assert_specified(job.result(), streams_sql.STREAM_BUSINESS_PAIRS)


def test_submission_matches(spark, tmp_path, feed, assert_specified):
    files = enumerate(generate_near_duplicate_files(seed=4).items())
    rows = [(path, None, START + timedelta(i % 5), text) for i, (path, text) in files]
    job = SubmissionMatchStream(spark, str(tmp_path / "job"), threshold=0.8)
    feed(job, "submission_files", rows)
    job.process(frame(spark, rows[:20] * 2, job.input_schema), 3)
    assert_specified(job.result(), streams_sql.STREAM_SUBMISSION_MATCHES)


@pytest.fixture
def history_read(spark, monkeypatch):
    """Record the file and row counts scanned per history lookup, with about 8 rows per partition."""
    original_near, scan_stats = BatchLog.near, []

    def spy_near(*args, **kwargs):
        history_df = original_near(*args, **kwargs)
        files = [path.removeprefix("file://") for path in history_df.inputFiles()]
        scan_stats.append(
            (len(files), sum(pq.read_metadata(path).num_rows for path in files))
        )
        return history_df

    monkeypatch.setattr(BatchLog, "near", spy_near)
    spark.conf.set(KEY_ROWS.setting, 8)
    yield scan_stats
    spark.conf.unset(KEY_ROWS.setting)


def test_scan_size_per_batch_stays_bounded_as_history_grows(
    spark, tmp_path, history_read
):
    def make_transaction(day, customer, item):
        return f"{START + timedelta(day):%m/%d/%Y}", customer, item, START

    job = retail.BasketStream(spark, str(tmp_path))
    expected = {}
    for day in range(34):
        rows = [
            make_transaction(day, customer, item) for customer in "abc" for item in "12"
        ] + [make_transaction(day // 2, "a", "3")]
        job.process(frame(spark, rows, job.input_schema), day)
        for date, customer, item, _ in rows:
            expected.setdefault(f"{date}-{customer}", set()).add(item)
    assert {
        row.basket_key: set(row["items"]) for row in job.result().collect()
    } == expected

    file_counts, rows = zip(*history_read)
    assert max(file_counts) <= 10 and max(rows) < 100
    assert max(rows[17:]) <= 1.3 * max(rows[:17])
    assert len(list(tmp_path.glob("*/batches-*"))) <= 10


def test_batch_log_recovers_from_failure_after_compaction_and_rejects_stale_batch(
    spark, tmp_path
):
    schema = "key INT, value INT"
    log = BatchLog(spark, str(tmp_path), schema, index="key", replace_by=["key"])
    batches = [frame(spark, [(None, n), (n % 3, n)], schema) for n in range(6)]
    for batch_id in range(4):
        log.add(batches[batch_id], batch_id)
    with pytest.raises(AnalysisException):
        log.add(spark.range(1), 4)
    assert len(list(tmp_path.glob("batches-0-to-3-*"))) == 1
    for batch_id in (4, 4, 5):
        assert log.add(batches[batch_id], batch_id).count() == 2
    assert set(log.read().collect()) == {(None, 5, 5), (0, 3, 3), (1, 4, 4), (2, 5, 5)}
    with pytest.raises(ValueError, match="already has batches after 2"):
        log.add(batches[2], 2)


def test_business_pairs_across_compacted_history(spark, tmp_path, history_read):
    job = BusinessPairStream(spark, str(tmp_path), min_support=2)
    for batch_id in range(6):
        rows = [
            (f"{batch_id}-{user}", f"{batch_id}-{business}", START)
            for user in "uvw"
            for business in "ab"
        ]
        rows += [(f"0-{user}", "0-c", START) for user in "uv" if batch_id == 5]
        job.process(frame(spark, rows, job.input_schema), batch_id)
    expected = [(f"{batch_id}-a", f"{batch_id}-b", 3) for batch_id in range(6)]
    expected += [("0-a", "0-c", 2), ("0-b", "0-c", 2)]
    assert collect_sorted_tuples(job.result().drop("frequent_at")) == sorted(expected)
