"""Test that a micro-batch re-aggregates only rows that may match history, using synthetic sales."""

from basketloom.streaming import arrivals
from basketloom.streaming.retail import WatchlistStream
from tests.brute_force import frame, collect_sorted_tuples


def test_only_rows_for_previously_seen_dates_are_merged_with_history(
    spark, tmp_path, monkeypatch
):
    merged_row_counts = []
    original_count_keys = arrivals.count_keys

    def spy_count_keys(df, keys):
        merged_row_counts.append(df.count())
        return original_count_keys(df, keys)

    monkeypatch.setattr(arrivals, "count_keys", spy_count_keys)
    watchlist_df = frame(
        spark, [(7, ["1", "2"])], "watch_id BIGINT, product_ids ARRAY<STRING>"
    )
    job = WatchlistStream(spark, str(tmp_path), watchlist_df, 2)
    first_batch = [("1/2/2024", f"c{n}", "1", 10) for n in range(20)]
    second_batch = [
        ("1/3/2024", f"c{n}", item, 30 + n) for n in range(20) for item in "123"
    ]
    for batch_id, rows in enumerate(
        [first_batch, [*second_batch, ("1/2/2024", "c0", "2", 20)]]
    ):
        job.process(frame(spark, rows, job.input_schema), batch_id)

    alerts = [
        (watch_id, support, alert_time.microsecond)
        for watch_id, support, alert_time in collect_sorted_tuples(job.result())
    ]
    assert alerts == [(7, 21, 30)]
    assert merged_row_counts == [0, 1]
