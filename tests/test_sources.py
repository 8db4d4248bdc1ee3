"""Tests for readers, writers and stored tables, using synthetic and deliberately malformed data."""

from pathlib import Path

import pytest

from basketloom.sources import retail, stored_tables
from basketloom.sources.directories import read_directory
from basketloom.sources.folders import Folder
from basketloom.sources.lines import LINE_SCHEMA, read_lines
from basketloom.sources.report import build_report_entries, write_report
from basketloom.sources.reviews import parse_review_lines
from basketloom.sources.stored_tables import KeyedTable, PartitionedTable
from tests.brute_force import frame, collect_as_dict, collect_sorted_tuples

CANDIDATE_SCHEMA = "itemset ARRAY<STRING>, frequent BOOLEAN"


def make_numbered_lines_df(spark, lines):
    return frame(
        spark,
        [("f", line_no, line) for line_no, line in enumerate(lines, 5)],
        LINE_SCHEMA,
    )


def read_part_files(output_dir):
    return "".join(part.read_text() for part in sorted(Path(output_dir).glob("part-*")))


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {n}" * (n % 4) for n in range(1, 400)], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        rows = collect_sorted_tuples(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(Path(name).name, line_no, text) for name, line_no, text in rows] == [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], 1)
    ]


def test_review_lines_get_first_matching_outcome(spark):
    lines = ["u,b", " 1,02,extra", "", "1;2", ",2", "1,", "u,b", '"1","2"']
    parsed_df = parse_review_lines(make_numbered_lines_df(spark, lines))
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "line_no", "outcome", "user_id", "business_id"
        )
    ] == [
        ("header", None, None),
        ("ok", " 1", "02"),
        ("blank", None, None),
        ("short", None, None),
        ("empty_id", None, None),
        ("empty_id", None, None),
        ("header", None, None),
        ("ok", '"1"', '"2"'),
    ]


def test_transaction_lines_are_parsed_strictly(spark):
    expected_outcomes = {
        "h,h,h,h,h,1,h,h,h": "header",
        '"1/1/2024",007,"","a, ""b""",s," 010 ",-2,1.5,"99999999999"': "ok",
        'd,c,,"' + '""x' * 50_000 + '",,1,,,': "ok",
        "": "blank",
        "d,c,,,,1,,": "malformed",
        "d,c,,,,1,,,,": "malformed",
        'd,c,a"b,,,1,,,': "malformed",
        '"d" ,c,,,,1,,,': "malformed",
        '"' + "x," * 50_000: "malformed",
        'd,"",,,,x,,,': "missing_key",
        "d,c,,,,1x,,,": "bad_product",
        "d,c,,,,,,,": "bad_product",
    }
    parsed_rows = (
        retail.parse_till_lines(make_numbered_lines_df(spark, expected_outcomes))
        .orderBy("line_no")
        .collect()
    )
    assert [row.outcome for row in parsed_rows] == list(expected_outcomes.values())
    assert parsed_rows[1][4:] == (
        "1/1/2024",
        "007",
        None,
        'a, "b"',
        "s",
        " 010 ",
        -2,
        None,
        None,
    )
    assert parsed_rows[2].pin_code == '"x' * 50_000
    assert set(parsed_rows[-1][4:]) == {None}


def test_default_and_stripped_cleaning_handle_zeros_differently(spark):
    rows = [("d", "007", "010"), ("d", "00", "5"), ("d", "7", "00")]
    rows += [("", "7", "1"), ("d", "7", None)]
    transactions_df = frame(
        spark, rows, "transaction_dt STRING, customer_id STRING, product_id STRING"
    )
    assert collect_sorted_tuples(retail.till_items(transactions_df)) == [
        ("d-00", "5"),
        ("d-007", "10"),
        ("d-7", "0"),
    ]
    assert collect_sorted_tuples(retail.stripped_till_items(transactions_df)) == [
        ("d-", "5"),
        ("d-7", "10"),
    ]
    assert collect_sorted_tuples(
        retail.skipped_lines(transactions_df, retail.stripped_skip_reason()), "reason"
    ) == [
        ("bad_product",),
        ("missing_key",),
        ("zero_product",),
    ]


def test_watchlist_entry_with_any_bad_product_is_invalid(spark):
    product_lists = [["97", " 0100", "097"], [], None, ["1", None], ["1", "x"]]
    watchlist_df = frame(
        spark, enumerate(product_lists), "watch_id LONG, product_ids ARRAY<STRING>"
    )
    assert collect_as_dict(retail.parse_watchlist_itemsets(watchlist_df)) == {
        0: ("100", "97"),
        **dict.fromkeys([1, 2, 3, 4]),
    }


def test_extract_round_trips_and_overwrites_previous_output(spark, tmp_path):
    keys = [" d-c ", 'a,"b"-\\', "#-1", "é-\n-\r", "DATE-CUSTOMER_ID", "d-c", "d-c"]
    df = frame(spark, [(key, "1") for key in keys], "basket_key STRING, item STRING")
    retail.write_extract(df.limit(1), str(tmp_path))
    path = retail.write_extract(df.repartition(3), str(tmp_path))
    assert collect_sorted_tuples(
        retail.read_extract(spark, path)
    ) == collect_sorted_tuples(df)
    assert read_part_files(path).startswith("DATE-CUSTOMER_ID,Product_ID\n")


def test_report_sorts_by_size_then_lexicographically(spark, tmp_path):
    rows = [(["1 ", "2"], False), (["97"], True), (["1", "3"], True), (["100"], False)]
    candidates_df = frame(spark, rows, CANDIDATE_SCHEMA)
    assert read_part_files(write_report(candidates_df, str(tmp_path))) == (
        "Candidates:\n('100')\n('97')\n\n('1', '3')\n('1 ', '2')\n\n"
        "Frequent Itemsets:\n('97')\n\n('1', '3')\n"
    )
    assert collect_sorted_tuples(build_report_entries(candidates_df))[3:] == [
        ("Candidates", 4, 2, "('1 ', '2')"),
        ("Frequent Itemsets", 1, 1, "('97')"),
        ("Frequent Itemsets", 2, 2, "('1', '3')"),
    ]


def test_empty_report_has_both_headings(spark, tmp_path):
    path = write_report(frame(spark, [], CANDIDATE_SCHEMA), str(tmp_path))
    assert read_part_files(path) == "Candidates:\n\nFrequent Itemsets:\n"


def test_read_directory_includes_empty_hidden_and_unreadable_files(spark, tmp_path):
    (tmp_path / "é d" / "deep").mkdir(parents=True)
    contents = {"a.py": b"x\r\ny", "é d/__init__.py": b"", "é d/deep/.b.py": b"\xffok"}
    contents["other_ending.PY"] = b"z"
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    # This path is listed as a regular file, but reading it fails regardless of user permissions.
    (tmp_path / "broken.py").symlink_to("/proc/self/mem")
    assert collect_as_dict(read_directory(spark, str(tmp_path), ".py")) == {
        "a.py": "x\r\ny",
        "broken.py": None,
        "é d/__init__.py": "",
        "é d/deep/.b.py": "\ufffdok",
    }


def test_failed_write_preserves_previous_output(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    path = folder.publish("out", spark.range(3).write.parquet)

    def write_then_fail(staging_path):
        spark.range(9).write.parquet(staging_path)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        folder.publish("out", write_then_fail)
    assert spark.read.parquet(path).count() == 3


def test_partition_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id BIGINT")
    table.add(spark.range(1), 0)
    table.add(spark.range(50), 0)
    table.add(spark.range(50), 1)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [(0, 0)]
    table.add(spark.range(7, 8))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(str(tmp_path)))
        == [(0, 0), (7, 1)]
    )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "_CHANGES_PER_SNAPSHOT", 2)
    schema = "key STRING, value INT"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    steps = [
        ([("a", 1), ("a", 2), ("b", 1)], [], [("a", 1), ("a", 2), ("b", 1)]),
        ([("a", 3), ("c", 1)], [], [("a", 3), ("b", 1), ("c", 1)]),
        ([], [("b",), ("unknown",)], [("a", 3), ("c", 1)]),
        ([("b", 2)], [("c",)], [("a", 3), ("b", 2)]),
        ([("c", 5)], [], [("a", 3), ("b", 2), ("c", 5)]),
    ]
    for upserts, deleted_keys, _ in steps:
        table.merge(
            frame(spark, upserts, schema), frame(spark, deleted_keys, "key STRING")
        )
    table.merge(frame(spark, [("repeated", 0)], schema), version=4)
    assert [collect_sorted_tuples(table.read(before=n + 1)) for n in range(5)] == [
        step[2] for step in steps
    ]
    assert (tmp_path / "snapshots" / "version=3").exists()
