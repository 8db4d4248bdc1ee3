"""Test the batch jobs end to end, including interrupted runs and reruns.

All inputs are synthetic except for the worked example, which has a known result.
"""

import hashlib
from datetime import datetime
from fractions import Fraction
from itertools import groupby

import pytest

from basketloom.cli import main
from basketloom.jobs.comparison import FolderMatchTable, TermIndex
from basketloom.jobs.ingest import CsvLoader
from basketloom.jobs.itemset_tables import ItemsetTable, mine_into_table
from basketloom.jobs.mining_report import (
    BY_ITEMS,
    BY_ROWS,
    mine_retail_files,
    mine_review_files,
)
from basketloom.sources.folders import Folder
from basketloom.sources.retail import TILL_COLUMNS, read_extract
from tests.brute_force import (
    make_basket_df,
    compute_folder_cosine_scores,
    frame,
    collect_as_dict,
    generate_near_duplicate_files,
    generate_skewed_baskets,
    supports,
    count_terms,
    collect_sorted_tuples,
)

FILE_SCHEMA = "file_path STRING, file_text STRING"
CHANGE_SCHEMA = (
    "change_id BIGINT, file_path STRING, deleted BOOLEAN, "
    "changed_at TIMESTAMP_NTZ, file_text STRING"
)

# Worked example: each user's businesses, and the frequent itemsets at a minimum support of 4.
EXAMPLE_BASKETS = {
    1: [100, 98, 101, 102],
    2: [101, 99, 97, 100],
    3: [98, 103, 105, 102, 97, 99],
    4: [102, 103, 101, 99, 97],
    5: [98, 97],
    6: [101, 102],
    7: [99, 97, 101],
    8: [102, 104, 103, 98, 97, 99],
    9: [97, 98, 99],
    10: [98, 97],
    11: [97, 98, 99],
    12: [100, 101, 108, 98, 106, 105, 107, 102],
    13: [108, 100, 105, 102, 107, 98, 99, 103, 106, 101],
    14: [97],
    15: [97, 99, 101],
    16: [98, 101, 100, 99],
    17: [97, 99],
    18: [98, 99, 97],
    19: [102, 97, 98],
}
EXAMPLE_ITEMSETS = """
100 101 102 103 97 98 99
100,101 100,98 101,102 101,97 101,98 101,99 102,103 102,97 102,98 102,99 103,99 97,98 97,99 98,99
100,101,98 101,97,99 102,103,99 97,98,99"""

EXPORT_LINES = [
    ",".join(f'"{name.upper()}"' for name in TILL_COLUMNS),
    *(
        f'"1/2/2024","{customer}","<25","Others, abroad","110411","{product}","1","2","3"'
        for customer, products in {
            "01": "07 8",
            "02": "7 8 9 00",
            "03": "7 7",
            "3": "9",
        }.items()
        for product in products.split()
    ),
    '"1/2/2024","04","cut',
]


def get_file_mtimes(path):
    return {file: file.stat().st_mtime_ns for file in path.rglob("*") if file.is_file()}


def read_report(output_path):
    return "".join(
        part.read_text() for part in sorted(output_path.glob("report/part-*"))
    )


def format_report_block(itemsets):
    by_size = groupby(sorted(sorted(itemsets), key=len), len)
    return "\n\n".join(
        "\n".join("('" + "', '".join(s) + "')" for s in group) for _, group in by_size
    )


def compute_example_candidates(chunk_count):
    chunks = {}
    for user, basket in EXAMPLE_BASKETS.items():
        chunk_id = (
            int(hashlib.md5(str(user).encode()).hexdigest()[:8], 16) % chunk_count
        )
        chunks.setdefault(chunk_id, []).append(list(map(str, basket)))
    support_ratio = Fraction(4, len(EXAMPLE_BASKETS))
    return {
        itemset
        for baskets in chunks.values()
        for itemset in supports(baskets, support_ratio * len(baskets))
    }


def fail_to_publish(*_):
    raise OSError("stopped")


@pytest.fixture
def example_file(tmp_path):
    lines = [
        f"{user},{item}" for user, basket in EXAMPLE_BASKETS.items() for item in basket
    ]
    (tmp_path / "reviews.csv").write_text(
        "\n".join(["user_id,business_id", *lines, "broken"])
    )
    return str(tmp_path / "reviews.csv")


@pytest.fixture
def export_file(tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(EXPORT_LINES))
    return str(tmp_path / "export.csv")


def test_worked_example_produces_expected_report(spark, example_file, tmp_path, capsys):
    main(["mine-reviews", "1", "4", example_file, str(tmp_path / "out")])
    assert capsys.readouterr().out.startswith("25 frequent itemsets")

    report = read_report(tmp_path / "out")
    expected_blocks = [
        "\n".join(
            "('" + itemset.replace(",", "', '") + "')" for itemset in line.split()
        )
        for line in EXAMPLE_ITEMSETS.strip().splitlines()
    ]
    assert report.startswith(
        f"Candidates:\n{format_report_block(compute_example_candidates(2))}\n\nFrequent"
    )
    assert report.endswith(
        "\n\nFrequent Itemsets:\n" + "\n\n".join(expected_blocks) + "\n"
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert collect_sorted_tuples(rejected_df, "line_no", "line_text", "reason") == [
        (76, "broken", "short")
    ]


def test_more_chunks_add_candidates_without_changing_frequent_itemsets(
    spark, example_file, tmp_path
):
    itemsets = collect_as_dict(
        mine_review_files(spark, 1, 4, example_file, str(tmp_path), chunks=3)
    )
    assert {",".join(itemset) for itemset in itemsets} == set(EXAMPLE_ITEMSETS.split())
    entries_df = spark.read.text(str(tmp_path / "report")).where(
        "startswith(value, '(')"
    )
    assert entries_df.count() > 2 * len(itemsets)
    candidates = format_report_block(compute_example_candidates(3))
    assert read_report(tmp_path).startswith(f"Candidates:\n{candidates}\n\nFrequent")


def test_case_two_swaps_baskets_and_items_and_invalid_case_raises(
    spark, example_file, tmp_path
):
    assert collect_as_dict(
        mine_review_files(spark, 2, 9, example_file, str(tmp_path))
    ) == {("13",): 10}
    with pytest.raises(ValueError, match="case must be"):
        mine_review_files(spark, 3, 9, example_file, str(tmp_path))


def test_retail_job_from_csv(spark, export_file, tmp_path):
    itemsets_df = mine_retail_files(spark, 1, 2, export_file, str(tmp_path))
    assert collect_as_dict(itemsets_df) == {("7",): 2, ("8",): 2, ("7", "8"): 2}
    extract_rows = collect_sorted_tuples(
        read_extract(spark, str(tmp_path / "customer_product"))
    )
    assert (len(extract_rows), extract_rows[0]) == (9, ("1/2/2024-01", "7"))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")), "reason"
    ) == [("malformed",)]


@pytest.mark.parametrize("input_format", ["csv", "parquet"])
def test_row_filter_job_normalizes_customer_ids_and_counts_duplicates(
    spark, export_file, tmp_path, input_format
):
    input_path = export_file
    if input_format == "parquet":
        main(["load", "retail", export_file, str(tmp_path)])
        input_path = str(tmp_path / "records")
    itemsets_df = mine_retail_files(
        spark, 2, 2, input_path, str(tmp_path), input_format, BY_ROWS
    )
    assert collect_as_dict(itemsets_df) == {("7",): 2, ("9",): 2, ("7", "9"): 2}
    assert ("zero_product",) in collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejected")), "reason"
    )


@pytest.mark.parametrize("rule", [BY_ITEMS, BY_ROWS], ids=["items", "rows"])
def test_mining_extract_matches_mining_raw_files(spark, tmp_path, rule):
    customers = ['"a,b"', '"say ""hi"""', '" padded "', '"back\\"', "CUSTOMER_ID", "#"]
    edge_case_lines = [
        f"DATE,{customer},,,,{product},,,"
        for customer in customers
        for product in (7, 8, 5)
    ]
    (tmp_path / "export.csv").write_text("\n".join(EXPORT_LINES + edge_case_lines))
    export_path = str(tmp_path / "export.csv")
    raw_output = tmp_path / "raw"
    extract_output = tmp_path / "again"
    expected = collect_as_dict(
        mine_retail_files(spark, 1, 4, export_path, str(raw_output), "csv", rule)
    )
    extract_path = str(raw_output / "customer_product")
    assert expected["5", "7", "8"] == len(customers)
    assert (
        collect_as_dict(
            mine_retail_files(
                spark, 1, 4, extract_path, str(extract_output), "extract", rule
            )
        )
        == expected
    )
    assert read_report(extract_output) == read_report(raw_output)


def test_loader_rejects_overwritten_file(spark, tmp_path):
    file = tmp_path / "in.csv"
    loader = CsvLoader.for_reviews(spark, str(tmp_path / "tables"))
    file.write_text("user_id,business_id\n1,2\nbroken")
    loader.load_files(str(file))
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    for line_no, rows in ((2, "1,2,more\nbroken\n5,6"), (3, "1,2\n3,4\n5,6")):
        file.write_text(f"user_id,business_id\n{rows}")
        with pytest.raises(ValueError, match=f"line {line_no} of .*in.csv has changed"):
            loader.load_files(str(file))
    assert get_file_mtimes(tmp_path / "tables") == mtimes_before


def test_reload_appends_only_new_lines(spark, example_file, tmp_path):
    loader = CsvLoader.for_reviews(spark, str(tmp_path / "tables"))
    loader.load_files(example_file)
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    loader.load_files(example_file)
    assert get_file_mtimes(tmp_path / "tables") == mtimes_before

    with open(example_file, "a") as file:
        file.write("\n1,100")
    loader.load_files(example_file)
    assert collect_as_dict(loader.ledger().groupBy("outcome").count()) == {
        "header": 1,
        "ok": 75,
        "short": 1,
    }


def test_interrupted_mining_resumes_without_rewriting_completed_partitions(
    spark, tmp_path
):
    baskets = generate_skewed_baskets(seed=7) | {
        f"bundle{i}": list("vwxyz") for i in range(8)
    }
    basket_df = make_basket_df(spark, baskets)
    path = str(tmp_path)
    expected = supports((items for items in baskets.values() if len(set(items)) > 1), 8)
    assert max(map(len, expected)) > 3

    mine_into_table(basket_df, 1, 8, path, up_to_size=3)
    (tmp_path / "k=3" / "_SUCCESS").unlink()
    completed_mtimes = get_file_mtimes(tmp_path / "k=1") | get_file_mtimes(
        tmp_path / "k=2"
    )
    for settings in ((0, 8), (1, 9)):
        with pytest.raises(ValueError, match="was started with"):
            mine_into_table(basket_df, *settings, path)

    assert collect_as_dict(mine_into_table(basket_df, 1, 8, path)) == expected
    assert collect_as_dict(spark.read.parquet(path), "itemset", "support") == expected
    resumed_mtimes = get_file_mtimes(tmp_path)
    assert completed_mtimes.items() <= resumed_mtimes.items()
    assert collect_as_dict(mine_into_table(basket_df, 1, 8, path)) == expected
    assert get_file_mtimes(tmp_path) == resumed_mtimes


def test_itemset_merges_are_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    schema = "itemset ARRAY<STRING>, support BIGINT"
    old_df = frame(spark, [(["a"], 5), (["b"], 5), (["c"], 5)], schema)
    new_df = frame(spark, [(["a"], 5), (["b"], 6), (["a", "b"], 4)], schema)
    table = ItemsetTable(spark, str(tmp_path))
    table.merge(old_df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_into", fail_to_publish)
        table.merge(new_df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(old_df)

    assert collect_as_dict(table.merge(new_df), "itemset", "merge_action") == {
        ("a",): "keep",
        ("b",): "update",
        ("c",): "delete",
        ("a", "b"): "insert",
    }
    mtimes_before = get_file_mtimes(tmp_path)
    table.merge(new_df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(new_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compare_folders_and_compare_texts_commands(spark, tmp_path, capsys):
    files = {"t/a.py": "aa bb", "t/b.py": "bb cc", "t/__init__.py": ""}
    files |= {"t/other_ending.txt": "aa", "alone.py": "aa"}
    (tmp_path / "in" / "t").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    main(["compare-folders", str(tmp_path / "in"), str(tmp_path)])
    scores = collect_as_dict(
        spark.read.parquet(str(tmp_path / "scores")), "path_a", "path_b", "score"
    )
    assert scores == pytest.approx(compute_folder_cosine_scores(files))

    main(["compare-texts", "Two words", "words, two"])
    assert capsys.readouterr().out.endswith("1.000000\n")


def test_term_index_handles_out_of_order_and_replayed_changes(spark, tmp_path):
    earlier_ts = datetime(2024, 1, 1)
    later_ts = datetime(2024, 1, 2)
    files = {
        "a.py": "old words",
        "b.py": "words words",
        "c.py": "gone",
        "d.txt": "words",
    }
    newer_changes = [
        (1, "a.py", False, later_ts, "lost tie"),
        (2, "a.py", False, later_ts, "new words"),
        (3, "c.py", True, later_ts, "ignored"),
        (4, "never.py", True, later_ts, None),
    ]
    older_changes = [
        (5, "a.py", True, earlier_ts, None),
        (6, "c.py", False, earlier_ts, "stale"),
        (7, "e.py", False, earlier_ts, "new"),
    ]
    index = TermIndex(spark, str(tmp_path))
    index.build(frame(spark, files.items(), FILE_SCHEMA))
    index.apply(frame(spark, newer_changes, CHANGE_SCHEMA))
    index.apply(frame(spark, older_changes, CHANGE_SCHEMA))
    mtimes_before = get_file_mtimes(tmp_path)
    index.apply(frame(spark, newer_changes + older_changes, CHANGE_SCHEMA))

    final_files = {"a.py": "new words", "b.py": "words words", "e.py": "new"}
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_tuples(index.read()) == sorted(
        (path, term, count, 2)
        for path in final_files
        for term, count in count_terms(final_files[path]).items()
    )


def test_recomputes_matches_only_for_changed_folders(spark, tmp_path):
    files = generate_near_duplicate_files(seed=3) | {
        "gone/a.py": "same",
        "gone/b.py": "same",
    }
    edits = {"x/copy0.py": "rewritten", "x/new.py": files["x/copy1.py"]}
    edits |= {"gone/a.py": None, "gone/b.py": None}
    change_log = [
        (change_id, path, text is None, datetime(2024, 1, 1), text)
        for change_id, (path, text) in enumerate(edits.items())
    ]
    files_df = frame(spark, files.items(), FILE_SCHEMA)
    changes_df = frame(spark, change_log, CHANGE_SCHEMA)
    table = FolderMatchTable(spark, str(tmp_path), 0.8)
    table.build(files_df)
    table.apply(files_df, changes_df)
    mtimes_before = get_file_mtimes(tmp_path)
    table.apply(files_df, changes_df)

    remaining_files = {
        path: text for path, text in (files | edits).items() if "gone" not in path
    }
    expected = {
        pair: score
        for pair, score in compute_folder_cosine_scores(remaining_files).items()
        if score >= 0.8
    }
    assert collect_as_dict(table.read(), "path_a", "path_b", "score") == pytest.approx(
        expected
    )
    rewritten_df = spark.read.parquet(str(tmp_path / "changes"))
    assert set(collect_sorted_tuples(rewritten_df, "folder")) == {("x",), ("gone",)}
    assert get_file_mtimes(tmp_path) == mtimes_before
