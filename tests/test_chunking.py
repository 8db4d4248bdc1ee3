"""Test that the review job's chunking limits the number of SON candidates, using synthetic reviews."""

import hashlib

import pytest

from basketloom.jobs.mining_report import mine_review_lines
from basketloom.operators.son import assign_chunks, adaptive_chunk_id, run_son
from tests.brute_force import (
    make_baskets,
    frame,
    collect_as_dict,
    supports,
    collect_sorted_tuples,
)

SMALL_BASKETS = {
    f"u{n}": [f"a{n % 5}", f"b{n % 7}", f"c{n % 2}"][: 1 + n % 3] for n in range(60)
}
# Three users who share the same twenty businesses and hash to the same one of two chunks.
SAME_CHUNK_USERS = [
    f"v{n}" for n in range(30) if hashlib.md5(f"v{n}".encode()).digest()[3] % 2
][:3]
REVIEWS = SMALL_BASKETS | dict.fromkeys(SAME_CHUNK_USERS, [f"d{n}" for n in range(20)])


def test_large_baskets_just_below_min_support_generate_no_candidates(spark, tmp_path):
    pairs = [
        f"{user},{business}" for user, basket in REVIEWS.items() for business in basket
    ]
    rows = [
        ("reviews.csv", *line) for line in enumerate(["user_id,business_id", *pairs], 1)
    ]
    lines_df = frame(spark, rows, "file_name STRING, line_no BIGINT, line_text STRING")
    assert collect_as_dict(
        mine_review_lines(lines_df, 1, 4, str(tmp_path))
    ) == supports(SMALL_BASKETS.values(), 4)
    report = "".join(part.read_text() for part in tmp_path.glob("report/part-*"))
    assert report.count("'d") == 0


@pytest.mark.parametrize("chunk_count", [1, 3])
def test_local_support_threshold_is_proportional_to_chunk_size(spark, chunk_count):
    baskets = make_baskets(spark, REVIEWS)
    chunk_id = adaptive_chunk_id(baskets, 4)
    chunk_by_user = collect_as_dict(
        assign_chunks(baskets, [chunk_count], chunk_id).sizes(),
        "basket_key",
        "chunk_id",
    )
    assert set(chunk_by_user.values()) == set(range(chunk_count))

    expected = set()
    for chunk in range(chunk_count):
        users = [user for user in REVIEWS if chunk_by_user[user] == chunk]
        chunk_baskets = [SMALL_BASKETS[user] for user in users if user in SMALL_BASKETS]
        expected |= set(supports(chunk_baskets, 4 * len(users) / len(REVIEWS)))
    global_supports = supports(SMALL_BASKETS.values())
    candidates_df = run_son(baskets, 4, chunk_count, chunk_id=chunk_id)
    assert collect_sorted_tuples(candidates_df, "itemset", "support") == sorted(
        (s, global_supports[s]) for s in expected
    )
