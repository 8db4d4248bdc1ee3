"""Generate small synthetic versions of all input tables, far dirtier and more skewed than real data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from basketloom.sources.lines import LINE_SCHEMA
from basketloom.sources.retail import TILL_FIELDS
from basketloom.sources.reviews import REVIEW_SCHEMA
from basketloom.sources.submissions import SUBMISSION_SCHEMA
from tests.brute_force import make_arrow_table, generate_near_duplicate_files

# IDs that sort differently by code point than as numbers, as UTF-16, or once joined by commas.
EDGE_CASE_IDS = [
    "1",
    "1 ",
    "1!",
    " 1",
    "01",
    "100",
    "97",
    "a:b",
    "A",
    "é",
    "ｚ",
    "𝒳",
    "'",
    '"',
]
EDGE_CASE_DATES = [
    "01/05/2024",
    "2024-01-05",
    "2/30/2024",
    "1/5/24",
    " 1/5/2024",
    "",
    None,
]
EDGE_CASE_PRODUCTS = [
    "0",
    "000",
    " 007 ",
    "9" * 25,
    "0" + "9" * 25,
    "7x",
    "-7",
    "٧",
    " ",
    "",
    None,
]
NEW_YEAR = datetime(2024, 1, 1)


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    tables = {
        **_generate_retail_tables(rng),
        **_generate_review_tables(rng),
        **_generate_text_tables(rng, seed),
        **_generate_warehouse_tables(rng),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")


def _random_timestamp(rng):
    """Return one of a few timestamps, so ties are common. Some fall on the year boundary."""
    offset = timedelta(days=rng.choice([-61, -9, 0, 0, 20]))
    return NEW_YEAR + offset - timedelta(microseconds=rng.randrange(2))


def _split_into_files(rng, header, lines):
    """Split lines into files with line-number gaps, whose first line may be blank or look like data."""
    first_lines = {"usual.csv": header, "blank first.csv": "", "headless.csv": lines[0]}
    body = [*lines, header, header, "", "", lines[0]]
    return [
        ("only header.csv", 7, header),
        *((name, 2, first_line) for name, first_line in first_lines.items()),
        *(
            (rng.choice(list(first_lines)), line_no, line)
            for line_no, line in enumerate(body, 3)
        ),
    ]


def _generate_retail_tables(rng):
    choice = rng.choice
    days = [
        NEW_YEAR + timedelta(n) for n in (-62, -61, -60, -8, -7, -2, -1, 0, 1, 6, 7, 60)
    ]
    customers = [
        None,
        "",
        "0",
        "000",
        "7",
        "007",
        "7-",
        " ",
        "é",
        *map(str, range(10, 34)),
    ]
    bundles = [
        ["1", "100", "97"],
        ["2", "20", "200", "97"],
        ["0", "9" * 25],
        ["7", "70"],
    ]
    transactions = []
    for customer in customers:
        for day in rng.sample(days, 10):
            date_text = choice(
                [f"{day.month}/{day.day}/{day.year}"] * 40 + EDGE_CASE_DATES
            )
            products = ["5", "5", *rng.sample(EDGE_CASE_PRODUCTS, 2)]
            products += [p for bundle in bundles if rng.random() < 0.5 for p in bundle]
            products += map(
                str, rng.sample(range(300, 700), choice([0, 2, 11, 13, 15, 18]))
            )
            for product in products:
                demographics = (
                    choice(["<25", "<25", "unknown", "", None]),
                    choice(["115", None]),
                )
                subclass = choice(["110411", "110411", "120107", "5", " 5", "", None])
                measures = (choice([1, 1, 1, -3, 2**31 - 1, None]) for _ in range(3))
                loaded_at = day + timedelta(choice([0] * 20 + [1, 7, 8, 13, 14, 70]))
                transactions.append(
                    (
                        date_text,
                        customer,
                        *demographics,
                        subclass,
                        product,
                        *measures,
                        loaded_at,
                    )
                )

    def format_csv_field(value):
        text = "" if value is None else str(value)
        return choice(
            [f'"{text}"'] * 60
            + [text] * 20
            + [f'"{text},""x"""', f'{text}"', f"{text},"]
        )

    lines = [",".join(map(format_csv_field, row[:9])) for row in transactions]
    watchlist = [
        None,
        [],
        [None],
        ["5", None],
        ["5", "05"],
        ["5"],
        ["5", "31337"],
        *bundles,
        *bundles,
    ]
    watchlist += [[product, "5"] for product in EDGE_CASE_PRODUCTS] + [sum(bundles, [])]
    return {
        "retail_transactions": (
            f"{TILL_FIELDS}, loaded_at TIMESTAMP_NTZ",
            transactions + transactions[:200],
        ),
        "retail_csv_lines": (
            LINE_SCHEMA,
            _split_into_files(rng, "a,b,c,d,e,f,g,h,i", lines),
        ),
        "itemset_watchlist": (
            "watch_id LONG, product_ids ARRAY<STRING>",
            list(enumerate(watchlist)),
        ),
    }


def _generate_review_tables(rng):
    ids = [*EDGE_CASE_IDS * 4, *map(str, range(200, 240)), "", None]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(520)]
    pairs += [
        (user, business) for user in ("twin", "Twin") for business in EDGE_CASE_IDS[:9]
    ]
    suffixes = [""] * 20 + [",extra", ",", "\r"]
    lines = [f"{a or ''},{b or ''}{rng.choice(suffixes)}" for a, b in pairs] + [
        "1;2",
        ",",
    ]
    return {
        "review_pairs": (
            REVIEW_SCHEMA,
            [(*pair, _random_timestamp(rng)) for pair in pairs],
        ),
        "review_csv_lines": (
            LINE_SCHEMA,
            _split_into_files(rng, "user_id,business_id", lines),
        ),
    }


def _generate_text_tables(rng, seed):
    choice = rng.choice
    files = {
        f"{prefix}{path}": text
        and f"{boilerplate}\n" + text.replace(" ", choice(["\n", "(1)\r\n\n\t"]))
        for prefix, boilerplate in (("", "import sys"), ("é /", "\ufeff# Été"))
        for path, text in generate_near_duplicate_files(seed).items()
    }
    for path in (".py", "/.py", "x/upper.PY", "x/old.py.bak", "x/𝒳.py", "x/ｚ.py"):
        files[path] = files["x/copy0.py"]
    files["x/renamed.py"] = files["x/copy0.py"].replace("w", "name")
    files |= {f"unalike/{i}.py": f"only{i % 8}" for i in range(9)}
    paths = [*files, "unknown.py", None]
    texts = list(files.values())

    submissions = [
        (p, choice([None, 1, 1, 1, 2, 3, 4]), _random_timestamp(rng), t)
        for p, t in files.items()
    ]
    changed_paths = [*rng.sample(list(files), 12), "new/a.py", "new/b.py"]
    changes = [
        (
            n,
            choice(changed_paths),
            choice([True, False, False]),
            _random_timestamp(rng),
            choice(texts),
        )
        for n in range(40)
    ]
    path_pairs = [
        (choice([choice(paths), "x/copy0.py"]), choice(paths)) for _ in range(150)
    ]
    path_pairs += [(path, path) for path in ("x/copy0.py", "x/null.py", None)]
    requests = [
        (n, *p, _random_timestamp(rng), choice([True, False, None]))
        for n, p in enumerate(path_pairs)
    ]
    return {
        "submission_files": (SUBMISSION_SCHEMA, submissions),
        "submission_changes": (
            "change_id LONG, file_path STRING, deleted BOOLEAN, "
            "changed_at TIMESTAMP_NTZ, file_text STRING",
            changes,
        ),
        "comparison_requests": (
            "request_id LONG, path_a STRING, path_b STRING, "
            "requested_at TIMESTAMP_NTZ, copied BOOLEAN",
            requests,
        ),
        "text_pairs": (
            "pair_id LONG, text_a STRING, text_b STRING",
            [(n, choice(texts), choice(texts)) for n in range(100)],
        ),
        "documents": ("doc_id LONG, text STRING", list(enumerate(texts, -5))),
    }


def _generate_warehouse_tables(rng):
    choice = rng.choice
    brands = [*EDGE_CASE_IDS[:8], "", None]
    timestamps = [None, *(_random_timestamp(rng) for _ in range(9))]
    orders = [
        (key, choice([None, *range(30)]), choice(timestamps)) for key in range(99)
    ]
    line_items = [
        (choice([0, choice(range(110))]), choice([None, *range(22)]))
        for _ in range(900)
    ]
    return {
        "orders": (
            "o_orderkey LONG, o_custkey LONG, o_orderdate TIMESTAMP_NTZ",
            orders,
        ),
        "lineitem": ("l_orderkey LONG, l_partkey LONG", line_items),
        "part": ("p_partkey LONG, p_brand STRING", list(enumerate(brands * 2))),
    }
