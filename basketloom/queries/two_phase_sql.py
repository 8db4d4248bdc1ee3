"""DuckDB SQL equivalents of the SON (two-phase) mining queries."""

from basketloom.queries.inputs_sql import (
    EXPORT_LINES,
    REVIEW_LINES,
    TILL,
    basket_count,
    frequent_itemsets_ctes,
)

_ITEMSETS = "SELECT itemset, k, support FROM frequent"
_KEY_HASH = "('0x' || substr(md5(basket_key), 1, 8))::BIGINT"


def _review_job_sql(key_col: str, item_col: str, min_support: int) -> str:
    return f"""
WITH RECURSIVE {REVIEW_LINES},
pairs AS (SELECT {key_col} AS basket_key, {item_col} AS item FROM review_lines WHERE outcome = 'ok'),
{frequent_itemsets_ctes("pairs", min_support)}
{_ITEMSETS}"""


def _local_candidates_ctes(chunk_counts: str) -> str:
    chunk_struct = "{'chunks': chunks, 'id': id, 'baskets': m}"
    return f"""{TILL},
chunked AS (
    SELECT *, count(DISTINCT basket_key) OVER (PARTITION BY chunks, id) AS m
    FROM (SELECT *, ({_KEY_HASH} % chunks)::INT AS id
          FROM (SELECT *, unnest({chunk_counts}) AS chunks FROM kept))),
{frequent_itemsets_ctes("chunked", f"50 * m / {basket_count('kept')}", chunk_struct, "nominated")}"""


BUSINESS_ITEMSETS_JOB = _review_job_sql("user_id", "business_id", 4)

USER_ITEMSETS_JOB = _review_job_sql("business_id", "user_id", 9)

RETAIL_ITEMSETS_JOB = (
    f"WITH RECURSIVE {TILL}, {frequent_itemsets_ctes('kept', 50)} {_ITEMSETS}"
)

RETAIL_ROW_FILTER_ITEMSETS_JOB = (
    f"WITH RECURSIVE {TILL}, {frequent_itemsets_ctes('kept_by_rows', 50)} {_ITEMSETS}"
)

RETAIL_CSV_ITEMSETS_JOB = f"""
WITH RECURSIVE {EXPORT_LINES},
kept AS (
    SELECT * FROM export_items QUALIFY count(DISTINCT item) OVER (PARTITION BY basket_key) > 1),
{frequent_itemsets_ctes("kept", 50)}
{_ITEMSETS}"""

EXTRACT_ITEMSETS_JOB = f"""
WITH RECURSIVE {EXPORT_LINES},
runs(size_filter, min_support) AS (VALUES (20, 50), (1, 100)),
kept AS (
    SELECT * FROM export_items, runs
    QUALIFY count(DISTINCT item) OVER (PARTITION BY basket_key) > size_filter),
{frequent_itemsets_ctes("kept", "min_support", "size_filter")}
SELECT size_filter, min_support, itemset, k, support FROM frequent JOIN runs ON grp = size_filter"""

ITEMSET_REPORT = f"""
WITH RECURSIVE {_local_candidates_ctes("[4]")}, {frequent_itemsets_ctes("kept", 50)}
SELECT block, row_number() OVER (PARTITION BY block ORDER BY k, items) AS entry_no, k,
       '(''' || array_to_string(items, ''', ''') || ''')' AS entry
FROM (SELECT 'Candidates' AS block, k, items FROM nominated
      UNION SELECT 'Frequent Itemsets', k, items FROM frequent)"""

CHUNK_SIZES = f"""
WITH {TILL}
SELECT ({_KEY_HASH} % 4)::INT AS chunk_id, count(DISTINCT basket_key) AS chunk_baskets,
       count(*) AS chunk_items, max(size) AS largest_basket
FROM kept GROUP BY chunk_id"""

SON_LOCAL_CANDIDATES = f"""
WITH RECURSIVE {_local_candidates_ctes("[4]")}
SELECT grp.id AS chunk_id, itemset, k, support AS local_support, grp.baskets AS chunk_baskets
FROM nominated"""

SON_EVEN_CANDIDATES = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept_by_rows", "50 / 4", f"{_KEY_HASH} % 4")}
SELECT grp::INT AS chunk_id, itemset, k, support AS local_support FROM frequent"""

SON_CANDIDATE_VERIFICATION = f"""
WITH RECURSIVE {_local_candidates_ctes("[4]")},
candidates AS MATERIALIZED (
    SELECT items, itemset, k, count(*)::INT AS nominations FROM nominated GROUP BY ALL),
held AS (
    SELECT basket_key, [item] AS items FROM kept
    UNION ALL
    SELECT basket_key, c.items
    FROM held JOIN kept USING (basket_key)
    JOIN candidates c ON c.items = list_append(held.items, item))
SELECT itemset, k, nominations, count(*) AS support, count(*) >= 50 AS frequent
FROM candidates JOIN held USING (items) GROUP BY itemset, k, nominations"""

SON_LEVEL_SUMMARY = f"""
WITH RECURSIVE {_local_candidates_ctes("[1, 2, 4]")}, {frequent_itemsets_ctes("kept", 50)}
SELECT chunk_count, k, count(*) AS candidates, count(support) AS frequent_sets,
       count(*) - count(support) AS false_candidates
FROM (SELECT DISTINCT grp.chunks AS chunk_count, k, items FROM nominated)
LEFT JOIN frequent USING (k, items) GROUP BY chunk_count, k"""
