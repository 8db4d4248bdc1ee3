"""DuckDB reference SQL for the streaming queries' final results, computed over the full table."""

from basketloom.queries.inputs_sql import (
    EXPORT_LINES,
    REVIEWS,
    TILL,
    WATCHLIST_CTES,
    python_files_cte,
    similarity_ctes,
)

STREAM_RETAIL_FILE_INGEST = f"""
WITH {EXPORT_LINES}
SELECT file_name, count(*) FILTER (outcome = 'header') AS header_lines,
       count(*) FILTER (outcome = 'ok') AS loaded_lines,
       count(*) FILTER (outcome NOT IN ('header', 'ok')) AS rejected_lines
FROM export_lines GROUP BY file_name"""

STREAM_BASKET_UPSERT = f"""
WITH {TILL}
SELECT basket_key, string_agg(item, ',' ORDER BY item) AS items, count(*)::INT AS item_count,
       min(arrived) AS opened_at, max(arrived) AS completed_at
FROM (SELECT basket_key, item, min(loaded_at) AS arrived FROM till GROUP BY ALL)
GROUP BY basket_key"""

STREAM_ITEM_SUPPORTS = f"""
WITH {TILL}
SELECT item, count(*) AS support, count(*) >= 50 AS frequent FROM kept GROUP BY item"""

STREAM_WATCHLIST_ALERTS = f"""
WITH {TILL}, {WATCHLIST_CTES}
SELECT watch_id, count(*) AS support, list_sort(list(completed))[50] AS reached_at
FROM watched_in GROUP BY watch_id HAVING count(*) >= 50"""

STREAM_WEEKLY_PAIRS = f"""
WITH {TILL},
in_time AS (
    SELECT DISTINCT date_trunc('week', sale_date)::DATE AS week_start, basket_key, item
    FROM till WHERE loaded_at < week_start + INTERVAL 14 DAY
    QUALIFY count(*) OVER (PARTITION BY week_start, item) >= 10)
SELECT week_start, a.item AS item_a, b.item AS item_b, count(*) AS support
FROM in_time a JOIN in_time b USING (week_start, basket_key)
WHERE a.item < b.item GROUP BY ALL HAVING count(*) >= 10"""

STREAM_BUSINESS_PAIRS = f"""
WITH {REVIEWS},
completions AS (
    SELECT a.item AS business_a, b.item AS business_b, greatest(a.loaded_at, b.loaded_at) AS done
    FROM reviews a JOIN reviews b USING (basket_key) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= 4)
SELECT business_a, business_b, count(*) AS support, list_sort(list(done))[4] AS frequent_at
FROM completions GROUP BY business_a, business_b"""

STREAM_SUBMISSION_MATCHES = f"""
WITH {python_files_cte()}, {similarity_ctes("folder")},
counts AS (
    SELECT grp, doc, modified_at, term, occurrences AS n,
           sum(occurrences * occurrences) OVER (PARTITION BY doc) AS squares
    FROM docs_counts JOIN docs USING (doc))
SELECT b.doc AS later_path, a.doc AS earlier_path,
       sum(a.n * b.n)
       / sqrt(sum(a.n * a.n) + pow(1 + ln(1.5), 2) * (a.squares - sum(a.n * a.n)))
       / sqrt(sum(b.n * b.n) + pow(1 + ln(1.5), 2) * (b.squares - sum(b.n * b.n))) AS score
FROM counts a JOIN counts b USING (grp, term)
WHERE (a.modified_at, a.doc) < (b.modified_at, b.doc)
GROUP BY a.doc, b.doc, a.squares, b.squares HAVING score >= 0.8"""
