"""DuckDB reference SQL for the basket queries."""

from basketloom.queries.inputs_sql import (
    REVIEWS,
    TILL,
    WATCHLIST_CTES,
    basket_count,
    item_pairs_cte,
)

REVIEW_BASKETS = f"""
WITH {REVIEWS}
SELECT case_no, basket_key, string_agg(item, ',' ORDER BY item) AS items, count(*) AS item_count
FROM (SELECT 1 AS case_no, basket_key, item FROM reviews
      UNION ALL SELECT 2, item, basket_key FROM reviews)
GROUP BY case_no, basket_key"""

QUALIFIED_BASKETS = f"""
WITH {TILL}
SELECT basket_key, string_agg(item, ',' ORDER BY item) AS items, count(*)::INT AS item_count
FROM kept GROUP BY basket_key"""

BASKET_ITEM_LISTS = f"""
WITH {TILL}
SELECT stripped_key AS basket_key, row_number() OVER (ORDER BY stripped_key) AS basket_no,
       string_agg(item, ',' ORDER BY length(item), item) AS items,
       count(*)::INT AS row_count, count(DISTINCT item)::INT AS distinct_items
FROM kept_rows GROUP BY stripped_key"""

BASKET_SIZE_PROFILE = f"""
WITH {TILL},
sizes AS (SELECT count(DISTINCT item) AS items, count(*) AS lines FROM till GROUP BY basket_key)
SELECT items::INT AS item_count, count(*) AS baskets,
       (SELECT count(*) FROM sizes s WHERE s.items > own.items) AS kept_by_items,
       (SELECT count(*) FROM sizes s WHERE s.lines > own.items) AS kept_by_rows,
       (SELECT count(*) FROM sizes) AS total_baskets
FROM sizes own GROUP BY items"""

ITEM_SUPPORTS = f"""
WITH {TILL}
SELECT item, count(*) AS support, count(*) / {basket_count("baskets")} AS basket_share,
       count(*) FILTER (size > 20) AS kept_support, kept_support >= 50 AS frequent
FROM baskets GROUP BY item"""

PAIR_SUPPORTS = f"""
WITH {TILL},
popular AS (SELECT * FROM kept QUALIFY count(*) OVER (PARTITION BY item) >= 50),
{item_pairs_cte("popular", 1)}
SELECT item_a, item_b, support, support >= 50 AS frequent FROM pairs WHERE item_a < item_b"""

WATCHLIST_SUPPORTS = f"""
WITH {TILL}, {WATCHLIST_CTES}
SELECT watch_id, array_to_string(items, ',') AS itemset, len(items)::INT AS k,
       if(items IS NOT NULL, coalesce(n, 0), NULL) AS support, support >= 50 AS frequent
FROM itemset_watchlist
LEFT JOIN watched USING (watch_id)
LEFT JOIN (SELECT watch_id, count(*) AS n FROM watched_in GROUP BY watch_id) USING (watch_id)"""

WATCHLIST_BASKETS = f"""
WITH {TILL}, {WATCHLIST_CTES}
SELECT watch_id, basket_key, other_items::INT AS other_items FROM watched_in"""
