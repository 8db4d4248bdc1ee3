"""DuckDB reference SQL for the review queries."""

from basketloom.queries.inputs_sql import (
    REVIEWS,
    item_pairs_cte,
    frequent_itemsets_ctes,
)

ITEMSET_SUBSETS = f"""
WITH RECURSIVE {REVIEWS}, {frequent_itemsets_ctes("reviews", 4)}
SELECT whole.itemset, removed_id, whole.k, whole.support,
       part.itemset AS smaller_set, part.support AS smaller_support
FROM (SELECT *, unnest(items) AS removed_id FROM frequent) whole
JOIN frequent part ON part.items = [i FOR i IN whole.items IF i <> removed_id]"""

# An itemset is closed if it is the largest among those supported by exactly the same users.
CLOSED_BUSINESS_SETS = f"""
WITH RECURSIVE {REVIEWS}, {frequent_itemsets_ctes("reviews", 4)}
SELECT itemset, k, support FROM frequent
JOIN (SELECT items, list_sort(list(basket_key)) AS users FROM frequent_in GROUP BY items)
USING (items)
QUALIFY k = max(k) OVER (PARTITION BY users)"""

SIMILAR_USERS = f"""
WITH {REVIEWS},
swapped AS (SELECT item AS basket_key, basket_key AS item FROM reviews),
{item_pairs_cte("swapped", 2)}
SELECT item_a AS user_a, item_b AS user_b, support::INT AS shared,
       support / (n_a + n_b - support) AS jaccard
FROM pairs WHERE item_a < item_b AND least(n_a, n_b) >= 4 AND jaccard >= 0.5"""

SIMILAR_BUSINESSES = f"""
WITH {REVIEWS}, {item_pairs_cte("reviews", 4)}
SELECT item_a AS business_id,
       (row_number() OVER (PARTITION BY item_a ORDER BY support * support / n_b DESC, item_b))::INT
       AS rank_no,
       item_b AS neighbour_id, support AS shared, support / sqrt(n_a * n_b) AS score
FROM pairs QUALIFY rank_no <= 10"""

REVIEW_DENSE_CORE = f"""
WITH RECURSIVE {REVIEWS},
peeled AS (
    SELECT 0 AS step, basket_key, item, false AS is_stable FROM reviews
    UNION ALL
    SELECT step + 1, basket_key, item, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY basket_key) >= 4
                    AND count(*) OVER (PARTITION BY item) >= 4 AS stays
          FROM peeled WHERE NOT is_stable)
    QUALIFY stays)
SELECT side, member_id, count(*) FILTER (is_stable) AS core_degree,
       count(*) FILTER (step = 0) AS full_degree
FROM (SELECT 'user' AS side, basket_key AS member_id, * FROM peeled
      UNION ALL SELECT 'business', item, * FROM peeled)
GROUP BY side, member_id HAVING core_degree > 0"""
