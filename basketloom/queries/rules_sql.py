"""DuckDB reference SQL for the association rule and co-purchase queries."""

from basketloom.queries.inputs_sql import (
    COMPONENTS,
    TILL,
    basket_count,
    item_pairs_cte,
    frequent_itemsets_ctes,
)

_RULES = """
rules AS MATERIALIZED (
    SELECT given.items, given.itemset AS antecedent, consequent, whole.items AS all_items,
           whole.support, given.support AS chances, whole.support / given.support AS confidence
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
    JOIN frequent given ON given.items = [i FOR i IN whole.items IF i <> consequent]
    WHERE 2 * whole.support >= given.support)"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}, {_RULES}
SELECT antecedent, consequent, rules.support, confidence,
       confidence / (single.support / {basket_count("kept")}) AS lift
FROM rules JOIN frequent single ON single.items = [consequent]"""

PRODUCTIVE_RULES = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}, {_RULES},
known AS (SELECT items, support FROM frequent UNION ALL SELECT [], {basket_count("kept")})
SELECT antecedent, consequent, r.support, confidence,
       confidence - max(whole.support / given.support) AS improvement
FROM (SELECT *, unnest(items) AS removed FROM rules) r
JOIN known given ON given.items = [i FOR i IN r.items IF i <> removed]
JOIN known whole ON whole.items = [i FOR i IN r.all_items IF i <> removed]
GROUP BY antecedent, consequent, r.support, confidence
HAVING bool_and(r.support * given.support > whole.support * r.chances)"""

BASKET_RECOMMENDATIONS = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}, {_RULES},
offers AS (
    SELECT basket_key, consequent AS item, max(confidence) AS confidence
    FROM rules JOIN frequent_in USING (items) GROUP BY ALL)
SELECT basket_key,
       (row_number() OVER (PARTITION BY basket_key ORDER BY confidence DESC, item))::INT AS rank_no,
       item, confidence
FROM offers ANTI JOIN kept USING (basket_key, item) QUALIFY rank_no <= 3"""

RULE_HOLDOUT_VALIDATION = f"""
WITH RECURSIVE {TILL},
earlier AS (SELECT * FROM till WHERE sale_date < '2024-01-01'),
later AS (SELECT DISTINCT basket_key, item FROM till WHERE sale_date >= '2024-01-01'),
{frequent_itemsets_ctes("earlier", 50)}, {_RULES},
held AS (
    SELECT basket_key, [item] AS items FROM later
    UNION ALL
    SELECT basket_key, f.items
    FROM held JOIN later USING (basket_key)
    JOIN frequent f ON f.items = list_append(held.items, item)),
tested AS (SELECT items, count(*) AS n FROM held GROUP BY items)
SELECT antecedent, consequent, confidence AS train_confidence,
       coalesce(given.n, 0) AS test_baskets, coalesce(whole.n, 0) AS test_hits,
       test_hits / given.n AS test_confidence
FROM rules
LEFT JOIN tested given ON given.items = rules.items
LEFT JOIN tested whole ON whole.items = rules.all_items"""

BOUGHT_TOGETHER = f"""
WITH {TILL}, {item_pairs_cte("baskets", 50)}
SELECT item_a AS item,
       (row_number() OVER (PARTITION BY item_a ORDER BY support / n_b DESC, item_b))::INT
       AS rank_no,
       item_b AS partner, support, support * {basket_count("baskets")} / (n_a * n_b) AS lift
FROM pairs QUALIFY rank_no <= 5"""

REPEAT_PURCHASE_PAIRS = f"""
WITH {TILL},
visits AS (
    SELECT DISTINCT customer_id, transaction_dt, item,
           count(DISTINCT transaction_dt) OVER (PARTITION BY customer_id) AS customer_baskets
    FROM till QUALIFY count(DISTINCT transaction_dt) OVER (PARTITION BY customer_id, item) >= 5)
SELECT customer_id, a.item AS item_a, b.item AS item_b, count(*) AS support, a.customer_baskets
FROM visits a JOIN visits b USING (customer_id, transaction_dt)
WHERE a.item < b.item GROUP BY ALL HAVING count(*) >= 5"""

FOLLOW_UP_PURCHASES = f"""
WITH {TILL},
bought AS (
    SELECT DISTINCT customer_id, sale_date, item FROM till
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY item) >= 20)
SELECT a.item AS first_item, b.item AS next_item, count(DISTINCT customer_id) AS customers
FROM bought a JOIN bought b USING (customer_id)
WHERE b.sale_date - a.sale_date BETWEEN 1 AND 7 AND a.item <> b.item
GROUP BY ALL HAVING customers >= 20"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE {TILL}, {item_pairs_cte("baskets", 50)},
links AS MATERIALIZED (
    SELECT item_a AS a, item_b AS b FROM pairs WHERE 5 * support >= greatest(n_a, n_b)),
{COMPONENTS}
SELECT node AS item, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
       (SELECT count(*) FROM links WHERE a = node)::INT AS links
FROM components"""
