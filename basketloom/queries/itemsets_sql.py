"""DuckDB reference SQL for the itemset queries."""

from basketloom.queries.inputs_sql import TILL, basket_count, frequent_itemsets_ctes

_CANDIDATE_UNIONS = """
stems AS (
    SELECT items, [i FOR i IN items IF i <> item] AS stem
    FROM (SELECT items, unnest(items) AS item FROM frequent WHERE k > 1)),
unions AS MATERIALIZED (
    SELECT list_sort(list_distinct(a.items || b.items)) AS members,
           array_to_string(members, ',') AS itemset, len(members)::INT AS k,
           count(DISTINCT a.items)::INT AS frequent_subsets
    FROM stems a JOIN stems b USING (stem) WHERE a.items <> b.items GROUP BY members)"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}
SELECT itemset, k, support FROM frequent"""

CANDIDATE_SUPPORTS = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}, {_CANDIDATE_UNIONS},
held AS (
    SELECT list_append(items, item) AS members
    FROM frequent_in JOIN frequent_items USING (basket_key) WHERE item > items[-1])
SELECT itemset, k, count(held.members) AS support, count(held.members) >= 50 AS frequent
FROM unions LEFT JOIN held USING (members) WHERE frequent_subsets = k GROUP BY itemset, k"""

UNPRUNED_CANDIDATES = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", f"greatest(50, {basket_count('kept')} / 100)")}, {_CANDIDATE_UNIONS}
SELECT itemset, k, frequent_subsets, frequent_subsets < k AS prunable FROM unions"""

MAXIMAL_ITEMSETS = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}
SELECT itemset, k, support FROM frequent f
ANTI JOIN (SELECT items, k, unnest(items) AS item FROM frequent) larger
ON larger.item = f.items[1] AND larger.k > f.k AND list_has_all(larger.items, f.items)"""

# The support of the 100th-ranked pair is a lower bound on that of the 100th-ranked itemset.
TOP_ITEMSETS = f"""
WITH RECURSIVE {TILL},
bar AS (
    SELECT count(*) AS n FROM kept a JOIN kept b USING (basket_key) WHERE a.item < b.item
    GROUP BY a.item, b.item ORDER BY n DESC LIMIT 1 OFFSET 99),
{frequent_itemsets_ctes("kept", "coalesce((SELECT n FROM bar), 1)")}
SELECT (row_number() OVER (ORDER BY support DESC, k, itemset))::INT AS rank_no, itemset, k, support
FROM frequent WHERE k > 1 QUALIFY rank_no <= 100"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {TILL},
filtered AS (
    SELECT * FROM (SELECT *, unnest([1, 10, 20, 30]) AS size_filter FROM baskets)
    WHERE size > size_filter),
{frequent_itemsets_ctes("filtered", 50, "size_filter")}
SELECT size_filter, min_support, k, kept_baskets,
       count(*) AS frequent_sets, max(support) AS top_support
FROM (SELECT *, grp AS size_filter, unnest([50, 100, 200]) AS min_support FROM frequent)
JOIN (SELECT size_filter, count(DISTINCT basket_key) AS kept_baskets FROM filtered GROUP BY ALL)
USING (size_filter)
WHERE support >= min_support GROUP BY ALL"""

ITEMSETS_BY_AGE_GROUP = f"""
WITH RECURSIVE {TILL},
aged AS (
    SELECT basket_key, item, coalesce(nullif(age_group, ''), 'unknown') AS age,
           count(DISTINCT basket_key) OVER (PARTITION BY age) AS n
    FROM till),
{frequent_itemsets_ctes("aged", "greatest(20, n / 100)", "struct_pack(age, n)")}
SELECT grp.age AS age_group, itemset, k, support, grp.n AS group_baskets FROM frequent"""

MONTHLY_ITEMSET_TRENDS = f"""
WITH RECURSIVE {TILL},
dated AS (
    SELECT DISTINCT date_trunc('month', sale_date)::DATE AS month_start, basket_key, item
    FROM till WHERE sale_date IS NOT NULL),
{frequent_itemsets_ctes("dated", 50, "month_start")},
followed AS MATERIALIZED (SELECT DISTINCT items, itemset, k FROM frequent),
held AS (
    SELECT month_start, basket_key, [item] AS items FROM dated
    UNION ALL
    SELECT month_start, basket_key, f.items
    FROM held JOIN dated USING (month_start, basket_key)
    JOIN followed f ON f.items = list_append(held.items, item))
SELECT itemset, month_start, k, count(basket_key) AS support, count(basket_key) / n AS basket_share,
       basket_share / nullif(lag(basket_share) OVER (PARTITION BY itemset ORDER BY month_start), 0)
       AS growth
FROM (SELECT * FROM followed,
      (SELECT month_start, count(DISTINCT basket_key) AS n FROM dated GROUP BY ALL))
LEFT JOIN held USING (month_start, items)
GROUP BY itemset, month_start, k, n"""

SUBCLASS_ITEMSETS = f"""
WITH RECURSIVE subclasses AS (
    SELECT transaction_dt || '-' || customer_id AS basket_key, product_subclass AS item
    FROM retail_transactions WHERE transaction_dt <> '' AND customer_id <> '' AND item <> ''),
{frequent_itemsets_ctes("subclasses", f"greatest(50, {basket_count('subclasses')} / 100)")}
SELECT itemset, k, support, support / {basket_count("subclasses")} AS basket_share FROM frequent"""

ORDER_BRAND_ITEMSETS = f"""
WITH RECURSIVE brands AS (
    SELECT o_orderdate::DATE || '/' || o_custkey AS basket_key, p_brand AS item
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE basket_key IS NOT NULL AND item IS NOT NULL
    QUALIFY count(DISTINCT item) OVER (PARTITION BY basket_key) > 3),
{frequent_itemsets_ctes("brands", f"6 * {basket_count('brands')} / 1000")}
SELECT itemset, k, support FROM frequent"""

ITEMSET_REVENUE = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50)}
SELECT itemset, k, support,
       coalesce(sum(amount) FILTER (list_contains(items, item)), 0)::BIGINT AS units,
       coalesce(sum(sales_price) FILTER (list_contains(items, item)), 0)::BIGINT AS revenue,
       coalesce(sum(asset) FILTER (list_contains(items, item)), 0)::BIGINT AS total_cost,
       coalesce(sum(sales_price), 0)::BIGINT AS basket_revenue
FROM frequent JOIN frequent_in USING (items) JOIN till USING (basket_key)
GROUP BY itemset, k, support"""

RETAIL_VARIANT_DIFFERENCES = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("kept", 50, name="one")}, {frequent_itemsets_ctes("kept_by_rows", 50, name="two")}
SELECT itemset, k, one.support AS first_support, two.support AS second_support
FROM one FULL JOIN two USING (itemset, k) WHERE one.support IS DISTINCT FROM two.support"""

RESUMABLE_ITEMSET_TABLE = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("baskets", 50)}
SELECT itemset, k, support FROM frequent"""

INCREMENTAL_ITEMSET_MERGE = f"""
WITH RECURSIVE {TILL},
windows AS (
    SELECT * FROM (SELECT 'old' AS period, * FROM till WHERE loaded_at < '2024-01-01'
                   UNION ALL SELECT 'new', * FROM till WHERE loaded_at >= '2023-11-01')
    QUALIFY count(DISTINCT item) OVER (PARTITION BY period, basket_key) > 20),
{frequent_itemsets_ctes("windows", 50, "period")}
SELECT itemset, k, max(support) FILTER (grp = 'old') AS old_support,
       max(support) FILTER (grp = 'new') AS new_support,
       CASE WHEN old_support IS NULL THEN 'insert' WHEN new_support IS NULL THEN 'delete'
            WHEN old_support <> new_support THEN 'update' ELSE 'keep' END AS merge_action
FROM frequent GROUP BY itemset, k"""

HIGH_REVENUE_ITEMSETS = f"""
WITH RECURSIVE {TILL}, {frequent_itemsets_ctes("baskets", 10)},
sales AS (SELECT basket_key, item, coalesce(sum(sales_price), 0) AS sales FROM till GROUP BY ALL)
SELECT itemset, k, support, sum(sales)::BIGINT AS revenue
FROM (SELECT basket_key, items, unnest(items) AS item FROM frequent_in)
JOIN sales USING (basket_key, item) JOIN frequent USING (items)
GROUP BY ALL HAVING revenue >= 20000"""
