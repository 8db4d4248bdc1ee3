"""Shared SQL fragments for the DuckDB reference queries. They favour readability over speed."""

SALE_DATE = """
CASE WHEN regexp_full_match(transaction_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND NOT ends_with(transaction_dt, '/0000')
     THEN try_strptime(transaction_dt, '%m/%d/%Y')::DATE END"""

IS_USABLE = """
(transaction_dt <> '' AND customer_id <> '' AND regexp_full_match(product_id, ' *[0-9]+ *'))"""


def strip_leading_zeros_sql(column: str) -> str:
    """Build a SQL expression that strips padding and leading zeros from a numeric string."""
    return f"coalesce(nullif(ltrim(trim({column}, ' '), '0'), ''), '0')"


TILL = f"""
till AS (
    SELECT *, transaction_dt || '-' || customer_id AS basket_key,
           {strip_leading_zeros_sql("product_id")} AS item, {SALE_DATE} AS sale_date
    FROM retail_transactions WHERE {IS_USABLE}),
baskets AS (
    SELECT basket_key, item, count(*) OVER (PARTITION BY basket_key) AS size
    FROM (SELECT DISTINCT basket_key, item FROM till)),
kept AS (SELECT * FROM baskets WHERE size > 20),
kept_rows AS (
    SELECT transaction_dt || '-' || ltrim(customer_id, '0') AS stripped_key, item
    FROM till WHERE item <> '0' QUALIFY count(*) OVER (PARTITION BY stripped_key) > 20),
kept_by_rows AS (SELECT DISTINCT stripped_key AS basket_key, item FROM kept_rows)"""

REVIEWS = """
reviews AS (
    SELECT user_id AS basket_key, business_id AS item, min(loaded_at) AS loaded_at
    FROM review_pairs WHERE user_id <> '' AND business_id <> '' GROUP BY ALL)"""

WATCHLIST_CTES = f"""
watched AS (
    SELECT watch_id, list_sort(list(DISTINCT {strip_leading_zeros_sql("product")})) AS items
    FROM (SELECT watch_id, unnest(product_ids) AS product FROM itemset_watchlist)
    GROUP BY watch_id
    HAVING bool_and(coalesce(regexp_full_match(product, ' *[0-9]+ *'), false))),
watched_in AS (
    SELECT watch_id, basket_key, any_value(size) - k AS other_items, max(arrived) AS completed
    FROM (SELECT watch_id, len(items) AS k, unnest(items) AS item FROM watched)
    JOIN (SELECT basket_key, item, min(loaded_at) AS arrived,
                 count(*) OVER (PARTITION BY basket_key) AS size
          FROM till GROUP BY basket_key, item) USING (item)
    GROUP BY watch_id, basket_key, k HAVING count(*) = k)"""

_IS_HEADER = "line_text = arg_min(line_text, line_no) OVER (PARTITION BY file_name)"

REVIEW_LINES = f"""
review_lines AS (
    SELECT file_name, line_no,
           split_part(line_text, ',', 1) AS user_id, split_part(line_text, ',', 2) AS business_id,
           CASE WHEN {_IS_HEADER} THEN 'header'
                WHEN line_text = '' THEN 'blank'
                WHEN NOT contains(line_text, ',') THEN 'short'
                WHEN user_id = '' OR business_id = '' THEN 'empty_id'
                ELSE 'ok' END AS outcome
    FROM review_csv_lines)"""

_FIELD = '("(?:[^"]|"")*"|[^",]*),'

EXPORT_LINES = f"""
export_lines AS (
    SELECT file_name, line_no,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)] AS field,
           CASE WHEN {_IS_HEADER} THEN 'header'
                WHEN line_text = '' THEN 'blank'
                WHEN NOT regexp_full_match(line_text || ',', '({_FIELD}){{9}}') THEN 'malformed'
                WHEN field[1] = '' OR field[2] = '' THEN 'missing_key'
                WHEN NOT regexp_full_match(field[6], ' *[0-9]+ *') THEN 'bad_product'
                ELSE 'ok' END AS outcome
    FROM retail_csv_lines),
export_items AS (
    SELECT field[1] || '-' || field[2] AS basket_key, {strip_leading_zeros_sql("field[6]")} AS item
    FROM export_lines WHERE outcome = 'ok')"""


def basket_count(source: str) -> str:
    """Build a scalar subquery that counts the distinct baskets in ``source``."""
    return f"(SELECT count(DISTINCT basket_key) FROM {source})"


def frequent_itemsets_ctes(
    source: str, min_support: str | int, group_expr: str = "0", name: str = "frequent"
) -> str:
    """Build recursive CTEs ``<name>`` (itemsets per group) and ``<name>_in`` (their baskets)."""
    return f"""
{name}_items AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT {group_expr} AS grp, basket_key, item, {min_support} AS needed FROM {source})
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= needed),
{name}_in AS (
    SELECT grp, basket_key, [item] AS items FROM {name}_items
    UNION ALL
    SELECT grp, basket_key, list_append(items, item)
    FROM {name}_in JOIN {name}_items USING (grp, basket_key)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY grp, items, item) >= needed),
{name} AS (
    SELECT grp, items, array_to_string(items, ',') AS itemset, len(items)::INT AS k,
           count(*) AS support
    FROM {name}_in GROUP BY grp, items)"""


def item_pairs_cte(source: str, min_support: int) -> str:
    """Build the ``pairs`` CTE, with each pair in both orders, from deduplicated basket items."""
    return f"""
counted AS (SELECT basket_key, item, count(*) OVER (PARTITION BY item) AS n FROM {source}),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, a.n AS n_a, b.n AS n_b, count(*) AS support
    FROM counted a JOIN counted b ON a.basket_key = b.basket_key AND a.item <> b.item
    WHERE a.n >= {min_support} AND b.n >= {min_support}
    GROUP BY ALL HAVING count(*) >= {min_support})"""


def tokenize_sql(column: str) -> str:
    """Build a SQL expression that tokenizes a text column into one row per term."""
    return rf"unnest(regexp_extract_all(lower({column}), '[\p{{L}}\p{{N}}_]{{2,}}'))"


def python_files_cte(source: str = "submission_files", name: str = "docs") -> str:
    """Build a CTE that selects the Python files in ``source`` as documents."""
    return f"""
{name} AS (
    SELECT *, file_path AS doc, file_text AS body,
           regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder
    FROM {source} WHERE ends_with(file_path, '.py'))"""


def similarity_ctes(
    group_expr: str = "0", name: str = "docs", tokens: str | None = None
) -> str:
    """Build per-group CTEs ``<name>_weights`` (TF-IDF) and ``<name>_scores`` (cosine similarity)."""
    return f"""
{name}_counts AS (
    SELECT grp, doc, n, term, count(*) AS occurrences, count(*) OVER (PARTITION BY grp, term) AS df
    FROM (SELECT grp, doc, n, {tokens or tokenize_sql("body")} AS term
          FROM (SELECT {group_expr} AS grp, doc, body, count(*) OVER (PARTITION BY grp) AS n
                FROM {name}))
    GROUP BY grp, doc, n, term),
{name}_weights AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS weight
    FROM (SELECT *, occurrences * (1 + ln((1 + n) / (1 + df))) AS raw FROM {name}_counts)),
{name}_scores AS (
    SELECT grp, a.doc AS path_a, b.doc AS path_b, sum(a.weight * b.weight) AS score
    FROM {name}_weights a JOIN {name}_weights b USING (grp, term)
    WHERE a.doc < b.doc GROUP BY ALL)"""


COMPONENTS = """
reached AS (
    SELECT a AS node, a AS other FROM links
    UNION
    SELECT node, b FROM reached JOIN links ON other = a),
components AS (SELECT node, min(other) AS label FROM reached GROUP BY node)"""
