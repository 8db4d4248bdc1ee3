"""DuckDB reference SQL for the ingestion queries."""

from basketloom.queries.inputs_sql import (
    EXPORT_LINES,
    IS_USABLE,
    REVIEW_LINES,
    SALE_DATE,
    strip_leading_zeros_sql,
)

REVIEW_CSV_INGEST = f"""
WITH {REVIEW_LINES}
SELECT file_name, line_no, outcome,
       if(outcome = 'ok', user_id, NULL) AS user_id,
       if(outcome = 'ok', business_id, NULL) AS business_id
FROM review_lines"""

RETAIL_CSV_INGEST = f"""
WITH {EXPORT_LINES},
typed AS (
    SELECT *, if(outcome = 'ok', [nullif(f, '') FOR f IN field], NULL) AS texts,
           [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN texts] AS ints
    FROM export_lines)
SELECT file_name, line_no, outcome, texts[1] AS transaction_dt, texts[2] AS customer_id,
       texts[3] AS age_group, texts[4] AS pin_code, texts[5] AS product_subclass,
       texts[6] AS product_id, ints[7] AS amount, ints[8] AS asset, ints[9] AS sales_price
FROM typed"""

CUSTOMER_PRODUCT_EXPORT = (
    f"WITH {EXPORT_LINES} SELECT basket_key, item FROM export_items"
)

RETAIL_LOAD_AUDIT = f"""
SELECT sale_date, count(*) AS row_count,
       count(*) FILTER ({IS_USABLE} IS NOT TRUE) AS unusable_rows,
       count(*) - count(DISTINCT (transaction_dt, customer_id, age_group, pin_code,
           product_subclass, product_id, amount, asset, sales_price)) AS repeated_rows,
       count(*) FILTER (loaded_at::DATE > sale_date) AS late_rows
FROM (SELECT *, {SALE_DATE} AS sale_date FROM retail_transactions)
GROUP BY sale_date"""

ID_SPELLING_COLLISIONS = f"""
SELECT id_column, spelling, {strip_leading_zeros_sql("spelling")} AS clean_id,
       (count(*) OVER (PARTITION BY id_column, clean_id))::INT AS spellings, count(*) AS row_count
FROM (SELECT 'customer_id' AS id_column, customer_id AS spelling FROM retail_transactions
      UNION ALL SELECT 'product_id', product_id FROM retail_transactions)
WHERE regexp_full_match(spelling, ' *[0-9]+ *')
GROUP BY id_column, spelling QUALIFY spellings > 1"""
