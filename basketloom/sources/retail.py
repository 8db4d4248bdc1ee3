"""Parse and clean the quoted nine-column transaction CSV; read and write its two-column extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import month_day_year
from basketloom.functions.ids import (
    is_filled,
    is_number,
    number_text,
    normalize_numeric_id,
    strict_int,
)
from basketloom.sources.folders import Folder
from basketloom.sources.lines import HEADER, OK, mark_headers

# The export's fields in file order.
TILL_COLUMNS = {
    "transaction_dt": "STRING",
    "customer_id": "STRING",
    "age_group": "STRING",
    "pin_code": "STRING",
    "product_subclass": "STRING",
    "product_id": "STRING",
    "amount": "INT",
    "asset": "INT",
    "sales_price": "INT",
}
TILL_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in TILL_COLUMNS.items())
# Columns required by transaction streams; other columns are not read.
PURCHASE_SCHEMA = "transaction_dt STRING, customer_id STRING, product_id STRING, loaded_at TIMESTAMP_NTZ"

# The header of the two-column extract.
_EXTRACT_HEADER = ("DATE-CUSTOMER_ID", "Product_ID")
_EXTRACT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(TILL_COLUMNS) - 1}}}\z"
)


def parse_till_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into an ``outcome`` and nine typed fields, populated only for ``ok`` rows."""
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    parsed_lines = (
        mark_headers(lines)
        .withColumn(
            "fields", F.when(F.col("line_text").rlike(_CSV_LINE_PATTERN), raw_fields)
        )
        .withColumns(
            {
                name: _unquote_field(F.get("fields", index))
                for index, name in enumerate(TILL_COLUMNS)
            }
        )
    )
    outcome = (
        F.when(F.col("is_header"), HEADER)
        .when(~is_filled("line_text"), "blank")
        .when(F.col("fields").isNull(), "malformed")
        .otherwise(F.coalesce(skip_reason(), F.lit(OK)))
    )
    is_ok = F.col("outcome") == OK
    typed_cols = (
        F.when(is_ok, strict_int(F.col(name)) if dtype == "INT" else F.col(name)).alias(
            name
        )
        for name, dtype in TILL_COLUMNS.items()
    )
    return parsed_lines.withColumn("outcome", outcome).select(
        *lines.columns, "outcome", *typed_cols
    )


def has_basket_key() -> Column:
    """Return whether a transaction row has both a date and a customer ID."""
    return is_filled("transaction_dt") & is_filled("customer_id")


def basket_key(customer_col: Column | str = "customer_id") -> Column:
    """Build the date-customer basket key. Differently formatted dates yield different keys."""
    return F.concat("transaction_dt", F.lit("-"), customer_col).alias("basket_key")


def parse_sale_date() -> Column:
    """Parse the transaction date as month/day/year, returning null if it is invalid."""
    return month_day_year("transaction_dt")


def skip_reason() -> Column:
    """Return the reason a transaction row is excluded from mining, or null if it is valid."""
    return F.when(~has_basket_key(), "missing_key").when(
        ~is_number("product_id"), "bad_product"
    )


def skipped_lines(transactions: DataFrame, reason: Column) -> DataFrame:
    """Return the transaction rows with a non-null skip reason, added as ``reason``."""
    return transactions.withColumn("reason", reason).where(F.col("reason").isNotNull())


def till_items(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``(basket_key, item)`` and the given columns for each valid transaction row."""
    item = normalize_numeric_id(F.col("product_id")).alias("item")
    return transactions.where(has_basket_key() & is_number("product_id")).select(
        basket_key(), item, *columns
    )


def stripped_skip_reason() -> Column:
    """Extend ``skip_reason`` to also reject all-zero product IDs."""
    return skip_reason().when(
        normalize_numeric_id(F.col("product_id")) == "0", "zero_product"
    )


def stripped_till_items(transactions: DataFrame) -> DataFrame:
    """Like ``till_items``, but strip customer IDs' leading zeros and drop all-zero product IDs."""
    return (
        till_items(transactions, "transaction_dt", "customer_id")
        .where(F.col("item") != "0")
        .select(basket_key(F.ltrim("customer_id", F.lit("0"))), "item")
    )


def parse_watchlist_itemsets(watchlist: DataFrame) -> DataFrame:
    """Return ``(watch_id, itemset)``; an empty list or invalid product ID gives a null itemset."""
    items = F.transform("product_ids", number_text)
    is_valid = (F.array_size(items) > 0) & F.forall(
        items, lambda item: item.isNotNull()
    )
    itemset = F.when(is_valid, F.sort_array(F.array_distinct(items)))
    return watchlist.select("watch_id", itemset.alias("itemset"))


def write_extract(items: DataFrame, output_path: str) -> str:
    """Write basket keys and items as CSV to ``<output_path>/customer_product``; return the path."""
    extract = items.select("basket_key", "item").toDF(*_EXTRACT_HEADER)
    writer = extract.write.options(**_EXTRACT_CSV_OPTIONS)
    return Folder(items.sparkSession, output_path).publish(
        "customer_product", writer.csv
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_extract`` as ``(basket_key, item)``, failing on malformed rows."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_EXTRACT_CSV_OPTIONS)
    return reader.csv(path, schema="basket_key STRING, item STRING")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )
