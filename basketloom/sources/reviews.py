"""Parse and validate user-business review pairs from the two-column CSV or the review table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.ids import is_filled
from basketloom.sources.lines import HEADER, OK, mark_headers

REVIEW_FIELDS = "user_id STRING, business_id STRING"
REVIEW_SCHEMA = f"{REVIEW_FIELDS}, loaded_at TIMESTAMP_NTZ"

BUSINESSES_BY_USER = 1
USERS_BY_BUSINESS = 2

# The (basket key, item) columns for each case.
_COLUMNS_BY_CASE = {
    BUSINESSES_BY_USER: ("user_id", "business_id"),
    USERS_BY_BUSINESS: ("business_id", "user_id"),
}


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into an ``outcome`` and two raw IDs, populated only for ``ok`` rows.

    The format has no quoting, so every comma is a delimiter. Fields after the second are ignored.
    """
    fields = F.split("line_text", ",", 3)
    user_id = F.get(fields, 0)
    business_id = F.get(fields, 1)
    outcome = (
        F.when(F.col("is_header"), HEADER)
        .when(~is_filled("line_text"), "blank")
        .when(business_id.isNull(), "short")
        .when((user_id == "") | (business_id == ""), "empty_id")
        .otherwise(OK)
    )
    return mark_headers(lines).select(
        *lines.columns,
        outcome.alias("outcome"),
        F.when(outcome == OK, user_id).alias("user_id"),
        F.when(outcome == OK, business_id).alias("business_id"),
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have both a user ID and a business ID."""
    return reviews.where(is_filled("user_id") & is_filled("business_id"))


def get_case_columns(case: int) -> tuple[str, str]:
    """Return the basket key and item column names for the given case."""
    if case not in _COLUMNS_BY_CASE:
        raise ValueError(
            f"case must be 1 (businesses by user) or 2 (users by business), not {case!r}"
        )
    return _COLUMNS_BY_CASE[case]


def to_basket_items(reviews: DataFrame, case: int = BUSINESSES_BY_USER) -> DataFrame:
    """Convert valid reviews to ``(basket_key, item)`` rows, with the key chosen by ``case``."""
    key_col, item_col = get_case_columns(case)
    return filter_valid_reviews(reviews).select(
        F.col(key_col).alias("basket_key"), F.col(item_col).alias("item")
    )
