"""String formatting for itemsets, which are sorted arrays of distinct items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_items(itemset: Column | str) -> Column:
    """Join the items into a comma-separated string."""
    return F.array_join(itemset, ",")


def format_itemset(itemset: Column | str) -> Column:
    """Format an itemset for the report, e.g. ``('a')`` or ``('a', 'b')``."""
    return F.concat(F.lit("('"), F.array_join(itemset, "', '"), F.lit("')"))


def stringify_itemsets(itemsets: DataFrame) -> DataFrame:
    """Convert the ``itemset`` array to a string and add its size as ``k``."""
    return itemsets.withColumns(
        {"k": F.array_size("itemset"), "itemset": join_items("itemset")}
    )


def format_itemset_table(itemsets: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the standard output: the itemset string, its size ``k``, then the given columns."""
    return stringify_itemsets(itemsets).select("itemset", "k", *columns)
