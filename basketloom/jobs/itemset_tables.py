"""Persistent frequent itemset tables, built by resumable mining or updated by merges."""

import json
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import Baskets, more_items_than
from basketloom.operators.levels import LevelCounter
from basketloom.plans.scratch import store, store_with_metrics, temporary_steps
from basketloom.sources.folders import Folder
from basketloom.sources.stored_tables import KeyedTable, PartitionedTable

_ITEMSET_SCHEMA = "itemset ARRAY<STRING>, support BIGINT"
_SETTINGS_PATH = "_settings"
_BASKETS_PATH = "_baskets"


def mine_into_table(
    basket_items: DataFrame,
    size_filter: int,
    min_support: int,
    path: str,
    up_to_size: int | None = None,
) -> DataFrame:
    """Mine ``(basket_key, item)`` rows into a table partitioned by itemset size ``k``.

    Mining is level-wise: each partition is computed from the previous one and written atomically.
    Rerunning with the same input resumes at the first missing partition; an empty partition marks
    completion. Set ``up_to_size`` to stop early. Returns the resulting table contents.
    Encoded baskets are persisted under ``_baskets``, so resuming does not regroup the input.
    """
    table = PartitionedTable(basket_items.sparkSession, path, _ITEMSET_SCHEMA, "k")
    _save_or_validate_settings(
        table.folder, size_filter=size_filter, min_support=min_support
    )

    counter = None
    for size in count(1) if up_to_size is None else range(1, up_to_size + 1):
        if not table.has(size):
            counter = counter or _load_or_create_counter(
                table.folder, basket_items, size_filter, min_support
            )
            with temporary_steps(basket_items.sparkSession):
                table.add(_mine_next_level(counter, table, size), size)
        if table.read([size]).isEmpty():
            break
    return table.read().drop("k")


class ItemsetTable:
    """Frequent itemset table that remains queryable while new results are merged in."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _ITEMSET_SCHEMA, ["itemset"])

    def read(self) -> DataFrame:
        """Return the current ``(itemset, support)`` rows."""
        return self.table.read()

    def merge(self, itemsets: DataFrame) -> DataFrame:
        """Atomically synchronize the table with ``itemsets``, writing only the changes.

        Returns each itemset's ``old_support``, ``new_support`` and ``merge_action``.
        """
        old_support = F.col("old_support")
        new_support = F.col("new_support")
        merge_action = (
            F.when(old_support.isNull(), "insert")
            .when(new_support.isNull(), "delete")
            .when(old_support != new_support, "update")
            .otherwise("keep")
        )
        diff_df, metrics = store_with_metrics(
            self.read()
            .withColumnRenamed("support", "old_support")
            .join(
                itemsets.withColumnRenamed("support", "new_support"), "itemset", "full"
            )
            .withColumn("merge_action", merge_action),
            differences=F.count_if(F.col("merge_action") != "keep"),
        )
        if metrics["differences"]:
            upserts = diff_df.where(F.col("merge_action").isin("insert", "update"))
            self.table.merge(
                upserts.select("itemset", new_support.alias("support")),
                diff_df.where(new_support.isNull()),
            )
        return diff_df


def _load_or_create_counter(
    folder: Folder, basket_items: DataFrame, size_filter: int, min_support: int
) -> LevelCounter:
    """Load a counter from the table's encoded baskets, writing them atomically on the first run."""
    baskets_folder = folder.child(_BASKETS_PATH)
    if not baskets_folder.child("coded").exists():
        with temporary_steps(folder.spark):
            has_basket_key = "basket_key" in basket_items.columns
            baskets = Baskets.from_rows(
                basket_items, more_items_than(size_filter), has_basket_key
            )
            baskets_folder.publish(
                "coded", partial(LevelCounter.write, baskets, min_support)
            )
    return LevelCounter.read(baskets_folder.child("coded"), min_support)


def _mine_next_level(
    counter: LevelCounter, table: PartitionedTable, size: int
) -> DataFrame:
    if size == 1:
        return counter.codes.singles()
    if size == 2:
        return counter.codes.decode_itemsets(counter.frequent_pairs())
    previous_level = store(
        counter.codes.encode_itemsets(table.read([size - 1]).select("itemset"))
    )
    candidates = counter.count_candidates(previous_level)
    return counter.codes.decode_itemsets(
        candidates.where(F.col("support") >= counter.min_support)
    )


def _save_or_validate_settings(folder: Folder, **settings: int) -> None:
    """Save the settings for a new table, or validate that they match an existing table's."""
    settings_folder = folder.child(f"{_SETTINGS_PATH}/text")
    if not settings_folder.exists():
        settings_df = folder.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(settings))
        )
        folder.child(_SETTINGS_PATH).publish("text", settings_df.write.text)
        return
    saved_settings = json.loads(
        folder.spark.read.text(settings_folder.path).first().value
    )
    if saved_settings != settings:
        raise ValueError(
            f"{folder.path} was started with {saved_settings}, not with {settings}"
        )
