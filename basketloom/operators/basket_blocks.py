"""Partition baskets into blocks by shared uncommon items, so most items appear in few blocks.

Each uncommon item's parent is the more common item that most often ranks highest in its baskets.
These links form a forest, and baskets are sorted in its traversal order. The layout affects only
data locality, never the results.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.block_cells import BLOCK_SCHEMA, pack_baskets
from basketloom.operators.item_codes import ItemCodes
from basketloom.plans.limits import TASK_CELLS, task_count
from basketloom.plans.ranking import number_rows
from basketloom.plans.scratch import store

# Items that average more rows per block than this are too common to be useful for partitioning.
_COMMON_ROWS_PER_BLOCK = 16
_POINTER_JUMPING_STEPS = 4
_ANCHOR_QUANTILE = 0.8


def pack_basket_blocks(
    encoded: DataFrame, codes: ItemCodes, block_cells: int
) -> DataFrame:
    """Pack baskets into blocks of about ``block_cells`` items, one row per block.

    ``encoded`` must be materialized, with sorted codes in ``items``. The result is materialized
    too. Each row has a ``block`` ID, its sorted distinct ``codes``, and two binary int32 arrays:
    the basket ``sizes``, and ``places``, the index of each basket item in ``codes``.
    """
    cell_count = codes.counts.row_count
    baskets = encoded
    if cell_count > block_cells:
        partition_count = task_count(encoded, cell_count, TASK_CELLS.of(encoded))
        baskets = (
            _with_neighbourhood(encoded, codes, block_cells)
            .repartitionByRange(partition_count, "neighbourhood", F.hash("items"))
            .sortWithinPartitions("neighbourhood")
            .select("items")
        )
    blocks = baskets.mapInArrow(
        partial(pack_baskets, block_cells=block_cells), BLOCK_SCHEMA
    )
    return store(
        blocks.withColumn("block", F.monotonically_increasing_id()), compression="zstd"
    )


def block_items(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``(block, code)``."""
    return blocks.select("block", F.explode("codes").alias("code"))


def _with_neighbourhood(
    encoded: DataFrame, codes: ItemCodes, block_cells: int
) -> DataFrame:
    """Add a ``neighbourhood`` partition key derived from each basket's anchor item.

    The anchor is one of the basket's more frequent uncommon items, but rarely the most frequent.
    """
    is_common = (
        F.col("reach") > codes.total_reach * _COMMON_ROWS_PER_BLOCK / block_cells
    )
    max_uncommon_code = (
        codes.counts.frame.where(~is_common).agg(F.max("code")).first()[0] or 0
    )
    uncommon_items = F.filter("items", lambda code: code <= max_uncommon_code)
    anchor = F.get(
        "items", (F.array_size(uncommon_items) * _ANCHOR_QUANTILE).cast("int")
    )
    anchored = encoded.withColumn("code", anchor)
    joined = codes.by_code.join(
        anchored, _neighbourhoods(encoded, uncommon_items), "left"
    )
    return joined.withColumn("neighbourhood", F.coalesce("neighbourhood", "code"))


def _neighbourhoods(encoded: DataFrame, uncommon_items: Column) -> DataFrame:
    """Map each ``code`` to its parent's position in the traversal order of the forest."""
    candidates = encoded.select(uncommon_items.alias("items")).select(
        F.try_element_at("items", F.lit(-1)).alias("parent"),
        F.explode("items").alias("code"),
    )
    best_candidate = F.max(
        F.struct(F.col("parent") != F.col("code"), "count", "parent")
    )
    candidate_counts = candidates.repartition("code").groupBy("code", "parent").count()
    parents = store(
        candidate_counts.groupBy("code").agg(best_candidate["parent"].alias("parent"))
    )

    internal_nodes = parents.join(
        parents.select(F.col("parent").alias("code")).distinct(), "code"
    )
    paths = internal_nodes.select(
        "code", F.array_distinct(F.array("parent", "code")).alias("path")
    )
    for _ in range(_POINTER_JUMPING_STEPS):
        ancestors = paths.withColumn("top", F.get("path", 0)).join(
            paths.toDF("top", "above"), "top"
        )
        paths = store(
            ancestors.select("code", F.array_union("above", "path").alias("path"))
        )
    positions = number_rows(paths.toDF("parent", "path"), ["path"], "neighbourhood")
    return parents.join(positions, "parent").select("code", "neighbourhood")
