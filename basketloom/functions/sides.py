"""Helpers for pair rows, whose left and right columns are suffixed ``_a`` and ``_b``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename all columns except ``keep`` to ``<name>_<suffix>`` for one side of a self-join."""
    return df.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in df.columns)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, ``(a, b)`` and ``(b, a)``."""
    base_names = [name[:-2] for name in pairs.columns if name.endswith("_a")]
    pair_cols = [f"{base_name}_{suffix}" for base_name in base_names for suffix in "ab"]
    swapped_cols = [
        f"{base_name}_{suffix}" for base_name in base_names for suffix in "ba"
    ]
    swapped_pair = F.struct(
        *(F.col(source).alias(name) for source, name in zip(swapped_cols, pair_cols))
    )
    return pairs.select(
        *pairs.drop(*pair_cols).columns,
        F.inline(F.array(F.struct(*pair_cols), swapped_pair)),
    )
