"""Exact top-k per group that survives a hot group.

A plain ``row_number() over (partition by g order by ...)`` sends every row of
a group to one task. Here each group is first split into ``salt_buckets``
sub-groups by a hash of ``salt_col``; each sub-group keeps its own top k, and
only those ``salt_buckets * k`` candidates per group meet in the final ranking.
The result is exact because every member of a group's top k is in the top k of
its own sub-group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols,
    order_cols,
    k: int,
    salt_col: str,
    salt_buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order)."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return local.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
