"""Exact interpolated percentiles per group without gathering a group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which breaks on a large group with continuous values. Here values are
first counted per distinct (group, value), then an ordered scan gives each
distinct value its cumulative rank; the two order statistics that bracket the
target position are picked out by a filter.

The interpolation is the usual linear one: sorted values v0..v(k-1), position
``q * (k - 1)``, result ``v[lo] + (pos - lo) * (v[hi] - v[lo])``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.operators.scan import ordered_scan


def exact_percentile(df: DataFrame, value_col: str, q, group_cols: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """One row per group with ``threshold``: the exact ``q`` quantile of ``value_col``.

    ``q`` is a fraction in [0, 1], either a float or a column of ``df``'s
    groups (for per-group levels, e.g. a joined setting). Null values are left
    out; a group with no values gets no row. A row counts as often as the column
    ``times`` says, or once.
    """
    groups = list(group_cols)
    q_col = q if isinstance(q, Column) else F.lit(float(q))
    vals = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).alias("_v"), q_col.alias("_q"), (F.col(times) if times else F.lit(1)).cast("bigint").alias("_t")).where("_t > 0")
    counted = vals.groupBy(*groups, "_v").agg(F.sum("_t").alias("_n"), F.first("_q").alias("_q"))
    key = groups if groups else []
    if not groups:
        counted = counted.withColumn("_g", F.lit(0))
        key = ["_g"]
    ranked = ordered_scan(counted, key, [F.col("_v").asc()], sums=["_n"])
    totals = ranked.groupBy(*key).agg(F.sum("_n").alias("_k"), F.first("_q").alias("_qq"))
    pos = (F.col("_k") - 1).cast("double") * F.col("_qq")
    marks = totals.select(
        *key,
        pos.alias("_pos"),
        F.floor(pos).cast("bigint").alias("_lo"),
        F.ceil(pos).cast("bigint").alias("_hi"),
    )
    j = ranked.join(marks, key)
    start = F.col("_n_cum") - F.col("_n")  # 0-based rank of the first copy of _v

    def holds(rank_col):
        return (start <= F.col(rank_col)) & (F.col(rank_col) < F.col("_n_cum"))

    picked = j.where(holds("_lo") | holds("_hi")).groupBy(*key).agg(
        F.max(F.when(holds("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(holds("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
    )
    out = picked.select(
        *key,
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("threshold"),
    )
    return out.drop("_g") if not groups else out
