"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

- Distinct counts use HLL sketches (``hll_sketch_agg``), whose state per group
  is at most ``2^lg_k`` registers whatever the group's size. For few values the
  sketch keeps the hashed values themselves, so small groups (most 30-second
  windows) are counted exactly instead of suffering register collisions.
- Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters, and summaries merge by adding counts. Every estimate is a lower
  bound that undercounts by at most ``F / (k + 1)`` overall.
- Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose
  rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.functions import parsing as P
from authwatch.functions.timefns import window_start
from authwatch.operators.dedupe import one_per_attempt


def _distinct_estimate(col, lg_k: int):
    # Sketches pass over empty strings, so they get hashes; nulls don't count.
    value = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), lg_k)).cast("double")


def approx_distinct_per_window(attempts: DataFrame, width_s: int = 30, lg_k: int = 14) -> DataFrame:
    """Estimated distinct addresses and usernames per non-empty window (about 0.8% error at lg_k 14)."""
    a = one_per_attempt(attempts, "timestamp", "ip_address", "username").where(F.col("timestamp").isNotNull())
    return a.groupBy(window_start("timestamp", width_s).alias("window_start")).agg(
        _distinct_estimate(F.col("ip_address"), lg_k).alias("est_ips"),
        _distinct_estimate(F.col("username"), lg_k).alias("est_usernames"),
    )


def approx_daily_unique_users(attempts: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct usernames (trimmed, lower-cased) and addresses per day (about 0.4% error)."""
    a = one_per_attempt(attempts, "timestamp", "ip_address", "username").where(F.col("timestamp").isNotNull())
    return a.groupBy(F.to_date("timestamp").alias("day")).agg(
        _distinct_estimate(P.norm_name("username"), lg_k).alias("est_usernames"),
        _distinct_estimate(F.col("ip_address"), lg_k).alias("est_ips"),
    )


def _misra_gries(k: int):
    """Per-task Misra-Gries summary of the ``key`` column with at most ``k`` counters."""

    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        counts = counts.sort_values(ascending=False)
        cut = counts.iloc[k]
        kept = counts.iloc[:k] - cut
        return kept[kept > 0]

    def run(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            if len(pdf) == 0:
                continue
            batch = pdf["key"].value_counts()
            summary = reduce(summary.add(batch, fill_value=0).astype("int64"))
        if len(summary):
            yield pd.DataFrame({"key": summary.index.astype(str), "n": summary.to_numpy(dtype="int64")})

    return run


def heavy_hitter_ips(attempts: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Addresses with at least ``share`` of all failures, from merged Misra-Gries summaries.

    With ``k`` counters the estimate undercounts by at most F / (k + 1). An
    address is reported when its estimate reaches ``share - 1 / (k + 1)``
    of F, so every address at ``share`` is reported and none far below it.
    """
    a = one_per_attempt(attempts, "ip_address", "login_status")
    fails = a.where(P.is_failure() & F.col("ip_address").isNotNull()).select(F.col("ip_address").alias("key"))
    total = fails.count()
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
    partial = fails.mapInPandas(_misra_gries(int(k)), schema)
    merged = partial.groupBy("key").agg(F.sum("n").alias("est_failures"))
    floor = (float(share) - 1.0 / (int(k) + 1)) * total
    return merged.where(F.col("est_failures") >= F.lit(floor)).select(
        F.col("key").alias("ip_address"),
        F.col("est_failures").cast("bigint"),
        (F.col("est_failures") / F.lit(float(max(total, 1)))).alias("share"),
    )


def approx_ip_failure_quantiles(attempts: DataFrame, levels=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Quantiles of failures per address (0 for addresses that never fail)."""
    a = one_per_attempt(attempts, "ip_address", "login_status").where(F.col("ip_address").isNotNull())
    per_ip = a.groupBy("ip_address").agg(P.count_where(P.is_failure()).alias("failures"))
    qs = [float(q) for q in levels]
    est = per_ip.agg(F.percentile_approx("failures", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))
