"""Sliding input sequences for the next-window forecaster.

For each window ``idx >= L`` the input is the scaled vectors of windows
``idx - L .. idx - 1`` and the target is window ``idx``. Instead of a window
function over the whole series (one partition), the series is cut into
overlapping blocks (see :func:`sliding_sequences`), so it is spread over many
tasks and shuffled about once, independent of the number of log rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.operators.features import minmax_stats, minmax_with
from authwatch.schema import WINDOW_FEATURES


def scaled_vectors(series: DataFrame, features=WINDOW_FEATURES, stats: DataFrame | None = None) -> DataFrame:
    """(idx, window_start, vec): min-max scaled feature vectors; a constant feature gives 0."""
    if stats is None:
        stats = minmax_stats(series, features)
    mm = minmax_with(series, stats, features)
    return mm.select("idx", "window_start", F.array(*[F.col(f"{c}_mm") for c in features]).alias("vec"))


def sliding_sequences(vectors: DataFrame, seq_length: int = 10, block: int = 4096) -> DataFrame:
    """(idx, window_start, x, y) for every idx >= L, built without a global window.

    The series is cut into blocks of ``block`` consecutive windows; each
    block also receives copies of the last L windows of the block before it.
    A trailing frame of L rows within each block then gives every window the
    L vectors before it, exactly as a window over the whole series would, and
    only the block's own windows are kept. The shuffle moves the series once
    plus L rows per block, and no task holds more than ``block + L`` rows.
    """
    L = int(seq_length)
    B = max(int(block), L)
    own = vectors.select("idx", "window_start", "vec", F.floor(F.col("idx") / B).cast("bigint").alias("_b"),
                         F.lit(True).alias("_own"))
    tail = vectors.where(F.pmod(F.col("idx"), F.lit(B)) >= B - L).select(
        "idx", "window_start", "vec", (F.floor(F.col("idx") / B) + 1).cast("bigint").alias("_b"), F.lit(False).alias("_own")
    )
    w = Window.partitionBy("_b").orderBy("idx").rowsBetween(-L, -1)
    framed = own.unionByName(tail).withColumn("x", F.collect_list("vec").over(w))
    return framed.where(F.col("_own") & (F.col("idx") >= L)).select(
        "idx", "window_start", "x", F.col("vec").alias("y")
    )


def lstm_sequences(series: DataFrame, seq_length: int = 10, val_fraction: float = 0.2) -> DataFrame:
    """Sequences with a ``holdout`` tag: the last ceil(val_fraction * m) by idx are 'validation'."""
    seqs = sliding_sequences(scaled_vectors(series), seq_length)
    n_windows = series.agg(F.max("idx").alias("m")).collect()[0]["m"]
    m = 0 if n_windows is None else max(int(n_windows) + 1 - int(seq_length), 0)
    n_val = math.ceil(val_fraction * m) if m else 0
    first_val = int(seq_length) + m - n_val
    return seqs.withColumn(
        "holdout", F.when(F.col("idx") >= F.lit(first_val), F.lit("validation")).otherwise(F.lit("train"))
    )


def _lstm_sequences_sql(seq_length: int = 10, val_fraction: float = 0.2) -> str:
    from authwatch.operators.features import _train_series_cte

    feats = WINDOW_FEATURES
    mm = ", ".join(
        f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
        f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END" for c in feats
    )
    L = int(seq_length)
    return f"""
{_train_series_cte(30)}, v AS (
  SELECT idx, window_start, [{mm}] AS vec FROM series
), w AS (
  SELECT idx, window_start, vec AS y,
         list(vec) OVER (ORDER BY idx ROWS BETWEEN {L} PRECEDING AND 1 PRECEDING) AS x,
         count(*) OVER () - {L} AS m
  FROM v
)
SELECT idx, window_start, x, y,
       CASE WHEN idx >= {L} + m - ceil({float(val_fraction)} * m) THEN 'validation' ELSE 'train' END AS holdout
FROM w WHERE idx >= {L}
"""


LSTM_SEQUENCES_SQL = _lstm_sequences_sql(10, 0.2)
