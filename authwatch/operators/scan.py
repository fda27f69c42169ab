"""Ordered scans: running sums and previous-row values within keys, skew-proof.

``Window.partitionBy(key).orderBy(t)`` puts every row of a key on one task, so a
key holding a third of the table (a gateway address, a guessed username, one
source feed) becomes a single-task stage. This scan is a parallel prefix sum
instead:

1. Range-partition on ``(keys, order)``. The partitioner samples the full sort
   key, so a hot key is cut across many partitions. Each partition is sorted.
2. One vectorised pass per partition (``mapInPandas``) computes running sums
   and previous values as if each partition stood alone, and the result is
   checkpointed to the shared work folder. That fixes the range bounds and the
   partition contents, so later stages and retried tasks see the same rows.
3. A summary of at most one row per partition (its first key and its last
   row's state) goes to the driver. There, a loop over the partitions finds,
   for each one, what the key it starts with carried in from earlier
   partitions.
4. Those carries, one row per partition, are broadcast back and added to the
   rows of each partition's first key.

The driver only ever sees a handful of rows per partition; the broadcast is
bounded by the partition count, not the data.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.functions.timefns import from_micros, micros
from authwatch.session import shuffle_partitions, work_dir

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
#: Stands for a null time while times are numbers, so that the column stays one of integers.
_NO_TIME = -(2**63) + 1


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        xn = x is None or (isinstance(x, float) and np.isnan(x))
        yn = y is None or (isinstance(y, float) and np.isnan(y))
        if xn or yn:
            if not (xn and yn):
                return False
        elif x != y:
            return False
    return True


def _local_pass(keys, sums, lags, sum_integral, lag_integral):
    """The per-partition pass: running sums and previous values, no carries."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev_key = None
        carry_sum = {s: 0 for s in sums}
        carry_lag = {c: None for c in lags}
        in_first = True
        rn = 0
        for pdf in batches:
            m = len(pdf)
            if m == 0:
                continue
            changed = np.zeros(m, dtype=bool)
            for k in keys:
                col = pdf[k]
                prev = col.shift(1)
                same = (col == prev) | (col.isna() & prev.isna())
                changed |= ~same.to_numpy(dtype=bool)
            if rn == 0:
                changed[0] = True
            else:
                first_key = tuple(None if pd.isna(pdf[k].iloc[0]) else pdf[k].iloc[0] for k in keys)
                changed[0] = not _same(first_key, prev_key)
            gid = np.cumsum(changed)
            continuing = not changed[0]
            first_group = gid == gid[0]

            for s in sums:
                v = pdf[s].fillna(0)
                cum = v.groupby(gid).cumsum().to_numpy()
                if continuing:
                    cum = cum + np.where(first_group, carry_sum[s], 0)
                pdf[f"{s}_cum"] = cum.astype("int64") if sum_integral[s] else cum.astype("float64")
                carry_sum[s] = pdf[f"{s}_cum"].iloc[-1]
            for c in lags:
                prev = (pdf[c].astype("Int64") if lag_integral[c] else pdf[c]).shift(1)
                prev = prev.where(~changed, None)
                if continuing:
                    prev.iloc[0] = carry_lag[c]
                if lag_integral[c]:
                    prev = prev.astype("Int64")
                pdf[f"{c}_prev"] = prev
                last = pdf[c].iloc[-1]
                carry_lag[c] = None if pd.isna(last) else last

            if in_first and (rn == 0 or continuing):
                pdf["_first"] = first_group
            else:
                pdf["_first"] = np.zeros(m, dtype=bool)
            if changed[1:].any() or (rn > 0 and changed[0]):
                in_first = False
            pdf["_pid"] = np.int32(pid)
            pdf["_rn"] = np.arange(rn, rn + m, dtype="int64")
            rn += m
            last_row = pdf.iloc[-1]
            prev_key = tuple(None if pd.isna(last_row[k]) else last_row[k] for k in keys)
            yield pdf

    return run


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
    num_partitions: int | None = None,
    distinct_first: bool = False,
) -> DataFrame:
    """Add ``<s>_cum`` (inclusive running sum) and ``<c>_prev`` (previous row's value).

    ``order`` must make rows a total order within ``keys``; ties would make
    the result depend on the physical order. ``distinct_first`` removes exact
    duplicate rows after the range exchange, reusing it instead of shuffling
    twice (the range key is a subset of all columns, so it already clusters
    duplicates together).
    """
    spark = df.sparkSession
    work_dir(spark)  # the checkpoint below needs the shared folder
    n = num_partitions or shuffle_partitions(spark)
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order)
    if distinct_first:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*key_cols, *order)
    # Python gets times as microseconds, since pandas can't hold those after 2262.
    times = [f.name for f in ranged.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    ranged = ranged.withColumns({c: F.coalesce(micros(c), F.lit(_NO_TIME)) for c in times})

    schema = ranged.schema
    types = {f.name: f.dataType for f in schema.fields}
    sum_integral = {s: isinstance(types[s], _INTEGRAL) for s in sums}
    lag_integral = {c: isinstance(types[c], _INTEGRAL) for c in lags}
    out_fields = list(schema.fields)
    for s in sums:
        out_fields.append(T.StructField(f"{s}_cum", T.LongType() if sum_integral[s] else T.DoubleType()))
    for c in lags:
        out_fields.append(T.StructField(f"{c}_prev", types[c]))
    out_fields += [
        T.StructField("_first", T.BooleanType()),
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_rn", T.LongType()),
    ]
    local = ranged.mapInPandas(
        _local_pass(list(keys), list(sums), list(lags), sum_integral, lag_integral), T.StructType(out_fields)
    )
    scanned = local.checkpoint(eager=True)

    summary = scanned.groupBy("_pid").agg(
        F.min_by(F.struct(*key_cols), "_rn").alias("first"),
        F.max_by(
            F.struct(*key_cols, *[F.col(f"{s}_cum") for s in sums], *[F.col(c) for c in lags], F.col("_first")),
            "_rn",
        ).alias("last"),
    ).collect()

    carries = []
    state = None  # (key, sums, lags) at the end of the previous non-empty partition
    for row in sorted(summary, key=lambda r: r["_pid"]):
        first_key = tuple(row["first"][k] for k in keys)
        last = row["last"]
        last_key = tuple(last[k] for k in keys)
        cont = state is not None and _same(first_key, state[0])
        add = state[1] if cont else {s: 0 for s in sums}
        if cont:
            carries.append(tuple([row["_pid"]] + [add[s] for s in sums] + [state[2][c] for c in lags]))
        single_group = bool(last["_first"])
        end_sums = {s: last[f"{s}_cum"] + (add[s] if single_group else 0) for s in sums}
        end_lags = {c: last[c] for c in lags}
        state = (last_key, end_sums, end_lags)

    result = scanned
    if carries:
        carry_schema = T.StructType(
            [T.StructField("_pid", T.IntegerType())]
            + [T.StructField(f"_add_{s}", T.LongType() if sum_integral[s] else T.DoubleType()) for s in sums]
            + [T.StructField(f"_carry_{c}", types[c]) for c in lags]
        )
        carry_df = spark.createDataFrame(carries, carry_schema)
        # At most one row per partition of this scan: a bounded broadcast.
        result = result.join(F.broadcast(carry_df), "_pid", "left")
        for s in sums:
            result = result.withColumn(
                f"{s}_cum",
                F.when(F.col("_first") & F.col(f"_add_{s}").isNotNull(), F.col(f"{s}_cum") + F.col(f"_add_{s}"))
                .otherwise(F.col(f"{s}_cum")),
            )
        for c in lags:
            result = result.withColumn(
                f"{c}_prev", F.when(F.col("_rn") == 0, F.col(f"_carry_{c}")).otherwise(F.col(f"{c}_prev"))
            )
        result = result.drop(*[f"_add_{s}" for s in sums], *[f"_carry_{c}" for c in lags])
    times += [f"{c}_prev" for c in lags if c in times]
    return result.withColumns({c: from_micros(F.nullif(F.col(c), F.lit(_NO_TIME))) for c in times}).drop("_first", "_pid", "_rn")
