"""Stable shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard; there is no table
to keep. When a shard is appended, a row either stays or moves into the new one,
and only the share that fills it moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.sources.tables import read_table

SHARDS = 24
#: Parts into which each shard is cut for numbering its rows; none is gathered whole.
NUMBERING_PARTS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row by ``key``, of any type; rows with a null key share a shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def place_in_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """The place of every row: its shard, its slot there, and its shard once one more is appended.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8 for the id),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2 ... within the shard) and
    ``grown_shard``. A null text counts as empty. Repeated rows get a slot each;
    rows with a null id go to one shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(key.alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = staged(
        rows.withColumns({"shard": shard_of(F.col("id"), shards), "grown_shard": shard_of(F.col("id"), shards + 1), "part": F.pmod(F.xxhash64("id", "text_crc32"), F.lit(NUMBERING_PARTS))}),
        "placed",
    )
    # Slots count on from the rows in the earlier parts of the shard.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    return (
        placed.withColumn("at", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", shards: int = SHARDS, files_per_shard: int = 16) -> None:
    """Write ``docs`` as Parquet below ``path``, one folder ``shard=N`` for each shard, in files of mixed rows.

    A column named ``shard`` in ``docs`` gives way to the folder's number.
    """
    file = F.pmod(F.xxhash64(F.struct(*docs.columns)), F.lit(files_per_shard))
    placed = docs.withColumn("shard", shard_of(docs[id_col], shards))
    placed.repartition(shards * files_per_shard, "shard", file).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` placed into 24 shards by its id."""
    placed = place_in_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
