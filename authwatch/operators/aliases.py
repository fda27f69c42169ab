"""Consistent aliases for names, addresses and places, so that login logs can be shared.

An alias is the HMAC-SHA256 (RFC 2104) of the text under a secret key, in
hexadecimal. Equal texts get equal aliases in every batch, so counts of distinct
names and addresses, and with them the detections, stay the same. Without the key
nobody can find a name by hashing likely ones. The two hashes run as Spark
expressions; the key comes from a one-row table, so it shows in no query plan.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators.dedupe import one_per_attempt
from authwatch.operators.upsert import table_exists
from authwatch.session import work_dir

#: SHA-256 reads blocks of 64 bytes.
BLOCK = 64


def stored_key(spark: SparkSession) -> str:
    """The secret key kept in the session's work folder, made on first use."""
    path = f"{work_dir(spark)}/alias-key"
    if not table_exists(spark, path):
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).agg(F.min("key")).first()[0]


def _padded_keys(spark: SparkSession, key: str) -> DataFrame:
    """One row with the key as the inner and the outer hash take it."""
    if not key:
        raise ValueError("the secret key is empty")
    raw = key.encode()
    raw = (hashlib.sha256(raw).digest() if len(raw) > BLOCK else raw).ljust(BLOCK, b"\0")
    pads = tuple(bytearray(b ^ mask for b in raw) for mask in (0x36, 0x5C))
    return spark.createDataFrame([pads], "_inner binary, _outer binary")


def _alias(text: str) -> Column:
    inner = F.unhex(F.sha2(F.concat("_inner", F.col(text).cast("binary")), 256))
    return F.sha2(F.concat(F.col("_outer"), inner), 256)


def pseudonymise_logins(attempts: DataFrame, key: str) -> DataFrame:
    """One row per attempt with aliases for username, place and address.

    Null stays null; empty text has an alias. Texts that differ in case, blanks or
    Unicode form have different aliases.
    """
    rows = one_per_attempt(attempts).crossJoin(F.broadcast(_padded_keys(attempts.sparkSession, key)))
    return rows.select(
        "attempt_id", "source", "timestamp", _alias("username").alias("username_alias"), _alias("location").alias("location_alias"),
        _alias("ip_address").alias("ip_alias"), "port", "protocol", "login_status", "received_at",
    )
