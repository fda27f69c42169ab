"""Idempotent daily loads of login attempts into a target table keyed by attempt_id.

Batches are the calendar dates of ``received_at``, applied in date order.
Re-delivered rows are identical copies, so an upsert reduces to inserting
the attempt ids the target does not hold yet: each batch is anti-joined with
the target's ids and only the new rows are appended, tagged with the batch
date. A batch applied again inserts only what is missing, so a job restarted after a
failure ends with the same table. A small log table records each applied
batch with its inserted row count.

The attempts are read once and stored in a folder per batch, so every batch
reads only its own rows. The target grows by appends to files in the shared work
folder, so a lost executor recomputes at most one batch. While a new target is
filled, it can only hold ids that an earlier batch brought. Those of several
batches are found in one pass, and each batch is compared with them instead of
with all that the target holds by then.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.schema import ATTEMPT_COLUMNS
from authwatch.session import fresh_path, stored


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``; other read errors are raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def batch_dates(attempts: DataFrame) -> list:
    """Distinct received dates, ascending (one per day of collection, a short list)."""
    rows = attempts.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in rows]


def by_batch_date(attempts: DataFrame) -> DataFrame:
    """``attempts`` stored once, in a folder per ``batch_date``, the date of receipt."""
    spark, path = attempts.sparkSession, fresh_path(attempts.sparkSession, "batches")
    dated = attempts.withColumn("batch_date", F.to_date("received_at"))
    # Dealt by date in portions of even size, so that a batch has few files and tasks sort little at once.
    dated.hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(path)
    return spark.read.schema(dated.schema).parquet(path)


def ids_of_several_batches(batches: DataFrame) -> DataFrame:
    """The attempt ids that come with more than one batch, and the date of their ``first_batch``."""
    dates = batches.groupBy("attempt_id").agg(F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"))
    return dates.where(F.col("first_batch") < F.col("last_batch")).select("attempt_id", "first_batch")


def apply_batch(
    spark: SparkSession, attempts: DataFrame, day: datetime.date, target: str, log: str, held: DataFrame | None = None
) -> int:
    """Insert the day's attempt ids that the target lacks; returns the number inserted.

    ``held`` may name the ids of the day that the target has; without it, all ids of the target are read.
    """
    lo = datetime.datetime.combine(day, datetime.time())
    hi = lo + datetime.timedelta(days=1)
    # Naive timestamp literals: the range reaches the scan as a pushed filter.
    lo_lit = F.expr(f"TIMESTAMP_NTZ'{lo:%Y-%m-%d %H:%M:%S}'")
    hi_lit = F.expr(f"TIMESTAMP_NTZ'{hi:%Y-%m-%d %H:%M:%S}'")
    batch = attempts.where((F.col("received_at") >= lo_lit) & (F.col("received_at") < hi_lit))
    batch = batch.select(*ATTEMPT_COLUMNS).dropDuplicates(["attempt_id"])
    if held is None and table_exists(spark, target):
        held = spark.read.parquet(target).select("attempt_id")
    if held is not None:
        batch = batch.join(held, "attempt_id", "left_anti")
    new = batch.withColumn("batch_date", F.lit(day)).cache()
    n = new.count()
    if n:
        new.write.mode("append").parquet(target)
    new.unpersist()
    spark.createDataFrame([(day, int(n))], "batch_date date, inserted bigint").write.mode("append").parquet(log)
    return n


def merge_login_batches(attempts: DataFrame, target: str, log: str | None = None) -> DataFrame:
    """Apply every daily batch in date order and return the target table.

    Days applied before are applied again: ids already held are left out, and
    rows that arrived later for such a day are added.
    """
    spark = attempts.sparkSession
    log = log or f"{target.rstrip('/')}_batches"
    batches = by_batch_date(attempts.select(*ATTEMPT_COLUMNS))
    repeated = None if table_exists(spark, target) else stored(ids_of_several_batches(batches), "repeated_ids")
    for day in batch_dates(batches):
        held = None if repeated is None else repeated.where(F.col("first_batch") < F.lit(day)).select("attempt_id")
        apply_batch(spark, batches.where(F.col("batch_date") == F.lit(day)), day, target, log, held)
    if not table_exists(spark, target):
        return attempts.select(*ATTEMPT_COLUMNS).limit(0).withColumn("batch_date", F.lit(None).cast("date"))
    return spark.read.parquet(target).select(*ATTEMPT_COLUMNS, "batch_date")


MERGE_LOGIN_BATCHES_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts), f AS (
  SELECT attempt_id, min(CAST(received_at AS DATE)) AS batch_date FROM a GROUP BY attempt_id
)
SELECT DISTINCT a.attempt_id, a.source, a.timestamp, a.username, a.location, a.ip_address, a.port, a.protocol,
       a.login_status, a.received_at, f.batch_date
FROM a JOIN f USING (attempt_id)
"""
