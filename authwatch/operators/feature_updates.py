"""Stored window features, kept up to date as daily batches of logins arrive.

Two tables are kept below one folder. ``logins`` holds what the features need of
each login, partitioned by the day of the login and the date of its batch;
``windows`` holds the features of all windows with logins, partitioned by day. A
batch replaces its own partitions of the first table and then the touched days of
the second. Late logins so correct the windows they belong to, a batch applied
twice changes nothing, and the work for a batch depends on the days it touches,
not on the length of the history. A job that stops halfway is mended by applying
the batch again. Where many batches wait, they are stored by date first, so that
each one reads only its own logins.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.timefns import MICROS, from_micros, micros, window_start_micros
from authwatch.operators import features
from authwatch.operators.upsert import batch_dates, by_batch_date, table_exists
from authwatch.schema import WINDOW_FEATURES

COUNTS = [c for c in WINDOW_FEATURES if c != "failed_attempts_rate"]


def _replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def apply_batch(attempts: DataFrame, date: datetime.date, target: str, width_s: int = 30) -> list[datetime.date]:
    """Bring the features below ``target`` up to date with the logins received on ``date``; returns the days touched."""
    spark = attempts.sparkSession
    first, after = (F.lit(date + datetime.timedelta(days=d)).cast("timestamp_ntz") for d in (0, 1))
    received = attempts.where((F.col("received_at") >= first) & (F.col("received_at") < after) & F.col("timestamp").isNotNull())
    batch = received.select("attempt_id", *features.WINDOW_INPUT).distinct().withColumns({"day": F.to_date("timestamp"), "batch_date": F.lit(date)})
    _replace_partitions(batch, f"{target}/logins", "day", "batch_date")
    logins = spark.read.schema(batch.schema).parquet(f"{target}/logins")
    # Some days of logins, however many rows they have.
    days = sorted(r.day for r in logins.where(F.col("batch_date") == F.lit(date)).select("day").distinct().collect())
    if days:
        windows = logins.where(F.col("day").isin(days)).groupBy("day", window_start_micros("timestamp", width_s).alias("start_us")).agg(
            *features.window_aggregates(),
            F.countDistinct("batch_date").alias("batches"), F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"),
        )
        _replace_partitions(windows, f"{target}/windows", "day")
    return days


def window_table(spark: SparkSession, target: str, width_s: int = 30) -> DataFrame:
    """The stored features from the first to the last window, empty windows as zeros."""
    width = int(width_s) * MICROS
    kept = spark.read.parquet(f"{target}/windows")
    lo, hi = kept.agg(F.min("start_us"), F.max("start_us")).first()
    every = spark.range(0, (hi - lo) // width + 1).select((F.lit(lo) + F.col("id") * F.lit(width)).alias("start_us"))
    rows = every.join(kept, "start_us", "left").na.fill(0, subset=[*COUNTS, "batches"])
    rate = (F.col("failed_attempts") / F.lit(float(width_s))).alias("failed_attempts_rate")
    return rows.select(
        from_micros("start_us").alias("window_start"), *[rate if c == "failed_attempts_rate" else c for c in WINDOW_FEATURES],
        "batches", "first_batch", "last_batch",
    )


def update_window_features(attempts: DataFrame, target: str, width_s: int = 30) -> DataFrame:
    """Apply every daily batch in date order and return the resulting table.

    ``width_s`` must divide a day, since windows count from midnight. Logins
    without a time belong to no window.
    """
    if 86400 % int(width_s):
        raise ValueError("the window width must divide a day")
    batches = by_batch_date(attempts.select("attempt_id", *features.WINDOW_INPUT, "received_at"))
    for date in batch_dates(batches):
        apply_batch(batches.where(F.col("batch_date") == F.lit(date)), date, target, width_s)
    spark = attempts.sparkSession
    if table_exists(spark, f"{target}/windows"):
        return window_table(spark, target, width_s)
    counts = ", ".join(f"{c} {'double' if c == 'failed_attempts_rate' else 'bigint'}" for c in WINDOW_FEATURES)
    return spark.createDataFrame([], f"window_start timestamp_ntz, {counts}, batches bigint, first_batch date, last_batch date")


UPDATE_WINDOW_FEATURES_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts WHERE timestamp IS NOT NULL), w AS (
  SELECT time_bucket(INTERVAL 30 SECOND, timestamp) AS window_start,
         count(*) FILTER (WHERE login_status = 'failure') AS fails,
         count(DISTINCT ip_address) AS ips, count(DISTINCT username) AS names,
         count(DISTINCT CASE WHEN regexp_full_match(trim(port), '[0-9]+(\\.0)?')
                             THEN TRY_CAST(regexp_replace(trim(port), '\\.0$', '') AS INTEGER) END) AS ports,
         count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'HTTP') AS http,
         count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'HTTPS') AS https,
         count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'FTP') AS ftp,
         count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'SSH') AS ssh,
         count(DISTINCT CAST(received_at AS DATE)) AS batches,
         min(CAST(received_at AS DATE)) AS first_batch, max(CAST(received_at AS DATE)) AS last_batch
  FROM a GROUP BY 1
), every AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 30 SECOND)) AS window_start FROM w
)
SELECT window_start, coalesce(fails, 0) AS failed_attempts, coalesce(ips, 0) AS unique_ips, coalesce(names, 0) AS unique_usernames,
       coalesce(ports, 0) AS unique_ports, coalesce(fails, 0) / 30.0 AS failed_attempts_rate, coalesce(http, 0) AS http_fails,
       coalesce(https, 0) AS https_fails, coalesce(ftp, 0) AS ftp_fails, coalesce(ssh, 0) AS ssh_fails,
       coalesce(batches, 0) AS batches, first_batch, last_batch
FROM every LEFT JOIN w USING (window_start)
"""
