"""Detector features: per-address counts and the gap-free window series.

Scalers are SQL aggregates (population standard deviation; min-max sending a
constant column to 0) computed once into a one-row table and joined back as a
broadcast of exactly one row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions import parsing as P
from authwatch.functions.timefns import MICROS, from_micros, micros as to_micros, window_start_micros
from authwatch.schema import IP_FEATURES, WINDOW_FEATURES
from authwatch.session import stored

#: The login columns that per-address and per-window features are made of.
IP_INPUT = ["ip_address", "login_status"]
WINDOW_INPUT = ["timestamp", "username", "ip_address", "port", "protocol", "login_status"]


# --------------------------------------------------------------------------- scalers

def standard_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``<c>_mean`` and ``<c>_sd`` (population) per column."""
    kinds = dict(df.dtypes)

    def deviation(c: str) -> Column:
        if kinds[c] not in ("int", "bigint"):
            return F.stddev_pop(c)
        # From exact sums, so that the last digits don't depend on partitioning.
        x = F.col(c).cast("decimal(19,0)")
        n, total, squares = F.count(c), F.sum(x), F.sum((x * x).cast("decimal(28,0)"))
        return F.sqrt((squares * n.cast("decimal(19,0)") - total * total).cast("double")) / F.nullif(n, F.lit(0))

    return df.agg(*[F.avg(c).alias(f"{c}_mean") for c in cols], *[deviation(c).alias(f"{c}_sd") for c in cols])


def standardize_with(df: DataFrame, stats: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Add ``<c><suffix>`` = (x - mean) / sd from a one-row ``stats``; 0 when sd is 0."""
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd = F.col(f"{c}_sd")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}_mean")) / sd),
        )
    return out.drop(*[f"{c}_mean" for c in cols], *[f"{c}_sd" for c in cols])


def minmax_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.agg(*[F.min(c).alias(f"{c}_min") for c in cols], *[F.max(c).alias(f"{c}_max") for c in cols])


def minmax_with(df: DataFrame, stats: DataFrame, cols: Sequence[str], suffix: str = "_mm") -> DataFrame:
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        lo, hi = F.col(f"{c}_min"), F.col(f"{c}_max")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)),
        )
    return out.drop(*[f"{c}_min" for c in cols], *[f"{c}_max" for c in cols])


# --------------------------------------------------------------------------- per address

def ip_counts(rows: DataFrame) -> DataFrame:
    """failed_attempts and successful_attempts per non-null address."""
    return (
        rows.where(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(
            P.count_where(P.is_failure()).alias("failed_attempts"),
            P.count_where(P.is_success()).alias("successful_attempts"),
        )
    )


def ip_feature_table(train_rows: DataFrame) -> DataFrame:
    """Per-address counts of the train rows, raw and standardised."""
    counts = ip_counts(train_rows)
    stats = standard_stats(counts, IP_FEATURES)
    z = standardize_with(counts, stats, IP_FEATURES)
    return z.select(
        "ip_address", "failed_attempts", "successful_attempts",
        F.col("failed_attempts_z").alias("failed_z"), F.col("successful_attempts_z").alias("successful_z"),
    )


def ip_features_scaled_by(test_rows: DataFrame, train_rows: DataFrame) -> DataFrame:
    """Per-address test counts standardised with statistics fitted on the train split."""
    train_counts = ip_counts(train_rows)
    stats = standard_stats(train_counts, IP_FEATURES)
    test_counts = ip_counts(test_rows)
    z = standardize_with(test_counts, stats, IP_FEATURES)
    seen = train_counts.select("ip_address", F.lit(True).alias("seen_in_train"))
    return z.join(seen, "ip_address", "left").select(
        "ip_address", "failed_attempts", "successful_attempts",
        F.col("failed_attempts_z").alias("failed_z"), F.col("successful_attempts_z").alias("successful_z"),
        F.coalesce(F.col("seen_in_train"), F.lit(False)).alias("seen_in_train"),
    )


# --------------------------------------------------------------------------- time windows

def window_aggregates() -> list:
    """The eight counts of a window's logins."""
    fail = P.is_failure()
    return [
        P.count_where(fail).alias("failed_attempts"),
        F.countDistinct("ip_address").alias("unique_ips"),
        F.countDistinct("username").alias("unique_usernames"),
        F.countDistinct(P.port_int("port")).alias("unique_ports"),
        P.count_where(fail & (F.col("protocol") == "HTTP")).alias("http_fails"),
        P.count_where(fail & (F.col("protocol") == "HTTPS")).alias("https_fails"),
        P.count_where(fail & (F.col("protocol") == "FTP")).alias("ftp_fails"),
        P.count_where(fail & (F.col("protocol") == "SSH")).alias("ssh_fails"),
    ]


_COUNT_COLS = ["failed_attempts", "unique_ips", "unique_usernames", "unique_ports",
               "http_fails", "https_fails", "ftp_fails", "ssh_fails"]


def _bounds(first: int, last: int, width_s: int) -> tuple[int, int]:
    """Starts of the first and last window when windows count from the first day's midnight."""
    w = int(width_s) * MICROS
    midnight = first - first % (86400 * MICROS)
    return first - (first - midnight) % w, last - (last - midnight) % w


def window_bounds(rows: DataFrame, width_s: int):
    """First and last window start (microseconds) over non-null timestamps, or None."""
    b = rows.agg(F.min(to_micros("timestamp")).alias("lo"), F.max(to_micros("timestamp")).alias("hi")).collect()[0]
    return None if b["lo"] is None else _bounds(int(b["lo"]), int(b["hi"]), width_s)


def window_series(rows: DataFrame, width_s: int = 30, bounds=None) -> DataFrame:
    """The nine features per window, from the first to the last window, gaps as zeros.

    Windows with no rows are real rows of the series: they count in every mean,
    sequence and percentile. Columns: window_start, idx, the eight counts and
    failed_attempts_rate.
    """
    spark = rows.sparkSession
    w_us = int(width_s) * MICROS
    if bounds is None:
        bounds = window_bounds(rows, width_s)
    if bounds is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, idx bigint").select(
            "window_start", "idx", *[F.lit(0).cast("bigint").alias(c) for c in _COUNT_COLS],
            F.lit(0.0).alias("failed_attempts_rate"),
        ).limit(0)
    lo, hi = bounds
    n = (hi - lo) // w_us + 1
    agg = (
        rows.where(F.col("timestamp").isNotNull())
        .withColumn("_ws", window_start_micros("timestamp", width_s, lo))
        .where((F.col("_ws") >= lo) & (F.col("_ws") <= hi))
        .groupBy("_ws")
        .agg(*window_aggregates())
    )
    spine = spark.range(0, n).select(F.col("id").alias("idx"), (F.lit(lo) + F.col("id") * F.lit(w_us)).alias("_ws"))
    out = spine.join(agg, "_ws", "left").na.fill(0, subset=_COUNT_COLS)
    return out.select(
        from_micros("_ws").alias("window_start"),
        "idx",
        *[F.col(c).cast("bigint").alias(c) for c in _COUNT_COLS],
        (F.col("failed_attempts") / F.lit(float(width_s))).alias("failed_attempts_rate"),
    )


def window_feature_table(train_rows: DataFrame, width_s: int = 30) -> DataFrame:
    """The gap-free series of the train split with the standardised feature vector."""
    series = stored(window_series(train_rows, width_s), "windows")
    stats = standard_stats(series, WINDOW_FEATURES)
    z = standardize_with(series, stats, WINDOW_FEATURES)
    return z.select(
        "window_start", "idx", *WINDOW_FEATURES,
        F.array(*[F.col(f"{c}_z") for c in WINDOW_FEATURES]).alias("features_z"),
    )


def multi_width_series(rows: DataFrame, widths=(30, 300, 3600)) -> DataFrame:
    """The nine features at several widths in one pass over the rows.

    Each row is tagged with its window at every width and aggregated once on
    (width, window), instead of scanning the input once per width.
    """
    spark = rows.sparkSession
    r = rows.where(F.col("timestamp").isNotNull())
    tagged = r.withColumn("width_s", F.explode(F.array(*[F.lit(int(w)) for w in widths])))
    b = r.agg(F.min(to_micros("timestamp")).alias("lo"), F.max(to_micros("timestamp")).alias("hi")).collect()[0]
    bounds = {} if b["lo"] is None else {w: _bounds(int(b["lo"]), int(b["hi"]), w) for w in widths}
    ws = F.lit(None).cast("bigint")
    for w, (lo, _) in bounds.items():
        ws = F.when(F.col("width_s") == w, window_start_micros("timestamp", w, lo)).otherwise(ws)
    agg = tagged.withColumn("_ws", ws).groupBy("width_s", "_ws").agg(*window_aggregates())
    spines = []
    for w, (lo, hi) in bounds.items():
        n = (int(hi) - int(lo)) // (w * MICROS) + 1
        spines.append(spark.range(0, n).select(F.lit(int(w)).alias("width_s"), (F.lit(int(lo)) + F.col("id") * F.lit(w * MICROS)).alias("_ws")))
    if not spines:
        spine = spark.createDataFrame([], "width_s int, _ws bigint")
    else:
        spine = spines[0]
        for s in spines[1:]:
            spine = spine.unionByName(s)
    out = spine.join(agg, ["width_s", "_ws"], "left").na.fill(0, subset=_COUNT_COLS)
    return out.select(
        F.col("width_s").cast("int"), from_micros("_ws").alias("window_start"),
        *[F.col(c).cast("bigint").alias(c) for c in _COUNT_COLS[:4]],
        (F.col("failed_attempts") / F.col("width_s").cast("double")).alias("failed_attempts_rate"),
        *[F.col(c).cast("bigint").alias(c) for c in _COUNT_COLS[4:]],
    )


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _split_cte() -> str:
    from authwatch.operators.split import SPLIT_TRAIN_TEST_SQL

    return f"WITH s AS ({SPLIT_TRAIN_TEST_SQL})"


def _z(col: str, mean: str, sd: str) -> str:
    return f"CASE WHEN {sd} = 0 THEN 0.0 ELSE ({col} - {mean}) / {sd} END"


IP_FEATURE_TABLE_SQL = f"""
{_split_cte()}, c AS (
  SELECT ip_address,
         count(*) FILTER (WHERE login_status = 'failure') AS failed_attempts,
         count(*) FILTER (WHERE login_status = 'success') AS successful_attempts
  FROM s WHERE split = 'train' AND ip_address IS NOT NULL GROUP BY ip_address
), st AS (
  SELECT avg(failed_attempts) AS mf, stddev_pop(failed_attempts) AS sf,
         avg(successful_attempts) AS ms, stddev_pop(successful_attempts) AS ss FROM c
)
SELECT ip_address, failed_attempts, successful_attempts,
       {_z('failed_attempts', 'mf', 'sf')} AS failed_z, {_z('successful_attempts', 'ms', 'ss')} AS successful_z
FROM c, st
"""

IP_FEATURES_TEST_SCALED_SQL = f"""
{_split_cte()}, c AS (
  SELECT split, ip_address,
         count(*) FILTER (WHERE login_status = 'failure') AS failed_attempts,
         count(*) FILTER (WHERE login_status = 'success') AS successful_attempts
  FROM s WHERE ip_address IS NOT NULL GROUP BY split, ip_address
), st AS (
  SELECT avg(failed_attempts) AS mf, stddev_pop(failed_attempts) AS sf,
         avg(successful_attempts) AS ms, stddev_pop(successful_attempts) AS ss FROM c WHERE split = 'train'
)
SELECT t.ip_address, t.failed_attempts, t.successful_attempts,
       {_z('t.failed_attempts', 'mf', 'sf')} AS failed_z, {_z('t.successful_attempts', 'ms', 'ss')} AS successful_z,
       EXISTS (SELECT 1 FROM c r WHERE r.split = 'train' AND r.ip_address = t.ip_address) AS seen_in_train
FROM c t, st WHERE t.split = 'test'
"""

_SERIES_COLS = """
       count(*) FILTER (WHERE login_status = 'failure') AS failed_attempts,
       count(DISTINCT ip_address) AS unique_ips, count(DISTINCT username) AS unique_usernames,
       count(DISTINCT {port}) AS unique_ports,
       count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'HTTP') AS http_fails,
       count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'HTTPS') AS https_fails,
       count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'FTP') AS ftp_fails,
       count(*) FILTER (WHERE login_status = 'failure' AND protocol = 'SSH') AS ssh_fails"""


def _train_series_cte(width_s: int = 30) -> str:
    return f"""{_split_cte()}, t AS (
  SELECT *, time_bucket(INTERVAL {int(width_s)} SECOND, timestamp) AS ws FROM s
  WHERE split = 'train' AND timestamp IS NOT NULL
), g AS (
  SELECT ws, {_SERIES_COLS.format(port=P.PORT_INT_SQL)} FROM t GROUP BY ws
), sp AS (
  SELECT unnest(generate_series(0, CAST(date_diff('second', min(ws), max(ws)) / {int(width_s)} AS BIGINT))) AS idx,
         min(ws) AS lo FROM t
), series AS (
  SELECT sp.lo + to_seconds(sp.idx * {int(width_s)}) AS window_start, sp.idx,
         coalesce(failed_attempts, 0) AS failed_attempts, coalesce(unique_ips, 0) AS unique_ips,
         coalesce(unique_usernames, 0) AS unique_usernames, coalesce(unique_ports, 0) AS unique_ports,
         coalesce(failed_attempts, 0) / {float(width_s)} AS failed_attempts_rate,
         coalesce(http_fails, 0) AS http_fails, coalesce(https_fails, 0) AS https_fails,
         coalesce(ftp_fails, 0) AS ftp_fails, coalesce(ssh_fails, 0) AS ssh_fails
  FROM sp LEFT JOIN g ON g.ws = sp.lo + to_seconds(sp.idx * {int(width_s)})
)"""


_FEATS = ["failed_attempts", "unique_ips", "unique_usernames", "unique_ports", "failed_attempts_rate",
          "http_fails", "https_fails", "ftp_fails", "ssh_fails"]

WINDOW_FEATURE_TABLE_SQL = f"""
{_train_series_cte(30)}, st AS (
  SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in _FEATS)} FROM series
)
SELECT window_start, idx, {', '.join(_FEATS)},
       [{', '.join(_z(c, f'm_{c}', f's_{c}') for c in _FEATS)}] AS features_z
FROM series, st
"""

WINDOW_FEATURES_MULTI_WIDTH_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
WITH a AS (SELECT DISTINCT * FROM login_attempts), t AS (
  SELECT *, time_bucket(INTERVAL {w} SECOND, timestamp) AS ws FROM a WHERE timestamp IS NOT NULL
), g AS (
  SELECT ws, {_SERIES_COLS.format(port=P.PORT_INT_SQL)} FROM t GROUP BY ws
), sp AS (
  SELECT unnest(generate_series(0, CAST(date_diff('second', min(ws), max(ws)) / {w} AS BIGINT))) AS idx,
         min(ws) AS lo FROM t
)
SELECT CAST({w} AS INTEGER) AS width_s, sp.lo + to_seconds(sp.idx * {w}) AS window_start,
       coalesce(failed_attempts, 0) AS failed_attempts, coalesce(unique_ips, 0) AS unique_ips,
       coalesce(unique_usernames, 0) AS unique_usernames, coalesce(unique_ports, 0) AS unique_ports,
       coalesce(failed_attempts, 0) / {float(w)} AS failed_attempts_rate,
       coalesce(http_fails, 0) AS http_fails, coalesce(https_fails, 0) AS https_fails,
       coalesce(ftp_fails, 0) AS ftp_fails, coalesce(ssh_fails, 0) AS ssh_fails
FROM sp LEFT JOIN g ON g.ws = sp.lo + to_seconds(sp.idx * {w}))"""
    for w in (30, 300, 3600)
)
