"""Truth labels for evaluating detectors (-1 anomaly, 1 normal).

Two kinds are offered. The proxy labels are the default evaluation:
a window is anomalous when its failure count is above the mean over all
windows, and a train address is anomalous when it fails in the test split.
The source labels are the sound alternative: anything holding a row from the
attack feed is anomalous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.functions import parsing as P
from authwatch.functions.timefns import window_start_micros
from authwatch.functions.timefns import micros as to_micros


def window_truth_labels(series: DataFrame) -> DataFrame:
    """-1 where failed_attempts * N > F (standardised failures above 0, compared in integers)."""
    totals = series.agg(F.count(F.lit(1)).alias("_N"), F.sum("failed_attempts").alias("_F"))
    return series.crossJoin(F.broadcast(totals)).select(
        "window_start", "failed_attempts",
        F.when(F.col("failed_attempts") * F.col("_N") > F.col("_F"), F.lit(-1)).otherwise(F.lit(1)).alias("truth"),
    )


def ip_truth_labels(train_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """-1 for each train address that fails at least once in the test split."""
    train_ips = train_rows.where(F.col("ip_address").isNotNull()).select("ip_address").distinct()
    test_fail = (
        test_rows.where(F.col("ip_address").isNotNull() & P.is_failure())
        .groupBy("ip_address").agg(F.count(F.lit(1)).alias("test_failures"))
    )
    j = train_ips.join(test_fail, "ip_address", "left")
    n = F.coalesce(F.col("test_failures"), F.lit(0)).cast("bigint")
    return j.select("ip_address", n.alias("test_failures"), F.when(n > 0, F.lit(-1)).otherwise(F.lit(1)).alias("truth"))


def ip_source_truth(train_rows: DataFrame) -> DataFrame:
    """-1 for each train address with any row from the attack feed."""
    r = train_rows.where(F.col("ip_address").isNotNull())
    g = r.groupBy("ip_address").agg(
        P.count_where(F.col("source") == "attack").alias("attack_rows"),
        P.count_where(F.col("source") == "benign").alias("benign_rows"),
    )
    return g.withColumn("truth", F.when(F.col("attack_rows") > 0, F.lit(-1)).otherwise(F.lit(1)))


def window_source_truth(series: DataFrame, train_rows: DataFrame, width_s: int = 30) -> DataFrame:
    """-1 for each window of the series holding a train row from the attack feed."""
    # Windows count on from the first of the series.
    first = series.agg(F.min(to_micros("window_start"))).first()[0]
    attacks = (
        train_rows.where(F.col("timestamp").isNotNull() & (F.col("source") == "attack"))
        .groupBy(window_start_micros("timestamp", width_s, first or 0).alias("_ws"))
        .agg(F.count(F.lit(1)).alias("attack_rows"))
    )
    s = series.select("window_start", to_micros("window_start").alias("_ws"))
    j = s.join(attacks, "_ws", "left")
    n = F.coalesce(F.col("attack_rows"), F.lit(0)).cast("bigint")
    return j.select("window_start", n.alias("attack_rows"), F.when(n > 0, F.lit(-1)).otherwise(F.lit(1)).alias("truth"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _series_sql() -> str:
    from authwatch.operators.features import _train_series_cte

    return _train_series_cte(30)


def _split_cte() -> str:
    from authwatch.operators.split import SPLIT_TRAIN_TEST_SQL

    return f"WITH s AS ({SPLIT_TRAIN_TEST_SQL})"


WINDOW_TRUTH_LABELS_SQL = f"""
{_series_sql()}, tot AS (SELECT count(*) AS n, sum(failed_attempts) AS f FROM series)
SELECT window_start, failed_attempts, CASE WHEN failed_attempts * n > f THEN -1 ELSE 1 END AS truth
FROM series, tot
"""

WINDOW_SOURCE_TRUTH_SQL = f"""
{_series_sql()}, att AS (
  SELECT ws, count(*) AS n FROM t WHERE source = 'attack' GROUP BY ws
)
SELECT window_start, CAST(coalesce(att.n, 0) AS BIGINT) AS attack_rows,
       CASE WHEN coalesce(att.n, 0) > 0 THEN -1 ELSE 1 END AS truth
FROM series LEFT JOIN att ON att.ws = series.window_start
"""

IP_TRUTH_LABELS_SQL = f"""
{_split_cte()}, tr AS (SELECT DISTINCT ip_address FROM s WHERE split = 'train' AND ip_address IS NOT NULL),
te AS (SELECT ip_address, count(*) AS n FROM s WHERE split = 'test' AND login_status = 'failure' GROUP BY 1)
SELECT tr.ip_address, CAST(coalesce(te.n, 0) AS BIGINT) AS test_failures,
       CASE WHEN coalesce(te.n, 0) > 0 THEN -1 ELSE 1 END AS truth
FROM tr LEFT JOIN te ON te.ip_address = tr.ip_address
"""

IP_SOURCE_TRUTH_SQL = f"""
{_split_cte()}
SELECT ip_address, count(*) FILTER (WHERE source = 'attack') AS attack_rows,
       count(*) FILTER (WHERE source = 'benign') AS benign_rows,
       CASE WHEN count(*) FILTER (WHERE source = 'attack') > 0 THEN -1 ELSE 1 END AS truth
FROM s WHERE split = 'train' AND ip_address IS NOT NULL GROUP BY ip_address
"""
