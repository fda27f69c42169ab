"""Feature drift: how far the windows of a later period lie from those a model was fitted on.

Each feature's two distributions are compared by their means, in deviations of the
earlier one, and by the largest distance between their cumulative shares (the
two-sample Kolmogorov-Smirnov distance). Windows are first counted by distinct
value, so that what is sorted are a feature's values and not the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.operators.features import standard_stats
from authwatch.operators.scan import ordered_scan
from authwatch.schema import WINDOW_FEATURES


def feature_drift(earlier: DataFrame, later: DataFrame, features: list[str] = WINDOW_FEATURES) -> DataFrame:
    """One row per feature: ``train_mean``, ``test_mean``, ``shift_z`` and ``ks``.

    ``shift_z`` is 0 for a feature that is constant in ``earlier``. Without windows
    on either side the values that need them are null.
    """
    def values(df: DataFrame, train: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        return df.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count("*").alias("n")).select(
            "feature", "value", (F.col("n") * train).alias("n_train"), (F.col("n") * (1 - train)).alias("n_test")
        )

    counts = values(earlier, 1).unionAll(values(later, 0)).groupBy("feature", "value").agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"))
    running = ordered_scan(counts, ["feature"], [F.col("value").asc()], sums=["n_train", "n_test"])
    # One row on the right.
    sizes = earlier.agg(F.count("*").alias("of_train")).join(later.agg(F.count("*").alias("of_test")))
    shares = running.join(F.broadcast(sizes))
    gap = F.abs(F.try_divide("n_train_cum", "of_train") - F.try_divide("n_test_cum", "of_test"))
    distances = shares.groupBy("feature").agg(F.max(gap).alias("ks"))

    means = later.agg(*[F.avg(c).alias(f"{c}_test") for c in features])
    rows = standard_stats(earlier, features).join(F.broadcast(means)).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}_mean").alias("train_mean"), F.col(f"{c}_test").alias("test_mean"), F.col(f"{c}_sd").alias("sd")) for c in features
    ])))
    shift = F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col("test_mean") - F.col("train_mean")) / F.col("sd"))
    return rows.join(distances, "feature", "left").select("feature", "train_mean", "test_mean", shift.alias("shift_z"), "ks")


def _drift_sql() -> str:
    from authwatch.functions.parsing import PORT_INT_SQL
    from authwatch.operators.features import _SERIES_COLS
    from authwatch.operators.split import SPLIT_TRAIN_TEST_SQL

    counted = [c for c in WINDOW_FEATURES if c != "failed_attempts_rate"]
    long_form = " UNION ALL ".join(f"SELECT '{c}' AS feature, split, CAST({c} AS DOUBLE) AS v FROM series" for c in WINDOW_FEATURES)
    return f"""
WITH s AS ({SPLIT_TRAIN_TEST_SQL}), t AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, timestamp) AS ws FROM s WHERE timestamp IS NOT NULL
), g AS (SELECT split, ws, {_SERIES_COLS.format(port=PORT_INT_SQL)} FROM t GROUP BY split, ws
), spine AS (
  SELECT split, unnest(generate_series(min(ws), max(ws), INTERVAL 30 SECOND)) AS ws FROM t GROUP BY split
), series AS (
  SELECT split, {', '.join(f'coalesce({c}, 0) AS {c}' for c in counted)}, coalesce(failed_attempts, 0) / 30.0 AS failed_attempts_rate
  FROM spine LEFT JOIN g USING (split, ws)
), l AS ({long_form}
), c AS (
  SELECT feature, v, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b FROM l GROUP BY ALL
), r AS (
  SELECT feature, abs(sum(a) OVER o / sum(a) OVER p - sum(b) OVER o / sum(b) OVER p) AS d FROM c
  WINDOW o AS (PARTITION BY feature ORDER BY v), p AS (PARTITION BY feature)
), k AS (SELECT feature, max(d) AS ks FROM r GROUP BY feature
), m AS (
  SELECT feature, avg(v) FILTER (WHERE split = 'train') AS train_mean, avg(v) FILTER (WHERE split = 'test') AS test_mean,
         stddev_pop(v) FILTER (WHERE split = 'train') AS sd FROM l GROUP BY feature
)
SELECT feature, train_mean, test_mean, CASE WHEN sd = 0 THEN 0.0 ELSE (test_mean - train_mean) / sd END AS shift_z, ks
FROM m JOIN k USING (feature)"""


FEATURE_DRIFT_REPORT_SQL = _drift_sql()
