"""Bounded-memory estimates checked against exact counts computed in DuckDB."""

from __future__ import annotations

import os

import pytest

from authwatch.plans import jobs
from conftest import data_root, duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]
ONCE = "(SELECT DISTINCT * FROM login_attempts)"


@pytest.mark.parametrize("which", FOLDERS)
def test_distinct_per_window(spark, which):
    folder = os.path.join(data_root(), which)
    got = {r.window_start: r for r in jobs.approx_distinct_per_window(spark, folder).collect()}
    exact = duck(folder).execute(f"""
        SELECT time_bucket(INTERVAL 30 SECOND, timestamp), count(DISTINCT ip_address), count(DISTINCT username)
        FROM {ONCE} WHERE timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for ws, ips, names in exact:
        r = got[ws]
        assert abs(r.est_ips - ips) <= 0.05 * ips
        assert abs(r.est_usernames - names) <= 0.05 * names


@pytest.mark.parametrize("which", FOLDERS)
def test_daily_unique_users(spark, which):
    folder = os.path.join(data_root(), which)
    got = {r.day: r for r in jobs.approx_daily_unique_users(spark, folder).collect()}
    exact = duck(folder).execute(f"""
        SELECT CAST(timestamp AS DATE), count(DISTINCT lower(trim(username))), count(DISTINCT ip_address)
        FROM {ONCE} WHERE timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, names, ips in exact:
        assert abs(got[day].est_usernames - names) <= 0.02 * names
        assert abs(got[day].est_ips - ips) <= 0.02 * ips


@pytest.mark.parametrize("which", FOLDERS)
def test_heavy_hitters(spark, which):
    folder = os.path.join(data_root(), which)
    got = {r.ip_address: r for r in jobs.heavy_hitter_ips(spark, folder).collect()}
    con = duck(folder)
    counts = dict(con.execute(f"""
        SELECT ip_address, count(*) FROM {ONCE} WHERE login_status = 'failure' AND ip_address IS NOT NULL
        GROUP BY 1""").fetchall())
    total = sum(counts.values())
    for ip, n in counts.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.009 * total:
            assert ip not in got
    for ip, r in got.items():
        assert abs(r.est_failures - counts[ip]) <= 0.001 * total
        assert abs(r.share - r.est_failures / total) < 1e-12


def test_heavy_hitters_small_summary(spark):
    """With few counters the summary must still find a key holding a third of the rows."""
    from pyspark.sql import functions as F

    from authwatch.operators import sketches

    rows = spark.range(0, 30000).select(
        (F.col("id") + 1).alias("attempt_id"),
        F.when(F.col("id") % 3 == 0, F.lit("10.0.0.1")).otherwise(F.concat(F.lit("10.1."), (F.col("id") % 997).cast("string"))).alias("ip_address"),
        F.lit("failure").alias("login_status"),
    ).repartition(6)
    got = {r.ip_address: r.est_failures for r in sketches.heavy_hitter_ips(rows, share=0.01, k=200).collect()}
    assert set(got) == {"10.0.0.1"}
    assert abs(got["10.0.0.1"] - 10000) <= 30000 / 201


@pytest.mark.parametrize("which", FOLDERS)
def test_failure_quantiles(spark, which):
    folder = os.path.join(data_root(), which)
    got = {r.q: r.value for r in jobs.approx_ip_failure_quantiles(spark, folder).collect()}
    per_ip = [n for (n,) in duck(folder).execute(f"""
        SELECT count(*) FILTER (WHERE login_status = 'failure') FROM {ONCE} WHERE ip_address IS NOT NULL
        GROUP BY ip_address""").fetchall()]
    A = len(per_ip)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    tol = max(1.0, 0.01 * A)
    for q, v in got.items():
        # Failure counts tie heavily (most addresses never fail), so the target
        # rank must fall within the block of ranks that the value occupies.
        below = sum(1 for n in per_ip if n < v)
        at_or_below = sum(1 for n in per_ip if n <= v)
        assert below - tol <= q * A <= at_or_below + tol


def test_distinct_estimates_count_empty_text_but_not_null(spark):
    from pyspark.sql import functions as F

    from authwatch.operators.sketches import _distinct_estimate

    rows = spark.createDataFrame([("",), ("a",), (None,), ("",)], "x string")
    assert rows.agg(F.round(_distinct_estimate("x", 14))).first()[0] == 2
