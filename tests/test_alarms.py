"""Walk-forward detection, traces of flagged windows and feature drift."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from authwatch.functions.timefns import micros
from authwatch.operators import drift, forest, history, tracing, walk_forward
from authwatch.plans import alarms, detection, jobs
from authwatch.schema import WINDOW_FEATURES
from conftest import assert_same_as_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(jobs.trace_flagged_windows, tracing.TRACE_FLAGGED_WINDOWS_SQL), (detection.feature_drift_report, drift.FEATURE_DRIFT_REPORT_SQL)], ids=["trace", "drift"])
def test_equals_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), sql, path)


def _series(spark, days, per_day=24):
    """Hourly windows with made-up counts, many of them alike."""
    rng, start = np.random.default_rng(8), datetime(2025, 3, 3)
    rows = []
    for i in range(days * per_day):
        counts = [int(x) for x in rng.poisson(1, 8)] if i % 3 else [0] * 8
        by_name = dict(zip(walk_forward.COUNTS, counts)) | {"failed_attempts_rate": counts[0] / 3600}
        rows.append((start + timedelta(hours=i), *[by_name[c] for c in WINDOW_FEATURES]))
    kinds = ", ".join(f"{c} {'double' if c.endswith('rate') else 'bigint'}" for c in WINDOW_FEATURES)
    return spark.createDataFrame(rows, f"window_start timestamp_ntz, {kinds}")


def test_each_day_is_scored_by_a_forest_of_the_days_before(spark):
    series = _series(spark, 4).repartition(5)
    found = {r.window_start: r for r in walk_forward.walk_forward(series, n_trees=6, max_samples=16, contamination=0.1, seed=3).collect()}
    drawn = series.select("*", micros("window_start").alias("key"), F.inline(walk_forward.draws(6, 3, micros("window_start")))).toPandas()
    drawn["day"] = drawn["key"] // 86_400_000_000
    assert len(found) == 72
    for day in sorted(drawn["day"].unique())[1:]:
        past = drawn[(drawn["day"] < day) & (drawn["tree_id"] == 0)]
        x = past[walk_forward.COUNTS].to_numpy(float)
        mean, sd = x.mean(axis=0), x.std(axis=0)
        trees = []
        for tree in range(6):
            sample = drawn[(drawn["day"] < day) & (drawn["tree_id"] == tree)].sort_values("u")[:16]
            z = walk_forward.standardised(sample[walk_forward.COUNTS].to_numpy(float), mean, sd)
            trees.append(forest.grow_tree(z, tree, 4, np.random.default_rng([3, tree, day])))
        nodes = forest.node_arrays(pd.concat(trees))
        score = lambda rows: forest.score_vectors(nodes, walk_forward.standardised(rows[walk_forward.COUNTS].to_numpy(float), mean, sd), float(forest.average_path([16])[0]))
        threshold = np.percentile(score(past), 90)
        today = drawn[(drawn["day"] == day) & (drawn["tree_id"] == 0)]
        for start, expected in zip(today["window_start"], score(today)):
            row = found[start.to_pydatetime()]
            assert row.score == pytest.approx(expected) and row.fitted_windows == len(past)
            assert row.label == (-1 if row.score > threshold + 1e-12 else 1)


def test_later_days_change_no_earlier_score(spark):
    short, full = (walk_forward.walk_forward(_series(spark, 4).where(f"window_start < '2025-03-0{last}'"), n_trees=4, max_samples=16) for last in (6, 7))
    assert short.count() == 48 and short.exceptAll(full).count() == 0
    assert walk_forward.walk_forward(_series(spark, 1)).count() == 0


def test_combined_verdicts(spark):
    at = datetime(2025, 3, 3, 0, 0, 40)
    rows = [(i, "gateway", at) for i in range(50)] + [(100, None, at), (101, "b", None), (102, "b", at + timedelta(minutes=5)), (103, None, None)]
    attempts = spark.createDataFrame(rows, "attempt_id bigint, ip_address string, timestamp timestamp_ntz")
    ips = spark.createDataFrame([("gateway", -1), ("b", 1)], "ip_address string, label int")
    windows = spark.createDataFrame([(datetime(2025, 3, 3, 0, 0, 30), -1), (datetime(2025, 3, 3, 0, 5, 30), 1)], "window_start timestamp_ntz, label int")
    found = {r.attempt_id: tuple(r)[3:] for r in alarms.combine_verdicts(attempts, ips, windows, windows.withColumn("label", F.lit(1))).collect()}
    assert len(found) == 54 and all(found[i] == (-1, -1, 1, 2) for i in range(50))
    assert found[100] == (None, -1, 1, 1) and found[101] == (1, None, None, 0) and found[102] == (1, 1, 1, 0) and found[103] == (None, None, None, 0)


def test_attacks_are_caught_by_any_of_their_addresses_or_windows(spark):
    at = datetime(2025, 3, 3)
    rows = [(1, "single", "a", at), (2, "distributed", "b", at), (2, "distributed", "c", at + timedelta(minutes=1)), (3, "distributed", "b", at)]
    planned = spark.createDataFrame(rows, "plan_id bigint, mode string, ip_address string, timestamp timestamp_ntz")
    windows = spark.createDataFrame([(at + timedelta(minutes=1), -1)], "window_start timestamp_ntz, label int")
    scored = {"ip_forest": spark.createDataFrame([("c", -1), ("a", 1)], "item string, label int"), "time_forest": windows, "lstm": windows.limit(0)}
    found = {(r.model, r.mode): (r.plans, r.caught, r.recall) for r in alarms.attacks_caught(planned, scored).collect()}
    assert found[("ip_forest", "distributed")] == found[("time_forest", "distributed")] == (2, 1, 0.5)
    assert found[("ip_forest", "single")] == found[("lstm", "single")] == (1, 0, 0.0) and len(found) == 6
    none = alarms.attacks_caught(planned.limit(0), scored).collect()
    assert len(none) == 6 and all((r.plans, r.caught, r.recall) == (0, 0, None) for r in none)


def test_means_of_the_windows_before(spark):
    series = _series(spark, 2).toPandas().reset_index(names="idx")
    found = history.with_past_means(spark.createDataFrame(series).repartition(3), back=5, block=7).toPandas().sort_values("idx")
    for c in WINDOW_FEATURES:
        expected = series[c].shift().rolling(5, min_periods=1).mean().fillna(0)
        assert np.allclose(found[f"{c}_past"], expected)
    assert found["past_failures"].tolist() == series["failed_attempts"].shift().rolling(5, min_periods=1).sum().fillna(0).astype(int).tolist()


def test_traces_store_windows_but_not_logins(spark, monkeypatch):
    """Counts per window aren't written out on the way; the logins are made up for the test."""
    verdicts = spark.createDataFrame([(1, 1, "2025-03-03 10:00:00", -1)], "run_id long, setting_id long, item string, prediction int")
    settings = spark.createDataFrame([(1, 30)], "setting_id long, time_window_s int")
    logins = [(1, "a", "ann", "success"), (2, "b", "bob", "failure"), (3, "b", None, "failure"), (4, None, "ann", "failure"), (4, None, "ann", "failure")]
    attempts = spark.createDataFrame(logins, "attempt_id long, ip_address string, username string, login_status string").selectExpr("*", "timestamp_ntz'2025-03-03 10:00:05' timestamp")
    written, store = [], tracing.stored
    monkeypatch.setattr(tracing, "stored", lambda df, name: written.append(name) or store(df, name))
    found = tracing.trace_flagged_windows(verdicts, settings, attempts).drop("window_start").collect()
    assert [tuple(r) for r in found] == [(1, 1, 4, 3, 1, 2, "b", "ann")]
    assert written == ["flagged"]
