"""The whole detection run on a few hours of logins made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from authwatch.operators import truth
from authwatch.plans import pipeline
from authwatch.session import fresh_path

SETTINGS = {
    "train_fraction": 0.8, "time_window_s": 60, "n_trees": 10, "max_samples": 32, "random_state": 42, "contamination": 0.1,
    "seq_length": 3, "val_fraction": 0.2, "epochs": 1, "hidden_units": 4, "threshold_percentile": 95.0,
}
START = datetime(2025, 3, 3, 8)


@pytest.fixture(scope="module")
def attempts(spark):
    """One benign login a minute for two hours; every tenth fails. An attacker fails three times in every twentieth minute."""
    rows = []
    for i in range(120):
        at = START + timedelta(minutes=i)
        rows.append((len(rows), "benign", at, f"user{i % 7}", None, f"10.0.0.{i % 7}", "443", "HTTPS", "failure" if i % 10 == 0 else "success", at))
        if i % 20 == 0:
            rows += [(len(rows) + k, "attack", at + timedelta(seconds=k), "root", None, "198.18.0.1", "22", "SSH", "failure", at) for k in range(3)]
    columns = "attempt_id bigint, source string, timestamp timestamp_ntz, username string, location string, ip_address string, port string, protocol string, login_status string, received_at timestamp_ntz"
    return spark.createDataFrame(rows + rows[:5], columns)


def test_run_pairs_every_label_with_its_truth(spark, attempts):
    verdicts = pipeline.run_detection(attempts, SETTINGS, fresh_path(spark, "models")).collect()
    by_model = {m: {r.item: r for r in verdicts if r.model == m} for m in ("ip_forest", "time_forest", "lstm")}
    assert len(verdicts) == sum(map(len, by_model.values()))
    # 96 of 120 benign and 14 of 18 attack rows are train rows; the last of them is in minute 95.
    # (The fifth burst's first two rows, in minute 80, still belong to the train part.)
    assert set(by_model["ip_forest"]) == {f"10.0.0.{i}" for i in range(7)} | {"198.18.0.1"}
    failing_later = {f"10.0.0.{i % 7}" for i in range(96, 120) if i % 10 == 0} | {"198.18.0.1"}
    assert {i for i, r in by_model["ip_forest"].items() if r.truth == -1} == failing_later
    minutes = [str(START + timedelta(minutes=i)) for i in range(96)]
    failures = {m: (i % 10 == 0) + (0 if i % 20 else 2 if i == 80 else 3) for i, m in enumerate(minutes)}
    mean = sum(failures.values()) / len(minutes)
    for model in ("time_forest", "lstm"):
        assert sorted(by_model[model]) == minutes
        assert {i for i, r in by_model[model].items() if r.truth == -1} == {m for m in minutes if failures[m] > mean}
    # The forecaster needs three windows before its first forecast.
    assert [by_model["lstm"][m].score for m in minutes[:3]] == [0.0] * 3
    assert all(by_model["lstm"][m].score > 0 for m in minutes[3:])


def test_saved_models_score_later_rows(spark, attempts):
    path = fresh_path(spark, "models")
    train, test = pipeline._split(attempts, SETTINGS)
    pipeline.fit_detectors(train, SETTINGS, path)
    first, again = (pipeline.score_with_models(test, SETTINGS, path) for _ in range(2))
    for model in ("ip_forest", "time_forest", "lstm"):
        assert sorted(first[model].collect()) == sorted(again[model].collect())
    found = truth.window_source_truth(first["series"], test, 60).where("truth = -1").collect()
    assert [r.window_start for r in found] == [START + timedelta(minutes=80), START + timedelta(minutes=100)]
