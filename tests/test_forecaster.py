"""Next-window forecaster: gradients, training on Spark against a plain NumPy loop, falling loss."""

from __future__ import annotations

import numpy as np
import pytest

from authwatch.operators import forecaster as fc
from authwatch.plans import detection


def test_parameter_count():
    assert fc.Shape(9, 50, 9).n_params == 12459


def test_gradient_matches_finite_differences():
    shape = fc.Shape(3, 5, 3)
    rng = np.random.default_rng(0)
    theta = fc.init_params(shape, 1) + rng.normal(0, 0.1, size=shape.n_params)
    X, Y = rng.random((6, 4, 3)), rng.random((6, 3))
    _, grad = fc.loss_and_grad(theta, X, Y, shape)
    for j in rng.choice(shape.n_params, 25, replace=False):
        e = np.zeros_like(theta)
        e[j] = 1e-6
        num = (fc.loss_and_grad(theta + e, X, Y, shape)[0] - fc.loss_and_grad(theta - e, X, Y, shape)[0]) / 2e-6
        assert grad[j] == pytest.approx(num, rel=1e-4, abs=1e-9)


def _periodic_sequences(spark, n=400, L=5, d=2):
    # A made-up periodic series: sine and cosine of the window index.
    t = np.arange(n)
    series = np.stack([0.5 + 0.4 * np.sin(t / 3.0), 0.5 + 0.4 * np.cos(t / 5.0)], axis=1)[:, :d]
    rows = []
    m = n - L
    first_val = L + m - int(np.ceil(0.2 * m))
    for i in range(L, n):
        rows.append((i, [list(map(float, series[j])) for j in range(i - L, i)], list(map(float, series[i])),
                     "validation" if i >= first_val else "train"))
    return spark.createDataFrame(rows, "idx bigint, x array<array<double>>, y array<double>, holdout string"), series


def test_one_shard_equals_numpy_loop(spark):
    seqs, _ = _periodic_sequences(spark)
    model = fc.fit(seqs, epochs=2, hidden=4, seed=3, batch=16, shard_size=10_000)
    shape = fc.Shape(2, 4, 2)
    pdf = seqs.where("holdout = 'train'").toPandas().sort_values("idx")
    X = np.stack([np.stack(list(x)) for x in pdf["x"]])
    Y = np.stack(list(pdf["y"]))
    theta = fc.init_params(shape, 3)
    m, v, t = np.zeros_like(theta), np.zeros_like(theta), 0
    for epoch in range(2):
        rng = np.random.default_rng([3, epoch, 0])
        theta, m, v, t, _ = fc.train_epoch(theta, m, v, t, X, Y, shape, fc.Adam(), 16, rng)
    assert np.allclose(model.theta, theta, atol=1e-10)


def test_validation_loss_falls(spark):
    seqs, _ = _periodic_sequences(spark, n=600)
    model = fc.fit(seqs, epochs=8, hidden=8, seed=1, batch=16, shard_size=150)
    losses = [h[2] for h in model.history]
    assert losses[-1] < losses[0]
    assert all(np.isfinite(losses))


def test_saved_weights_reload_exactly(spark, tmp_path):
    seqs, _ = _periodic_sequences(spark, n=120)
    model = fc.fit(seqs, epochs=1, hidden=4, seed=2, batch=16)
    path = str(tmp_path / "net")
    model.save(spark, path)
    again = fc.ForecasterModel.load(spark, path)
    assert again.shape == model.shape
    assert np.array_equal(again.theta, model.theta)
    a = {r.idx: r.y_hat for r in fc.predict(seqs, model.theta, model.shape).collect()}
    b = {r.idx: r.y_hat for r in fc.predict(seqs, again.theta, again.shape).collect()}
    assert a == b
    assert [r.epoch for r in spark.read.parquet(f"{path}/history").orderBy("epoch").collect()] == [1]


def test_forecasters_trained_together_equal_those_trained_alone(spark):
    seqs, _ = _periodic_sequences(spark, n=200)
    how = {3: fc.Training(epochs=2, hidden=4, seed=1, batch=16), 5: fc.Training(epochs=1, hidden=3, seed=2, batch=16)}
    both = seqs.selectExpr("*", "explode(array(3, 5)) AS net")
    models = fc.fit_many(both, how, shard_size=60)
    for net, one in how.items():
        alone = fc.fit(seqs, one.epochs, one.hidden, one.seed, one.batch, shard_size=60)
        assert np.array_equal(models[net].theta, alone.theta)
        assert models[net].history == alone.history


def test_regularisation_keeps_the_best_epoch(spark, tmp_path):
    seqs, series = _periodic_sequences(spark, n=200)
    settings = {"epochs": 4, "hidden_units": 6, "random_state": 1}
    rows = detection.compare_regularisation(seqs, settings, str(tmp_path), weight_decay=5.0).orderBy("regularised", "epoch").collect()
    assert [(r.regularised, r.epoch) for r in rows] == [(x, e) for x in (False, True) for e in (1, 2, 3, 4)]
    held = {h: seqs.where(f"holdout = '{h}'").toPandas() for h in ("train", "validation")}
    targets = {h: np.stack(list(pdf["y"])) for h, pdf in held.items()}
    assert rows[0].baseline_loss == pytest.approx(((targets["validation"] - targets["train"].mean(axis=0)) ** 2).mean())
    norms = []
    for name, part in (("plain", rows[:4]), ("regularised", rows[4:])):
        kept = [r for r in part if r.kept]
        assert len(kept) == 1 and kept[0].validation_loss == min(r.validation_loss for r in part)
        model = fc.ForecasterModel.load(spark, f"{tmp_path}/{name}")
        for holdout, loss in (("train", kept[0].train_loss), ("validation", kept[0].validation_loss)):
            x = np.stack([np.stack(list(x)) for x in held[holdout]["x"]])
            assert loss == pytest.approx(((fc.forward(model.theta, x, model.shape) - targets[holdout]) ** 2).mean())
        norms.append(np.linalg.norm(model.theta))
    assert norms[1] < norms[0]


def test_window_errors_match_brute_force(spark):
    seqs, series = _periodic_sequences(spark, n=40)
    model = fc.fit(seqs, epochs=1, hidden=4, seed=2, batch=16)
    windows = spark.range(40).selectExpr("id AS idx", "timestamp_ntz'2025-03-03' + make_dt_interval(0, 0, 0, id) AS window_start")
    found = {r.idx: r.score for r in fc.window_errors(windows, seqs, model).collect()}
    assert [found[i] for i in range(5)] == [0.0] * 5
    for i in range(5, 40):
        guess = fc.forward(model.theta, series[None, i - 5:i], model.shape)[0]
        assert found[i] == pytest.approx(((guess - series[i]) ** 2).mean())


@pytest.mark.parametrize("job", [detection.lstm_predict, detection.forecast_error_scores])
def test_logins_are_read_once_to_train_and_forecast(spark, small_dir, monkeypatch, job):
    """The sequences that a forecaster was trained on serve its forecasts too."""
    reads, read = [], detection.t.login_attempts
    monkeypatch.setattr(detection.t, "login_attempts", lambda *a: reads.append(a) or read(*a))
    untrained = fc.ForecasterModel(fc.init_params(fc.Shape(), 1), fc.Shape(), [(1, 0.0, 0.0)])
    monkeypatch.setattr(detection, "_fit_forecaster", lambda seqs, s: untrained)
    assert job(spark, small_dir).count() > 0
    assert len(reads) == 1


def test_shards_train_in_several_tasks(spark):
    """Small shards are not gathered in one task, since training takes long for few bytes."""
    from pyspark import TaskContext

    def task(pdf):
        return pdf[["_shard"]].head(1).assign(task=TaskContext.get().partitionId())

    rows = spark.range(40).selectExpr("0 net", "id _shard")
    found = fc._by_shard(rows).applyInPandas(task, "_shard long, task int")
    assert found.count() == 40 and found.select("task").distinct().count() > 1
