"""The whole detection run: split, features, both forests, the forecaster, scoring, evaluation.

``fit_detectors`` fits scalers, forests, forecaster and thresholds on one
set of login rows and saves them below a model folder; ``score_with_models``
applies the saved models to any later rows without refitting. Results are
verdict rows ``(run_id, model, setting_id, item, truth, prediction, score)``,
the layout the evaluation operators read.

By default the models score their own training
rows against proxy truth (a window with more failures than the mean, an
address that fails in the test split). ``sound_detector_evaluation`` instead
scores the held-out test split against attack-feed truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import evaluation, features, forecaster, forest, quantiles, sequences, split, truth
from authwatch.schema import IP_FEATURES, WINDOW_FEATURES
from authwatch.session import fresh_path, stored
from authwatch.sources import csv_lines
from authwatch.sources import tables as t

VERDICT_COLUMNS = ["run_id", "model", "setting_id", "item", "truth", "prediction", "score"]


def _z_with(rows: DataFrame, stats: DataFrame, cols) -> DataFrame:
    return features.standardize_with(rows, stats, cols)


def ip_vectors(counts: DataFrame, stats: DataFrame) -> DataFrame:
    z = _z_with(counts, stats, IP_FEATURES)
    return z.select("ip_address", F.array(*[F.col(f"{c}_z") for c in IP_FEATURES]).alias("_v"))


def window_vectors(series: DataFrame, stats: DataFrame) -> DataFrame:
    z = _z_with(series, stats, WINDOW_FEATURES)
    return z.select("window_start", "idx", F.array(*[F.col(f"{c}_z") for c in WINDOW_FEATURES]).alias("_v"))


def fit_detectors(train: DataFrame, s: dict, model_dir: str) -> None:
    """Fit and save: IP scaler + forest, window scaler + forest, min-max scaler + forecaster, thresholds."""
    width = int(s["time_window_s"])
    counts = features.ip_counts(train).checkpoint(eager=True)
    ip_stats = features.standard_stats(counts, IP_FEATURES).checkpoint(eager=True)
    ip_rows = ip_vectors(counts, ip_stats).checkpoint(eager=True)
    series = features.window_series(train, width).checkpoint(eager=True)
    w_stats = features.standard_stats(series, WINDOW_FEATURES).checkpoint(eager=True)
    w_rows = window_vectors(series, w_stats).checkpoint(eager=True)
    for name, rows, key, stats in (("ip_forest", ip_rows, "ip_address", ip_stats), ("time_forest", w_rows, "idx", w_stats)):
        model = forest.fit_forest(rows, "_v", key, int(s["n_trees"]), int(s["max_samples"]), int(s["random_state"]))
        scored = forest.score_forest(rows, model, "_v", distinct_vectors=(key == "ip_address")).checkpoint(eager=True)
        model.threshold = forest.fit_threshold(scored, float(s["contamination"]))
        model.save(f"{model_dir}/{name}")
        stats.write.mode("overwrite").parquet(f"{model_dir}/{name}/scaler")
    mm = features.minmax_stats(series, WINDOW_FEATURES).checkpoint(eager=True)
    seqs = sequences.lstm_sequences(series, int(s["seq_length"]), float(s["val_fraction"])).checkpoint(eager=True)
    net = forecaster.fit(seqs, epochs=int(s["epochs"]), hidden=int(s["hidden_units"]), seed=int(s["random_state"]))
    net.save(train.sparkSession, f"{model_dir}/lstm")
    mm.write.mode("overwrite").parquet(f"{model_dir}/lstm/scaler")
    errors = forecast_errors(series, mm, net, int(s["seq_length"]))
    th = quantiles.exact_percentile(errors, "score", float(s["threshold_percentile"]) / 100.0).collect()
    threshold = float(th[0]["threshold"]) if th else float("inf")
    train.sparkSession.createDataFrame([(threshold,)], "threshold double").write.mode("overwrite").parquet(
        f"{model_dir}/lstm/threshold"
    )


def forecast_errors(series: DataFrame, mm: DataFrame, net: forecaster.ForecasterModel, seq_length: int) -> DataFrame:
    """Forecast error of every window of ``series``, scaled by the fitted minima and maxima ``mm``."""
    vectors = sequences.scaled_vectors(series, WINDOW_FEATURES, stats=mm)
    return stored(forecaster.window_errors(series, sequences.sliding_sequences(vectors, seq_length), net), "errors")


def score_with_models(rows: DataFrame, s: dict, model_dir: str) -> dict:
    """Scores and labels of later rows from the saved models: per address, per window (forest, forecaster)."""
    spark = rows.sparkSession
    width = int(s["time_window_s"])
    out = {}
    ip_model = forest.ForestModel.load(spark, f"{model_dir}/ip_forest")
    ip_rows = ip_vectors(features.ip_counts(rows), spark.read.parquet(f"{model_dir}/ip_forest/scaler"))
    out["ip_forest"] = forest.label(forest.score_forest(ip_rows, ip_model, "_v", distinct_vectors=True), ip_model.threshold).select(
        F.col("ip_address").alias("item"), "score", "label"
    )
    series = features.window_series(rows, width).checkpoint(eager=True)
    w_model = forest.ForestModel.load(spark, f"{model_dir}/time_forest")
    w_rows = window_vectors(series, spark.read.parquet(f"{model_dir}/time_forest/scaler"))
    out["time_forest"] = forest.label(forest.score_forest(w_rows, w_model, "_v"), w_model.threshold).select(
        "window_start", "score", "label"
    )
    net = forecaster.ForecasterModel.load(spark, f"{model_dir}/lstm")
    mm = spark.read.parquet(f"{model_dir}/lstm/scaler")
    threshold = spark.read.parquet(f"{model_dir}/lstm/threshold").collect()[0]["threshold"]
    errors = forecast_errors(series, mm, net, int(s["seq_length"]))
    out["lstm"] = errors.select(
        "window_start", "score", F.when(F.col("score") > F.lit(threshold), F.lit(-1)).otherwise(F.lit(1)).alias("label")
    )
    out["series"] = series
    return out


def _verdicts(scored: dict, ip_truth: DataFrame, window_truth: DataFrame, run_base: int, setting_id: int) -> DataFrame:
    """Pair each model's labels with truth (inner join on the scored item) as verdict rows."""
    parts = []
    ip = scored["ip_forest"].join(ip_truth.select(F.col("ip_address").alias("item"), "truth"), "item")
    parts.append(ip.select(F.lit(run_base + 1).cast("bigint").alias("run_id"), F.lit("ip_forest").alias("model"),
                           "item", "truth", F.col("label").alias("prediction"), "score"))
    wt = window_truth.select("window_start", "truth")
    for i, name in enumerate(("time_forest", "lstm")):
        w = scored[name].join(wt, "window_start")
        parts.append(w.select(F.lit(run_base + 2 + i).cast("bigint").alias("run_id"), F.lit(name).alias("model"),
                              F.col("window_start").cast("string").alias("item"), "truth",
                              F.col("label").alias("prediction"), "score"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("run_id", "model", F.lit(int(setting_id)).cast("bigint").alias("setting_id"), "item",
                      F.col("truth").cast("int"), F.col("prediction").cast("int"), "score")


def _split(attempts: DataFrame, s: dict):
    train, test = split.train_and_test(attempts, float(s["train_fraction"]), ["source", *features.WINDOW_INPUT])
    return stored(train, "train"), stored(test, "test")


def run_detection(attempts: DataFrame, s: dict, model_dir: str, setting_id: int = 1) -> DataFrame:
    """The default evaluation: fit on train, score train, compare with proxy truth; verdict rows."""
    train, test = _split(attempts, s)
    fit_detectors(train, s, model_dir)
    scored = score_with_models(train, s, model_dir)
    ip_truth = truth.ip_truth_labels(train, test)
    window_truth = truth.window_truth_labels(scored["series"])
    return _verdicts(scored, ip_truth, window_truth, 0, setting_id)


def _attempts_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    typed, _ = csv_lines.parse_login_lines(t.raw_log_lines(spark, folder))
    return typed.select(
        F.xxhash64("file_name", "line_no").alias("attempt_id"), "source", "timestamp", "username", "location",
        "ip_address", F.col("port").cast("string").alias("port"), "protocol", "login_status",
        F.col("timestamp").alias("received_at"),
    )


def detect_bruteforce_run(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Read both delivered feeds, run every detector and evaluate each against proxy truth."""
    s = t.settings_row(spark, folder, setting_id)
    verdicts = run_detection(_attempts_from_lines(spark, folder), s, model_dir or fresh_path(spark, "models"), setting_id)
    return evaluation.evaluate_detectors(verdicts.checkpoint(eager=True))


def score_with_saved_models(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit on the train split and save, then reload and score the later (test) rows without refitting."""
    s = t.settings_row(spark, folder, setting_id)
    path = model_dir or fresh_path(spark, "models")
    train, test = _split(t.login_attempts(spark, folder), s)
    fit_detectors(train, s, path)
    scored = score_with_models(test, s, path)
    ip = scored["ip_forest"].select(F.lit("ip_forest").alias("model"), "item", "score", "label")
    parts = [ip] + [
        scored[m].select(F.lit(m).alias("model"), F.col("window_start").cast("string").alias("item"), "score", "label")
        for m in ("time_forest", "lstm")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sound_detector_evaluation(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit on train, score the held-out test split, and evaluate against attack-feed truth."""
    s = t.settings_row(spark, folder, setting_id)
    path = model_dir or fresh_path(spark, "models")
    train, test = _split(t.login_attempts(spark, folder), s)
    fit_detectors(train, s, path)
    scored = score_with_models(test, s, path)
    ip_truth = truth.ip_source_truth(test)
    window_truth = truth.window_source_truth(scored["series"], test, int(s["time_window_s"]))
    verdicts = _verdicts(scored, ip_truth, window_truth, 0, setting_id).checkpoint(eager=True)
    return evaluation.evaluate_detectors(verdicts)
