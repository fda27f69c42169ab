"""Compare detector settings: every stored parameter set, fitted on earlier logins and judged on later ones.

Settings share what they have in common: the split by train fraction, window
series by width, forests and forecasters by the parameters they are fitted
with. All forecasters train side by side as groups of the same Spark jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import evaluation, features, forecaster, forest, quantiles, sequences, split, truth
from authwatch.plans.pipeline import forecast_errors, ip_vectors, window_vectors
from authwatch.schema import IP_FEATURES, WINDOW_FEATURES
from authwatch.session import stored
from authwatch.sources import tables as t

MODELS = ("ip_forest", "time_forest", "lstm")


def _forest_scores(train: DataFrame, test: DataFrame, key: str, item: str, n_trees: int, max_samples: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Scores of the train and the test rows by a forest fitted on the train rows."""
    model = forest.fit_forest(train, "_v", key, n_trees, max_samples, seed)
    repeats = key == "ip_address"
    return tuple(stored(forest.score_forest(rows, model, "_v", repeats).select(F.col(item).cast("string").alias("item"), "score"), "scores") for rows in (train, test))


def compare_settings(attempts: DataFrame, settings: list[Row]) -> DataFrame:
    """One row per setting and model: counts, precision, recall, F1 and AUC on the test split.

    Scalers, models and thresholds come from the train split alone. Truth is -1
    for addresses and windows with a test login from the attack feed.
    """
    parts = split.train_and_test_by_fraction(attempts, {s.train_fraction for s in settings}, ["source", *features.WINDOW_INPUT])
    addresses, series, labels = {}, {}, {}
    for cut, (train, test) in parts.items():
        counts = stored(features.ip_counts(train), "counts")
        stats = stored(features.standard_stats(counts, IP_FEATURES), "statistics")
        addresses[cut] = [stored(ip_vectors(rows, stats), "vectors") for rows in (counts, features.ip_counts(test))]
        labels[cut] = stored(truth.ip_source_truth(test).select(F.col("ip_address").alias("item"), "truth"), "truth")
    for cut, width in {(s.train_fraction, s.time_window_s) for s in settings}:
        earlier, later = (stored(features.window_series(rows, width), "series") for rows in parts[cut])
        series[cut, width] = earlier, later
        labels[cut, width] = stored(truth.window_source_truth(later, parts[cut][1], width).select(F.col("window_start").cast("string").alias("item"), "truth"), "truth")

    scores = {}
    for s in settings:
        grown = (s.n_trees, s.max_samples, s.random_state)
        if ("ip_forest", s.train_fraction, *grown) not in scores:
            scores["ip_forest", s.train_fraction, *grown] = _forest_scores(*addresses[s.train_fraction], "ip_address", "ip_address", *grown)
        if ("time_forest", s.train_fraction, s.time_window_s, *grown) not in scores:
            earlier, later = series[s.train_fraction, s.time_window_s]
            stats = stored(features.standard_stats(earlier, WINDOW_FEATURES), "statistics")
            vectors = [stored(window_vectors(rows, stats), "vectors") for rows in (earlier, later)]
            scores["time_forest", s.train_fraction, s.time_window_s, *grown] = _forest_scores(*vectors, "idx", "window_start", *grown)
    scores |= _forecast_scores(settings, series)

    verdicts = []
    for s in settings:
        grown = (s.n_trees, s.max_samples, s.random_state)
        windows = labels[s.train_fraction, s.time_window_s]
        found = (
            (scores["ip_forest", s.train_fraction, *grown], labels[s.train_fraction], 1 - s.contamination),
            (scores["time_forest", s.train_fraction, s.time_window_s, *grown], windows, 1 - s.contamination),
            (scores[_net(s)], windows, s.threshold_percentile / 100),
        )
        for place, ((fitted, later), known, level) in enumerate(found):
            threshold = quantiles.exact_percentile(fitted, "score", level).first()
            labelled = forest.label(later, threshold["threshold"] if threshold else float("inf"))
            verdicts.append(labelled.join(known, "item").select(
                F.lit(s.setting_id * len(MODELS) + place).cast("long").alias("run_id"), F.lit(MODELS[place]).alias("model"),
                F.lit(s.setting_id).cast("long").alias("setting_id"), "item", "truth", F.col("label").alias("prediction"), "score",
            ))
    rows = stored(reduce(DataFrame.unionByName, verdicts), "verdicts")
    anomalies = rows.groupBy("run_id").agg(F.count_if(F.col("truth") == -1).alias("anomalies"))
    judged = evaluation.evaluate_detectors(rows).drop("auc").join(evaluation.score_roc_auc(rows), "run_id").join(anomalies, "run_id")
    return judged.select("setting_id", "model", F.col("n").alias("items"), "anomalies", "flagged", "precision", "recall", "f1", "auc")


def _net(s: Row) -> tuple:
    """What a forecaster depends on."""
    return "lstm", s.train_fraction, s.time_window_s, s.seq_length, s.val_fraction, s.epochs, s.hidden_units, s.random_state


def _forecast_scores(settings: list[Row], series: dict) -> dict:
    """Forecast errors of the train and the test windows by forecaster."""
    nets = {_net(s): s for s in settings}
    cut = [
        sequences.lstm_sequences(series[s.train_fraction, s.time_window_s][0], s.seq_length, s.val_fraction).withColumn("net", F.lit(i))
        for i, s in enumerate(nets.values())
    ]
    how = {i: forecaster.Training(s.epochs, s.hidden_units, s.random_state) for i, s in enumerate(nets.values())}
    models = forecaster.fit_many(reduce(DataFrame.unionByName, cut), how)
    scores = {}
    for i, (net, s) in enumerate(nets.items()):
        earlier, later = series[s.train_fraction, s.time_window_s]
        scale = stored(features.minmax_stats(earlier, WINDOW_FEATURES), "statistics")
        scores[net] = tuple(forecast_errors(rows, scale, models[i], s.seq_length).select(F.col("window_start").cast("string").alias("item"), "score") for rows in (earlier, later))
    return scores


def sweep_detector_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three detectors under every row of ``detector_settings`` on unseen logins."""
    return compare_settings(t.login_attempts(spark, folder), t.detector_settings(spark, folder).orderBy("setting_id").collect())
