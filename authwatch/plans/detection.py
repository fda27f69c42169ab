"""Detector jobs: isolation forests over per-address and per-window features.

Each job reads the login table, splits it, builds the feature table once
(checkpointed to the shared work folder, since fitting and scoring both read
it), fits on the train split and saves what scoring needs - trees, scaler
statistics and threshold - as Parquet tables below ``model_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import dedupe, drift, explain, features, forecaster, forest, history, quantiles, sequences, split, truth
from authwatch.operators.scan import ordered_scan
from authwatch.operators.walk_forward import walk_forward
from authwatch.schema import IP_FEATURES, WINDOW_FEATURES
from authwatch.session import fresh_path, stored
from authwatch.sources import tables as t


def _settings(spark: SparkSession, folder: str, setting_id: int = 1) -> dict:
    return t.settings_row(spark, folder, setting_id)


def _train_test(spark: SparkSession, folder: str, train_fraction: float):
    train, test = split.train_and_test(t.login_attempts(spark, folder), train_fraction, features.WINDOW_INPUT)
    return stored(train, "train"), test


def ip_features(train: DataFrame) -> DataFrame:
    """The per-address feature table and the feature vector _v, checkpointed."""
    return features.ip_feature_table(train).withColumn("_v", F.array("failed_z", "successful_z")).checkpoint(eager=True)


def window_features(train: DataFrame, width_s: int) -> DataFrame:
    """The per-window feature table, its feature vector named _v, checkpointed."""
    return features.window_feature_table(train, width_s).withColumnRenamed("features_z", "_v").checkpoint(eager=True)


def _fit_score_save(rows: DataFrame, key: str, s: dict, model_dir: str, stats: DataFrame) -> DataFrame:
    model = forest.fit_forest(rows, "_v", key, int(s["n_trees"]), int(s["max_samples"]), int(s["random_state"]))
    scored = forest.score_forest(rows, model, "_v", distinct_vectors=(key == "ip_address")).checkpoint(eager=True)
    model.threshold = forest.fit_threshold(scored, float(s["contamination"]))
    model.save(model_dir)
    stats.write.mode("overwrite").parquet(f"{model_dir}/scaler")
    return forest.label(scored, model.threshold)


def ip_forest_job(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit on the train split's per-address features, score and label every train address."""
    s = _settings(spark, folder, setting_id)
    train, _ = _train_test(spark, folder, float(s["train_fraction"]))
    rows = ip_features(train)
    stats = features.standard_stats(rows, IP_FEATURES)
    out = _fit_score_save(rows, "ip_address", s, model_dir or fresh_path(spark, "ip_forest"), stats)
    return out.select("ip_address", "failed_z", "successful_z", "score", F.col("label").cast("int"))


def ip_forest_job_high_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The per-address forest with the stored settings 3, which expect a tenth of the addresses to be anomalies.

    Attackers with equal counts share one score. Where they are more than the
    contamination share, none lies above the threshold; this setting leaves room.
    """
    return ip_forest_job(spark, folder, setting_id=3)


def _labelled_windows(spark: SparkSession, folder: str, model_dir: str, setting_id: int) -> DataFrame:
    """Every train window with its features, score and label, by a forest fitted on them and saved."""
    s = _settings(spark, folder, setting_id)
    train, _ = _train_test(spark, folder, float(s["train_fraction"]))
    rows = window_features(train, int(s["time_window_s"]))
    return _fit_score_save(rows, "idx", s, model_dir, features.standard_stats(rows, WINDOW_FEATURES))


def time_forest_job(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit on the train split's window features (empty windows included), score and label every window."""
    out = _labelled_windows(spark, folder, model_dir or fresh_path(spark, "time_forest"), setting_id)
    return out.select("window_start", "idx", "score", F.col("label").cast("int"))


def explain_flagged_windows(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """What each feature adds to the score of every train window that the window forest flags."""
    path = model_dir or fresh_path(spark, "time_forest")
    flagged = _labelled_windows(spark, folder, path, setting_id).where(F.col("label") == -1)
    return explain.feature_contributions(flagged, forest.ForestModel.load(spark, path))


def history_forest_job(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """A forest over each train window's features and their means over the hour before it."""
    s = _settings(spark, folder, setting_id)
    train, _ = _train_test(spark, folder, float(s["train_fraction"]))
    series = stored(features.window_series(train, int(s["time_window_s"])), "series")
    rows = stored(history.with_past_means(series, 3600 // int(s["time_window_s"])), "history")
    names = [*WINDOW_FEATURES, *[f"{c}_past" for c in WINDOW_FEATURES]]
    # Rounded, since sums of fractions depend on their order in the last digits.
    raw = features.standard_stats(rows, names)
    stats = stored(raw.select(*[F.round(c, 12).alias(c) for c in raw.columns]), "statistics")
    z = features.standardize_with(rows, stats, names).select("window_start", "idx", "failed_attempts", "past_failures", F.array(*[f"{c}_z" for c in names]).alias("_v"))
    out = _fit_score_save(stored(z, "vectors"), "idx", s, model_dir or fresh_path(spark, "history_forest"), stats)
    return out.select("window_start", "idx", "failed_attempts", "past_failures", "score", F.col("label").cast("int"))


def ip_forest_fit(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """The stored node table of the per-address forest."""
    path = model_dir or fresh_path(spark, "ip_forest")
    ip_forest_job(spark, folder, path, setting_id)
    return spark.read.parquet(f"{path}/trees")


def time_forest_fit(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """The stored node table of the per-window forest."""
    path = model_dir or fresh_path(spark, "time_forest")
    time_forest_job(spark, folder, path, setting_id)
    return spark.read.parquet(f"{path}/trees")


def score_with_stored_forest(rows: DataFrame, model_dir: str, features_col: str) -> DataFrame:
    """Score rows with a forest saved by a fitting job, labelling with its stored threshold."""
    spark = rows.sparkSession
    model = forest.ForestModel.load(spark, model_dir)
    return forest.label(forest.score_forest(rows, model, features_col), model.threshold)


def forest_predict(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit and store the per-address forest on the train split, then score the test split's
    addresses (standardised with the train statistics) with the stored forest."""
    s = _settings(spark, folder, setting_id)
    path = model_dir or fresh_path(spark, "ip_forest")
    ip_forest_job(spark, folder, path, setting_id)
    train, test = _train_test(spark, folder, float(s["train_fraction"]))
    later = features.ip_features_scaled_by(test, train).select(
        "ip_address", "failed_z", "successful_z", F.array("failed_z", "successful_z").alias("_v")
    )
    scored = score_with_stored_forest(later, path, "_v")
    return scored.select("ip_address", "failed_z", "successful_z", "score", F.col("label").cast("int"))


def forest_outlier_recall(spark: SparkSession, folder: str, setting_id: int = 1) -> DataFrame:
    """Plant five far-away addresses among the real ones and rank all by forest score."""
    s = _settings(spark, folder, setting_id)
    train, _ = _train_test(spark, folder, float(s["train_fraction"]))
    real = features.ip_feature_table(train).select("ip_address", "failed_z", "successful_z")
    top = real.agg(F.max(F.greatest(F.abs("failed_z"), F.abs("successful_z"))).alias("m"))
    planted = spark.range(1, 6).crossJoin(top).select(
        F.concat(F.lit("planted-"), F.col("id").cast("string")).alias("ip_address"),
        (F.col("m") + F.col("id") * F.lit(10.0)).alias("failed_z"),
        (F.col("m") + F.col("id") * F.lit(10.0)).alias("successful_z"),
    )
    rows = (
        real.withColumn("planted", F.lit(False))
        .unionByName(planted.withColumn("planted", F.lit(True)))
        .withColumn("_v", F.array("failed_z", "successful_z"))
        .checkpoint(eager=True)
    )
    model = forest.fit_forest(rows, "_v", "ip_address", int(s["n_trees"]), int(s["max_samples"]), int(s["random_state"]))
    scored = forest.score_forest(rows, model, "_v").select("ip_address", "planted", "score")
    return rank_descending(scored, "score", "score_rank").select("ip_address", "planted", "score", "score_rank")


def walk_forward_detection(spark: SparkSession, folder: str, setting_id: int = 1) -> DataFrame:
    """Score each day's windows with a forest fitted on all days before it, beside attack-feed truth."""
    s = _settings(spark, folder, setting_id)
    rows = stored(dedupe.one_per_attempt(t.login_attempts(spark, folder), "source", *features.WINDOW_INPUT).where("timestamp is not null"), "logins")
    width = int(s["time_window_s"])
    series = stored(features.window_series(rows, width), "series")
    labelled = series.join(truth.window_source_truth(series, rows, width), "window_start")
    found = walk_forward(labelled, int(s["n_trees"]), int(s["max_samples"]), float(s["contamination"]), int(s["random_state"]))
    return found.select("window_start", "fitted_windows", "failed_attempts", "score", "label", "truth")


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test split's window features with those of the train split."""
    train, test = split.train_and_test(t.login_attempts(spark, folder), 0.8, features.WINDOW_INPUT)
    earlier, later = (stored(features.window_series(stored(rows, "logins"), 30), "series") for rows in (train, test))
    return drift.feature_drift(earlier, later)


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """SQL ``rank()`` by descending value without a single-partition window:
    1 + the number of rows with a strictly larger value, from a running count."""
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_g", F.lit(0))
    scanned = ordered_scan(counts, ["_g"], [F.col(value_col).desc()], sums=["_n"])
    ranks = scanned.select(value_col, (F.col("_n_cum") - F.col("_n") + 1).cast("bigint").alias(rank_col))
    return df.join(ranks, value_col)


# --------------------------------------------------------------------------- next-window forecaster

def _sequences(spark: SparkSession, folder: str, s: dict):
    """Train-split window series and its sequences (min-max scaled, last fifth held out)."""
    train, _ = _train_test(spark, folder, float(s["train_fraction"]))
    series = features.window_series(train, int(s["time_window_s"])).checkpoint(eager=True)
    seqs = sequences.lstm_sequences(series, int(s["seq_length"]), float(s["val_fraction"])).checkpoint(eager=True)
    return series, seqs


def _fit_forecaster(seqs: DataFrame, s: dict) -> forecaster.ForecasterModel:
    return forecaster.fit(
        seqs, epochs=int(s["epochs"]), hidden=int(s["hidden_units"]), seed=int(s["random_state"])
    )


def _error_scores(series: DataFrame, seqs: DataFrame, model: forecaster.ForecasterModel, s: dict) -> DataFrame:
    """Per window: forecast error (0 for the first L windows), threshold and label."""
    scored = stored(forecaster.window_errors(series, seqs, model), "errors")
    th = quantiles.exact_percentile(scored, "score", float(s["threshold_percentile"]) / 100.0).collect()
    threshold = float(th[0]["threshold"]) if th else float("inf")
    return scored.select(
        "window_start", "idx", "score", F.lit(threshold).alias("threshold"),
        F.when(F.col("score") > F.lit(threshold), F.lit(-1)).otherwise(F.lit(1)).alias("label"),
    )


def _fit_and_save(spark: SparkSession, folder: str, s: dict, path: str) -> tuple[DataFrame, DataFrame]:
    """Train the forecaster and save it below ``path``; returns the series and sequences it was trained on."""
    series, seqs = _sequences(spark, folder, s)
    _fit_forecaster(seqs, s).save(spark, path)
    features.minmax_stats(series, WINDOW_FEATURES).write.mode("overwrite").parquet(f"{path}/scaler")
    return series, seqs


def lstm_fit(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Train the forecaster on the train split's sequences; returns the loss per epoch."""
    path = model_dir or fresh_path(spark, "forecaster")
    _fit_and_save(spark, folder, _settings(spark, folder, setting_id), path)
    return spark.read.parquet(f"{path}/history")


def lstm_predict(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Train and store the forecaster, then forecast every sequence with the stored weights."""
    path = model_dir or fresh_path(spark, "forecaster")
    _, seqs = _fit_and_save(spark, folder, _settings(spark, folder, setting_id), path)
    model = forecaster.ForecasterModel.load(spark, path)
    return forecaster.predict(seqs.select("idx", "window_start", "x", "y"), model.theta, model.shape).select(
        "idx", "window_start", "y", "y_hat"
    )


def lstm_forecast_job(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit the forecaster, score every train window by forecast error and flag errors above the percentile."""
    s = _settings(spark, folder, setting_id)
    series, seqs = _sequences(spark, folder, s)
    model = _fit_forecaster(seqs, s)
    path = model_dir or fresh_path(spark, "forecaster")
    model.save(spark, path)
    out = _error_scores(series, seqs, model, s)
    out.select("threshold").limit(1).write.mode("overwrite").parquet(f"{path}/threshold")
    return out


def forecast_error_scores(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Error scores of every train window with a stored forecaster (trained first if none is given)."""
    s = _settings(spark, folder, setting_id)
    path = model_dir or fresh_path(spark, "forecaster")
    series, seqs = _sequences(spark, folder, s) if model_dir else _fit_and_save(spark, folder, s, path)
    return _error_scores(series, seqs, forecaster.ForecasterModel.load(spark, path), s)


def regularised_forecaster_job(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1, weight_decay: float = 0.1) -> DataFrame:
    """Train the forecaster with and without weight decay, side by side, and compare their losses by epoch.

    The weights of each one's best epoch by validation loss are saved below
    ``model_dir`` as ``plain`` and ``regularised``. ``baseline_loss`` is the
    validation loss of always forecasting the mean of the training targets.
    """
    s = _settings(spark, folder, setting_id)
    _, seqs = _sequences(spark, folder, s)
    return compare_regularisation(seqs, s, model_dir or fresh_path(spark, "forecasters"), weight_decay)


def compare_regularisation(seqs: DataFrame, s: dict, model_dir: str, weight_decay: float) -> DataFrame:
    """See :func:`regularised_forecaster_job`; ``seqs`` as :func:`sequences.lstm_sequences` makes them."""
    spark = seqs.sparkSession
    names = ("plain", "regularised")
    how = {
        net: forecaster.Training(int(s["epochs"]), int(s["hidden_units"]), int(s["random_state"]), opt=forecaster.Adam(weight_decay=decay))
        for net, decay in enumerate((0.0, weight_decay))
    }
    models = forecaster.fit_many(seqs.withColumn("net", F.explode(F.array(*map(F.lit, how)))), how, keep_best=True)
    losses = []
    for net, name in enumerate(names):
        models[net].save(spark, f"{model_dir}/{name}")
        best = min(models[net].history, key=lambda epoch: epoch[2])
        losses += [(bool(net), *epoch, epoch is best) for epoch in models[net].history]
    table = spark.createDataFrame(losses, "regularised boolean, epoch int, train_loss double, validation_loss double, kept boolean")

    # Around another mean, the mean square is the variance and the square of the distance of the means.
    by_feature = seqs.select("holdout", F.posexplode("y").alias("feature", "value")).groupBy("feature").agg(
        F.avg(F.when(F.col("holdout") == "train", F.col("value"))).alias("mean"),
        F.avg(F.when(F.col("holdout") == "validation", F.col("value"))).alias("later_mean"),
        F.var_pop(F.when(F.col("holdout") == "validation", F.col("value"))).alias("later_variance"),
    )
    off = F.col("later_mean") - F.col("mean")
    baseline = by_feature.agg(F.round(F.avg(F.col("later_variance") + off * off), 12).alias("baseline_loss"))
    return table.crossJoin(F.broadcast(baseline)).select("regularised", "epoch", "train_loss", "validation_loss", "baseline_loss", "kept")
