"""Whole jobs: each reads the tables in ``folder`` and returns one DataFrame.

These are the entry points a scheduler calls. Each is a thin composition of
operators; the operators hold the logic and the reasoning about scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.operators import aliases, augment, burst_patterns, campaigns, dedupe, evaluation, feature_updates, features, profiles, quality, sequences, sequential, sketches, split, tracing, truth, upsert
from authwatch.session import fresh_path, stored
from authwatch.sources import csv_lines
from authwatch.sources import tables as t


# --------------------------------------------------------------------------- profiles

def ip_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.ip_activity_summary(t.login_attempts(spark, folder))


def ip_window_failures(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.ip_window_failures(t.login_attempts(spark, folder), width_s=300)


def port_protocol_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.port_protocol_mismatch(t.login_attempts(spark, folder))


def shared_address_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.shared_address_accounts(t.login_attempts(spark, folder))


def top_failing_ips_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_failing_ips_daily(t.login_attempts(spark, folder))


def hourly_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.hourly_failure_profile(t.login_attempts(spark, folder))


def daily_protocol_failures(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_protocol_failures(t.login_attempts(spark, folder))


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.late_arrival_summary(t.login_attempts(spark, folder))


def common_username_targets(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.common_username_targets(t.login_attempts(spark, folder))


def feed_mix_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.feed_mix_profile(t.login_attempts(spark, folder))


def unknown_username_failures(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.unknown_username_failures(t.login_attempts(spark, folder), t.login_users(spark, folder))


def user_login_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_login_baseline(t.login_attempts(spark, folder), t.login_users(spark, folder))


def new_location_logins(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.new_location_logins(t.login_attempts(spark, folder), t.login_users(spark, folder))


def password_spray_ips(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.password_spray_ips(t.login_attempts(spark, folder))


def targeted_usernames(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.targeted_usernames(t.login_attempts(spark, folder))


# --------------------------------------------------------------------------- data quality

def cast_login_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logins; rows with unreadable port text are written to a quarantine table in the work folder."""
    typed, quarantine = quality.cast_login_types(t.login_attempts(spark, folder))
    quarantine.write.parquet(fresh_path(spark, "unreadable-ports"))
    return typed


def repeated_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_attempts(t.login_attempts(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(t.login_attempts(spark, folder))


# --------------------------------------------------------------------------- split and detector features

def _train_test(spark: SparkSession, folder: str, columns: list[str]):
    return split.train_and_test(t.login_attempts(spark, folder), 0.8, columns)


def _train_windows_input(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The train rows behind the window features, stored since the series reads them twice."""
    train, _ = _train_test(spark, folder, [*features.WINDOW_INPUT, *more])
    return stored(train, "train")


def split_train_test(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The per-source 80/20 split; also writes train and test CSV below ``out_dir``.

    Without ``out_dir`` the files go to a fresh folder below the session's
    work folder.
    """
    s = split.temporal_split(t.login_attempts(spark, folder))
    split.write_split_csv(s, out_dir or fresh_path(spark, "split"))
    return s


def ip_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _train_test(spark, folder, features.IP_INPUT)
    return features.ip_feature_table(train)


def ip_features_test_scaled(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _train_test(spark, folder, features.IP_INPUT)
    return features.ip_features_scaled_by(test, train)


def window_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_windows_input(spark, folder)
    return features.window_feature_table(train, 30)


def window_features_multi_width(spark: SparkSession, folder: str) -> DataFrame:
    rows = dedupe.distinct_rows(t.login_attempts(spark, folder))
    return features.multi_width_series(rows, (30, 300, 3600))


def window_truth_labels(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_windows_input(spark, folder)
    return truth.window_truth_labels(features.window_series(train, 30))


def window_source_truth(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_windows_input(spark, folder, "source")
    return truth.window_source_truth(features.window_series(train, 30), train, 30)


def ip_truth_labels(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _train_test(spark, folder, features.IP_INPUT)
    return truth.ip_truth_labels(train, test)


def ip_source_truth(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _train_test(spark, folder, ["ip_address", "source"])
    return truth.ip_source_truth(train)


def lstm_sequences(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_windows_input(spark, folder)
    return sequences.lstm_sequences(features.window_series(train, 30), 10, 0.2)


# --------------------------------------------------------------------------- evaluation of stored verdicts

def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(t.detector_verdicts(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_report(t.detector_verdicts(spark, folder))


def anomaly_progression(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.anomaly_progression(t.detector_verdicts(spark, folder))


def evaluate_detectors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluate_detectors(t.detector_verdicts(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(t.detector_verdicts(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(t.detector_verdicts(spark, folder))


def score_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.score_roc_curve(t.detector_verdicts(spark, folder))


def score_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.score_roc_auc(t.detector_verdicts(spark, folder))


def trace_flagged_windows(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.trace_flagged_windows(t.detector_verdicts(spark, folder), t.detector_settings(spark, folder), t.login_attempts(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.label_distribution(t.detector_verdicts(spark, folder))


def percentile_labels(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.percentile_labels(t.detector_verdicts(spark, folder), t.detector_settings(spark, folder))


def flag_rate_by_setting(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.flag_rate_by_setting(t.detector_verdicts(spark, folder), t.detector_settings(spark, folder))


def approx_score_threshold(spark: SparkSession, folder: str) -> DataFrame:
    settings = t.detector_settings(spark, folder)
    # The settings table is a fixed handful of parameter sets.
    levels = [r[0] for r in settings.select("threshold_percentile").distinct().collect()]
    return evaluation.approx_score_threshold(t.detector_verdicts(spark, folder), settings, levels)


# --------------------------------------------------------------------------- sequential patterns

def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return sequential.failure_streaks(t.login_attempts(spark, folder))


def attack_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return sequential.attack_bursts(t.login_attempts(spark, folder), gap_s=300)


def attack_pattern_groups(spark: SparkSession, folder: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Bursts of failures in four groups of like behaviour; saves the groups' means below ``model_dir``."""
    return burst_patterns.group_bursts(attack_bursts(spark, folder), model_dir or fresh_path(spark, "burst_patterns"), seed=seed)


def country_hop_logins(spark: SparkSession, folder: str) -> DataFrame:
    return sequential.country_hop_logins(t.login_attempts(spark, folder), within_s=3600)


def success_after_failures(spark: SparkSession, folder: str) -> DataFrame:
    return sequential.success_after_failures(t.login_attempts(spark, folder), lookback_s=600, min_failures=5)


# --------------------------------------------------------------------------- labelled data

def validate_attack_plans(spark: SparkSession, folder: str) -> DataFrame:
    return augment.validate_attack_plans(t.attack_plans(spark, folder))


def _inject(spark: SparkSession, rows: DataFrame, target: str | None) -> DataFrame:
    """Persist the rows once, append them to the target login table, return them."""
    saved = rows.checkpoint(eager=True)
    augment.append_to_table(saved, target or fresh_path(spark, "login_table"))
    return saved


def inject_single_ip_attacks(spark: SparkSession, folder: str, target: str | None = None, seed: int = 42) -> DataFrame:
    return _inject(spark, augment.inject_single_ip_attacks(t.attack_plans(spark, folder), seed), target)


def inject_distributed_attacks(spark: SparkSession, folder: str, target: str | None = None, seed: int = 42) -> DataFrame:
    return _inject(spark, augment.inject_distributed_attacks(t.attack_plans(spark, folder), seed), target)


def baseline_logins(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return augment.baseline_logins(t.login_users(spark, folder), n=n, seed=seed)


def distributed_attack_groups(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.distributed_attack_groups(t.login_attempts(spark, folder), width_s=300)


# --------------------------------------------------------------------------- bounded-memory estimates

def approx_distinct_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_per_window(t.login_attempts(spark, folder), width_s=30)


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_unique_users(t.login_attempts(spark, folder))


def heavy_hitter_ips(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_ips(t.login_attempts(spark, folder), share=0.01)


def approx_ip_failure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_ip_failure_quantiles(t.login_attempts(spark, folder))


# --------------------------------------------------------------------------- ingest and loads

def ingest_login_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the delivered CSV lines; writes the typed table and the quarantine below ``out_dir``."""
    typed, quarantine = csv_lines.parse_login_lines(t.raw_log_lines(spark, folder))
    paths = csv_lines.write_ingest(typed, quarantine, out_dir or fresh_path(spark, "ingest"))
    return spark.read.parquet(paths["typed"])


def merge_login_batches(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the login table day by day into a target keyed by attempt_id; returns the target."""
    return upsert.merge_login_batches(t.login_attempts(spark, folder), target or fresh_path(spark, "login_target"))


def update_window_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the login table's daily batches to the window features stored below ``target``; returns all windows."""
    return feature_updates.update_window_features(t.login_attempts(spark, folder), target or fresh_path(spark, "window_features"))


def pseudonymise_logins(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The login table with aliases for names, places and addresses, by ``key`` or else the key kept in the work folder."""
    return aliases.pseudonymise_logins(t.login_attempts(spark, folder), key or aliases.stored_key(spark))
