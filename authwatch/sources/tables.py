"""Readers for the login tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections are pushed to the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_attempts")


def login_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_users")


def attack_plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attack_plans")


def raw_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_log_lines")


def detector_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detector_verdicts")


def detector_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detector_settings")


def settings_row(spark: SparkSession, folder: str, setting_id: int = 1) -> dict:
    """One parameter set as a plain dict (the settings table has a fixed handful of rows)."""
    rows = detector_settings(spark, folder).where(F.col("setting_id") == setting_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"setting_id {setting_id} not found exactly once")
    return rows[0].asDict()
