"""From detector labels to logins and attacks: combined verdicts, and recall on planned attacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.functions.timefns import window_start
from authwatch.operators import augment, dedupe, features, split
from authwatch.plans import pipeline
from authwatch.schema import ATTEMPT_COLUMNS
from authwatch.session import fresh_path, stored
from authwatch.sources import tables as t

#: Parts into which the logins of one address or window are dealt.
SPREAD = 16


def with_label(rows: DataFrame, labels: DataFrame, key: str, name: str, spread_by: str = "attempt_id") -> DataFrame:
    """``rows`` with the label that ``labels`` (``key``, ``label``) give their ``key``, null where that is null.

    Detectors flag a small share of all keys, so only those are joined; the rest are 1.
    An address may hold a tenth of all rows: the rows of each key are dealt into
    ``SPREAD`` parts, and each part meets its own copy of the label.
    """
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint")))
    flagged = labels.where("label = -1").select(key, part.alias("part"), F.lit(-1).alias(name))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("bigint"))
    found = dealt.join(flagged, [key, "part"], "left")
    return found.select(*rows.columns, F.when(F.col(key).isNotNull(), F.coalesce(name, F.lit(1))).alias(name))


def combine_verdicts(attempts: DataFrame, ip_labels: DataFrame, time_labels: DataFrame, forecast_labels: DataFrame, width_s: int = 30) -> DataFrame:
    """Each attempt with the labels of its address and its window, and the number of those that are -1."""
    rows = attempts.select("attempt_id", "ip_address", "timestamp", window_start("timestamp", width_s).alias("window_start"))
    rows = with_label(rows, ip_labels, "ip_address", "ip_label")
    rows = with_label(rows, time_labels, "window_start", "time_label")
    rows = with_label(rows, forecast_labels, "window_start", "forecast_label")
    names = ["ip_label", "time_label", "forecast_label"]
    votes = sum((F.coalesce((F.col(n) == -1).cast("int"), F.lit(0)) for n in names[1:]), F.coalesce((F.col(names[0]) == -1).cast("int"), F.lit(0)))
    return rows.select("attempt_id", "ip_address", "timestamp", *names, votes.alias("votes"))


def combined_detection(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1) -> DataFrame:
    """Fit all three detectors on the train split and give each of its logins one combined verdict."""
    s = t.settings_row(spark, folder, setting_id)
    train, _ = split.train_and_test(t.login_attempts(spark, folder), float(s["train_fraction"]), features.WINDOW_INPUT)
    train = stored(train, "train")
    path = model_dir or fresh_path(spark, "models")
    pipeline.fit_detectors(train, s, path)
    scored = pipeline.score_with_models(train, s, path)
    ip_labels = scored["ip_forest"].withColumnRenamed("item", "ip_address")
    return combine_verdicts(train, ip_labels, scored["time_forest"], scored["lstm"], int(s["time_window_s"]))


def attacks_caught(planned: DataFrame, scored: dict[str, DataFrame], width_s: int = 30) -> DataFrame:
    """For each model and mode: plans, those with a flagged address or window, and their share.

    ``planned`` has the ``plan_id``, ``mode``, ``ip_address`` and ``timestamp`` of every planned attempt.
    """
    rows = planned.withColumn("window_start", window_start("timestamp", width_s))
    keys = {"ip_forest": "ip_address", "time_forest": "window_start", "lstm": "window_start"}
    found = None
    for model, key in keys.items():
        labels = scored[model].withColumnRenamed("item", "ip_address") if model == "ip_forest" else scored[model]
        labelled = with_label(rows.select("plan_id", "mode", key).distinct(), labels, key, "label", "plan_id")
        per_plan = labelled.groupBy("plan_id", "mode").agg(F.min("label").alias("label"))
        part = per_plan.groupBy("mode").agg(F.count("*").alias("plans"), F.count_if(F.col("label") == -1).alias("caught")).withColumn("model", F.lit(model))
        found = part if found is None else found.unionByName(part)
    every = rows.sparkSession.createDataFrame([(m, k) for m in keys for k in ("single", "distributed")], "model string, mode string")
    counts: list[Column] = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("plans", "caught")]
    return every.join(found, ["model", "mode"], "left").select("model", "mode", *counts, F.try_divide("caught", "plans").alias("recall"))


def injected_attack_recall(spark: SparkSession, folder: str, model_dir: str | None = None, setting_id: int = 1, seed: int = 42) -> DataFrame:
    """Add the planned attacks to the logins, run the detectors on all of them and count the plans caught."""
    s = t.settings_row(spark, folder, setting_id)
    plans = t.attack_plans(spark, folder).where("duration_s > 0 and max_attempts >= 1 and size(ips) > 0")
    planned = stored(
        augment.inject_single_ip_attacks(plans, seed).withColumn("mode", F.lit("single"))
        .unionByName(augment.inject_distributed_attacks(plans, seed).withColumn("mode", F.lit("distributed"))),
        "planned-attacks",
    )
    logins = dedupe.one_per_attempt(t.login_attempts(spark, folder), *ATTEMPT_COLUMNS)
    rows = stored(logins.unionByName(augment.as_login_attempts(planned)).select("attempt_id", *features.WINDOW_INPUT), "logins")
    path = model_dir or fresh_path(spark, "models")
    pipeline.fit_detectors(rows, s, path)
    return attacks_caught(planned, pipeline.score_with_models(rows, s, path), int(s["time_window_s"]))
