"""Why a forest flagged a window: each feature's part in the score.

A feature's part is the window's score minus the score it would have with that
feature at its mean. The forest scores one altered vector per feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.operators.forest import ForestModel, score_forest
from authwatch.schema import WINDOW_FEATURES

#: The rate is the failures divided by the width, so neither changes alone.
_ONE_QUANTITY = {"failed_attempts", "failed_attempts_rate"}


def _without(feature: str) -> Column:
    """The standardised vector ``_v`` with ``feature`` at its mean."""
    at_mean = _ONE_QUANTITY if feature in _ONE_QUANTITY else {feature}
    return F.array(*[F.lit(0.0) if c in at_mean else F.col("_v")[i] for i, c in enumerate(WINDOW_FEATURES)])


def feature_contributions(windows: DataFrame, model: ForestModel) -> DataFrame:
    """One row per window and feature, given windows with raw features, vector ``_v`` and ``score``."""
    parts = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), F.col("_v")[i].alias("value_z"), _without(c).alias("_altered"))
        for i, c in enumerate(WINDOW_FEATURES)
    ]
    altered = windows.select("window_start", F.col("score").alias("_full"), F.inline(F.array(*parts)))
    scored = score_forest(altered, model, "_altered")
    out = scored.select(
        "window_start", "feature", "value", "value_z", F.col("_full").alias("score"), F.col("score").alias("score_without"),
        (F.col("_full") - F.col("score")).alias("contribution"),
    )
    # Nine rows per window.
    largest_first = Window.partitionBy("window_start").orderBy(F.desc("contribution"))
    return out.withColumn("contribution_rank", F.rank().over(largest_first).cast("bigint"))
