"""Walk-forward detection: each day is scored by a forest fitted on the days before it.

No verdict rests on later data, as in live use. The refits of all days share their
work instead of each reading the whole past again:

- A tree's sample is the windows with the lowest hashes so far. Samples merge: that
  of the days up to today is the lowest of yesterday's sample and today's windows.
  So one pass draws the candidates of every refit, and each tree's refits are
  grown together from a few thousand rows.
- Means and deviations come from running sums over days.
- Windows repeat heavily, most of all empty ones. Each refit scores every distinct
  window once and counts how often the past has it, which is all that its score
  threshold needs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.timefns import MICROS, micros
from authwatch.operators import forest
from authwatch.operators.quantiles import exact_percentile
from authwatch.schema import WINDOW_FEATURES
from authwatch.session import stored

COUNTS = [c for c in WINDOW_FEATURES if c != "failed_attempts_rate"]
#: Where each window feature lies in COUNTS. The rate is the failures over a fixed width, so both standardise to the same.
_PLACES = [COUNTS.index("failed_attempts" if c == "failed_attempts_rate" else c) for c in WINDOW_FEATURES]
#: Candidates per tree and refit, as a multiple of the sample size, so that fewer than a sample are never found.
OVERSAMPLE = 4.0
#: Distinct windows that a task scores at once.
CHUNK = 50_000


def draws(n_trees: int, seed: int, key: Column) -> Column:
    """A window's draw for each tree, uniform in [0, 1); the lowest are a tree's sample."""
    def draw(tree: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit("walk_forward"), tree, key), 11)
        return F.struct(tree.alias("tree_id"), (bits.cast("double") / F.lit(float(2**53))).alias("u"))

    return F.transform(F.sequence(F.lit(0), F.lit(int(n_trees) - 1)), draw)


def standardised(counts: np.ndarray, mean: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """The nine window features, standardised, from rows of COUNTS; 0 where a deviation is 0."""
    z = np.where(sd > 0, (counts - mean) / np.where(sd > 0, sd, 1.0), 0.0)
    return z[:, _PLACES]


def past_statistics(windows: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each day after the first: number, means and deviations of the windows before it, from exact sums."""
    x = [F.col("x")[i].cast("decimal(19,0)") for i in range(len(COUNTS))]
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(x)] + [F.sum((c * c).cast("decimal(28,0)")).alias(f"q{i}") for i, c in enumerate(x)]
    # One row a day.
    days = sorted(windows.groupBy("day").agg(F.count("*").alias("n"), *sums).collect(), key=lambda row: row["day"])
    out, n, total, squares = {}, 0, [0] * len(COUNTS), [0] * len(COUNTS)
    for row in days:
        if n:
            sd = [math.sqrt(n * q - s * s) / n for s, q in zip(total, squares)]
            out[row["day"]] = n, np.array([s / n for s in total]), np.array(sd)
        n += row["n"]
        total = [s + int(row[f"s{i}"]) for i, s in enumerate(total)]
        squares = [q + int(row[f"q{i}"]) for i, q in enumerate(squares)]
    return out


def _grower(past: dict, max_samples: int, seed: int):
    """Grows one tree anew for each refit, from the lowest draws before its day."""

    def grow(candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values(["u", "key"])
        tree, days = int(candidates["tree_id"].iloc[0]), candidates["day"].to_numpy()
        counts, grown = np.array(candidates["x"].tolist(), dtype="float64"), []
        for day, (n, mean, sd) in past.items():
            size = min(max_samples, n)
            sample = standardised(counts[np.flatnonzero(days < day)[:size]], mean, sd)
            rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, tree, day])
            grown.append(forest.grow_tree(sample, tree, forest.depth_cap(size), rng).assign(refit=day))
        return pd.concat(grown)

    return grow


def _scorer(past: dict, max_samples: int):
    def score(vectors: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"refit": [], "x": [], "n": [], "score": []})
        n, mean, sd = past[int(vectors["refit"].iloc[0])]
        z = standardised(np.array(vectors["x"].tolist(), dtype="float64"), mean, sd)
        expected = float(forest.average_path([min(max_samples, n)])[0])
        return vectors[["refit", "x", "n"]].assign(score=forest.score_vectors(forest.node_arrays(trees), z, expected))

    return score


def walk_forward(series: DataFrame, n_trees: int = 100, max_samples: int = 256, contamination: float = 0.01, seed: int = 42) -> DataFrame:
    """The windows after the first day of ``series``, with ``fitted_windows``, ``score`` and ``label``.

    ``series`` has ``window_start`` and the window features, without gaps. For each
    calendar day a forest is fitted on all windows before it, standardised by
    their means and deviations, and scores the day's windows. The label is -1 where
    the score lies above the ``1 - contamination`` percentile of the scores that the
    same forest gives the windows it was fitted on. A series of one day or none has no rows.
    """
    spark = series.sparkSession
    day = F.floor(micros("window_start") / F.lit(86400 * MICROS)).cast("int")
    windows = stored(series.select("*", day.alias("day"), F.array(*[F.col(c).cast("bigint") for c in COUNTS]).alias("x")), "windows")
    past = past_statistics(windows)
    if not past:
        return series.limit(0).select("*", F.lit(0).cast("bigint").alias("fitted_windows"), F.lit(0.0).alias("score"), F.lit(1).alias("label"))
    last = max(past)

    # A window is first sampled by the next day's refit; later ones only draw lower.
    bounds = {refit - 1: min(1.0, OVERSAMPLE * max_samples / n) for refit, (n, _, _) in past.items()}
    per_day = F.broadcast(spark.createDataFrame(list(bounds.items()), "day int, bound double"))
    key = micros("window_start")
    drawn = F.filter(draws(n_trees, seed, key), lambda d: d["u"] < F.col("bound"))
    candidates = windows.join(per_day, "day").select("day", "x", key.alias("key"), F.inline(drawn))
    nodes = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in forest.NODE_SCHEMA.fields)
    trees = stored(candidates.groupBy("tree_id").applyInPandas(_grower(past, max_samples, seed), f"{nodes}, refit int"), "trees")

    # Every distinct window meets each later refit once, with the number of its past copies.
    daily = stored(windows.groupBy("day", "x").agg(F.count("*").alias("n")), "distinct-windows")
    seen = daily.groupBy("x").agg(F.min("day").alias("first"), F.collect_list(F.struct("day", "n")).alias("days"))
    later = seen.where(F.col("first") < last).select("x", "days", F.explode(F.sequence(F.col("first") + 1, F.lit(last))).alias("refit"))
    before = F.aggregate(F.filter("days", lambda d: d["day"] < F.col("refit")), F.lit(0).cast("bigint"), lambda total, d: total + d["n"])
    own = daily.where(F.col("day") > min(past) - 1).select("x", F.col("day").alias("refit"), F.lit(0).cast("bigint").alias("n"))
    vectors = later.select("x", "refit", before.alias("n")).unionByName(own).groupBy("refit", "x").agg(F.sum("n").alias("n"))
    chunks = -(-max(n for n, _, _ in past.values()) // CHUNK)
    dealt = vectors.withColumn("chunk", F.pmod(F.xxhash64("x"), F.lit(chunks)))
    copies = trees.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(chunks - 1).cast("bigint"))))
    scored = stored(
        dealt.groupBy("refit", "chunk").cogroup(copies.groupBy("refit", "chunk")).applyInPandas(_scorer(past, max_samples), "refit int, x array<bigint>, n bigint, score double"),
        "scores",
    )

    thresholds = exact_percentile(scored, "score", 1.0 - float(contamination), ["refit"], times="n").withColumnRenamed("refit", "day")
    fitted = spark.createDataFrame([(d, n) for d, (n, _, _) in past.items()], "day int, fitted_windows bigint")
    found = windows.join(scored.select(F.col("refit").alias("day"), "x", "score"), ["day", "x"])
    # One row a day on the right.
    placed = found.join(F.broadcast(thresholds.join(fitted, "day")), "day")
    label = F.when(F.col("score") > F.col("threshold"), F.lit(-1)).otherwise(F.lit(1))
    return placed.select(*series.columns, "fitted_windows", "score", label.alias("label"))
