"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting
    Each tree sees ``m = min(max_samples, n)`` rows drawn without replacement:
    the m rows with the smallest hash of (seed, tree, key). A first filter keeps
    only rows whose hash falls below a generous bound, so about
    ``oversample * m`` candidates per tree cross the shuffle instead of n; a tree
    that comes up short is redrawn with a wider bound. Trees are grown on
    executors, one ``applyInPandas`` group per tree of at most m rows, into a
    node table ``(tree_id, node_id, depth, feature, cut, left, right, size)``.

Scoring
    The node table has at most ``n_trees * (2^(depth cap + 1) - 1)`` rows, a
    bound set by the parameters and not by the data, so it is broadcast to the
    Python workers. ``mapInPandas`` walks all trees for a batch of rows at once
    with NumPy. Path length is ``depth + c(leaf size)`` and the score
    ``2^(-mean path / c(m))``.

Labels
    A row is -1 when its score is strictly above the exact, linearly
    interpolated ``1 - contamination`` percentile of the scores it was fitted
    on. Counts tie heavily, so fewer rows than the contamination share may be
    flagged; no top-k is forced.

Randomness is hash-derived, so the same seed gives the same forest and
scores under any partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authwatch.operators.quantiles import exact_percentile
from authwatch.session import stored

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
])


def average_path(k) -> np.ndarray:
    """c(k): the average path length of an unsuccessful search in a binary tree of k items."""
    k = np.asarray(k, dtype="float64")
    out = np.zeros_like(k)
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    out[k == 2] = 1.0
    return out


def depth_cap(m: int) -> int:
    return int(math.ceil(math.log2(max(m, 2))))


@dataclass
class ForestModel:
    """A fitted forest: its node table, sample size and score threshold."""

    trees: DataFrame
    sample_size: int
    threshold: float | None
    n_features: int

    def save(self, path: str) -> None:
        spark = self.trees.sparkSession
        self.trees.write.mode("overwrite").parquet(f"{path}/trees")
        meta = spark.createDataFrame(
            [(int(self.sample_size), self.threshold, int(self.n_features))],
            "sample_size bigint, threshold double, n_features int",
        )
        meta.write.mode("overwrite").parquet(f"{path}/threshold")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ForestModel":
        meta = spark.read.parquet(f"{path}/threshold").collect()[0]
        return ForestModel(spark.read.parquet(f"{path}/trees"), int(meta.sample_size), meta.threshold, int(meta.n_features))


# --------------------------------------------------------------------------- fitting

def grow_tree(X: np.ndarray, tree_id: int, cap: int, rng: np.random.Generator) -> pd.DataFrame:
    """The node table of one tree grown on the rows of ``X``, no deeper than ``cap``."""
    rows = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(rows)
        rows.append(None)
        sub = X[idx]
        if depth >= cap or len(idx) <= 1:
            rows[node_id] = (tree_id, node_id, depth, -1, float("nan"), -1, -1, len(idx))
            return node_id
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            rows[node_id] = (tree_id, node_id, depth, -1, float("nan"), -1, -1, len(idx))
            return node_id
        f = int(varying[rng.integers(len(varying))])
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= cut
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        rows[node_id] = (tree_id, node_id, depth, f, cut, left, right, len(idx))
        return node_id

    build(np.arange(len(X)), 0)
    return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])


def _grow_trees(n_features: int, sample_size: int, seed: int):
    cap = depth_cap(sample_size)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        # Rows in a fixed order (by their draw) so growth does not depend on arrival order.
        pdf = pdf.sort_values(["_u", "_k"], kind="mergesort")
        X = np.array(pdf["_x"].tolist(), dtype="float64").reshape(len(pdf), n_features)
        return grow_tree(X, tree_id, cap, np.random.default_rng([int(seed) & 0xFFFFFFFF, tree_id]))

    return grow


def fit_forest(
    rows: DataFrame,
    features_col: str,
    key_col: str,
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    oversample: float = 4.0,
) -> ForestModel:
    """Grow ``n_trees`` isolation trees on ``features_col`` (array<double>), rows identified by ``key_col``."""
    spark = rows.sparkSession
    base = rows.select(F.col(key_col).alias("_k"), F.col(features_col).alias("_x"))
    n = base.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    n_features = len(base.select("_x").first()["_x"])
    m = min(int(max_samples), n)
    def draw(tree: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit("forest_sample"), tree, F.col("_k")), 11)
        return F.struct(tree.alias("tree_id"), (u.cast("double") / F.lit(float(2 ** 53))).alias("_u"))

    draws = F.transform(F.sequence(F.lit(0), F.lit(int(n_trees) - 1)), draw)
    bound = min(1.0, oversample * m / n)
    while True:
        # Only the trees that a row is drawn for become rows.
        drawn = F.filter(draws, lambda d: d["_u"] < F.lit(bound))
        cand = stored(base.select("_k", "_x", F.inline(drawn)), "tree-samples")
        if bound >= 1.0 or cand.groupBy("tree_id").count().where(F.col("count") >= m).count() == int(n_trees):
            break
        bound = min(1.0, bound * 2.0)
    # Keep the m smallest draws per tree: a group of at most oversample * m rows.
    ranked = cand.withColumn(
        "_r", F.row_number().over(Window.partitionBy("tree_id").orderBy("_u", "_k"))
    ).where(F.col("_r") <= m)
    trees = ranked.select("tree_id", "_u", F.col("_k").cast("string").alias("_k"), "_x").groupBy("tree_id").applyInPandas(
        _grow_trees(n_features, m, seed), NODE_SCHEMA
    )
    trees = trees.checkpoint(eager=True)
    return ForestModel(trees, m, None, n_features)


# --------------------------------------------------------------------------- scoring

def node_arrays(pdf: pd.DataFrame) -> dict:
    """A node table as flat NumPy arrays with global indices."""
    pdf = pdf.sort_values(["tree_id", "node_id"])
    tree_ids = sorted(pdf["tree_id"].unique())
    offsets, off = {}, 0
    for t_id in tree_ids:
        offsets[t_id] = off
        off += int((pdf["tree_id"] == t_id).sum())
    base = pdf["tree_id"].map(offsets).to_numpy()
    left = pdf["left"].to_numpy()
    right = pdf["right"].to_numpy()
    return {
        "roots": np.array([offsets[t] for t in tree_ids], dtype="int64"),
        "feature": pdf["feature"].to_numpy(dtype="int64"),
        "cut": pdf["cut"].to_numpy(dtype="float64"),
        "left": np.where(left >= 0, left + base, -1).astype("int64"),
        "right": np.where(right >= 0, right + base, -1).astype("int64"),
        "leaf_len": (pdf["depth"].to_numpy(dtype="float64") + average_path(pdf["size"].to_numpy())),
    }


def score_vectors(nd: dict, X: np.ndarray, c_m: float) -> np.ndarray:
    """The score of each row of ``X`` by the trees in ``nd`` (see :func:`node_arrays`)."""
    feature, cut, left, right, leaf_len = nd["feature"], nd["cut"], nd["left"], nd["right"], nd["leaf_len"]
    rows = np.arange(len(X))
    total = np.zeros(len(X))
    for root in nd["roots"]:
        node = np.full(len(X), root, dtype="int64")
        while True:
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                break
            x = X[rows, np.where(inner, f, 0)]
            nxt = np.where(x <= cut[node], left[node], right[node])
            node = np.where(inner, nxt, node)
        total += leaf_len[node]
    mean = total / len(nd["roots"])
    return np.power(2.0, -mean / c_m) if c_m > 0 else np.ones(len(X))


def _score_batches(nodes_bc, features_col: str, n_features: int, c_m: float):
    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(score=pd.Series(dtype="float64"))
                continue
            X = np.array(pdf[features_col].tolist(), dtype="float64").reshape(len(pdf), n_features)
            yield pdf.assign(score=score_vectors(nodes_bc.value, X, c_m))

    return run


def score_forest(rows: DataFrame, model: ForestModel, features_col: str, distinct_vectors: bool = False) -> DataFrame:
    """Add ``score`` in (0, 1] to every row; the node table is broadcast.

    Equal vectors get equal scores, so with ``distinct_vectors`` each distinct
    vector is scored once in Python and the scores are joined back. That adds
    a shuffle, so it pays where rows grow with the data but their vectors
    repeat heavily, as per-address counts do; the window series is bounded by
    the time span and is scored row by row.
    """
    spark = rows.sparkSession
    nodes = node_arrays(model.trees.toPandas())  # bounded by the parameters
    bc = spark.sparkContext.broadcast(nodes)
    c_m = float(average_path([model.sample_size])[0])
    run = _score_batches(bc, features_col, model.n_features, c_m)
    if not distinct_vectors:
        schema = T.StructType(rows.schema.fields + [T.StructField("score", T.DoubleType())])
        return rows.mapInPandas(run, schema)
    vectors = rows.select(features_col).distinct()
    schema = T.StructType(vectors.schema.fields + [T.StructField("score", T.DoubleType())])
    scores = vectors.mapInPandas(run, schema)
    return rows.join(scores, features_col)


def fit_threshold(scored: DataFrame, contamination: float) -> float:
    """Exact linear-interpolated ``1 - contamination`` percentile of the scores."""
    row = exact_percentile(scored, "score", 1.0 - float(contamination)).collect()
    return float(row[0]["threshold"]) if row else float("inf")


def label(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("label", F.when(F.col("score") > F.lit(float(threshold)), F.lit(-1)).otherwise(F.lit(1)))
