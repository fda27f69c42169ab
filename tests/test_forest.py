"""Isolation forest: exact scores on tiny inputs, laws of the jobs, and a brute-force scorer."""

from __future__ import annotations

import math

import numpy as np
import pytest

from authwatch.operators import forest
from authwatch.plans import detection


def _rows(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "k bigint, v array<double>")


def test_average_path():
    c = forest.average_path([0, 1, 2, 3, 256])
    assert c[0] == 0 and c[1] == 0 and c[2] == 1
    assert abs(c[3] - (2 * (math.log(2) + 0.5772156649) - 4 / 3)) < 1e-12
    assert abs(c[4] - (2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)) < 1e-12


def test_two_points_score_one_half(spark):
    rows = _rows(spark, [[0.0], [1.0]])
    model = forest.fit_forest(rows, "v", "k", n_trees=10, max_samples=256, seed=1)
    got = [r.score for r in forest.score_forest(rows, model, "v").collect()]
    # m = 2, depth cap 1: each point is alone in a leaf at depth 1, c(2) = 1.
    assert got == pytest.approx([0.5, 0.5])


def test_constant_rows_score_equal(spark):
    rows = _rows(spark, [[3.0, 3.0]] * 20)
    model = forest.fit_forest(rows, "v", "k", n_trees=5, max_samples=8, seed=1)
    scores = [r.score for r in forest.score_forest(rows, model, "v").collect()]
    # A constant sample is one leaf of size 8 at the root: h = c(8), score = 2^-1.
    assert scores == pytest.approx([0.5] * 20)


def _walk(nodes, tree_id, x):
    by_id = {n.node_id: n for n in nodes if n.tree_id == tree_id}
    node = by_id[0]
    while node.feature >= 0:
        node = by_id[node.left] if x[node.feature] <= node.cut else by_id[node.right]
    return node.depth + float(forest.average_path([node.size])[0])


def test_vectorised_scores_match_tree_walk(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(300, 3)), rng.normal(8, 1, size=(5, 3))])
    rows = _rows(spark, vectors.tolist()).repartition(4)
    model = forest.fit_forest(rows, "v", "k", n_trees=20, max_samples=64, seed=9)
    nodes = model.trees.collect()
    c_m = float(forest.average_path([model.sample_size])[0])
    got = {r.k: r.score for r in forest.score_forest(rows, model, "v").collect()}
    for k in (0, 17, 150, 301, 304):
        h = np.mean([_walk(nodes, t, vectors[k]) for t in range(20)])
        assert got[k] == pytest.approx(2 ** (-h / c_m))
    far = sorted(got, key=lambda k: -got[k])[:5]
    assert set(far) == {300, 301, 302, 303, 304}


def test_same_seed_same_forest_any_partitioning(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(500, 2)).tolist()
    a = forest.fit_forest(_rows(spark, vectors).repartition(1), "v", "k", n_trees=10, max_samples=32, seed=4)
    b = forest.fit_forest(_rows(spark, vectors).repartition(7), "v", "k", n_trees=10, max_samples=32, seed=4)
    assert a.trees.exceptAll(b.trees).count() == 0 and b.trees.exceptAll(a.trees).count() == 0


def _check_laws(rows, vector_cols):
    n = len(rows)
    flagged = sum(1 for r in rows if r.label == -1)
    assert flagged < 0.01 * n + 1
    assert all(0.0 < r.score <= 1.0 for r in rows)
    by_vec = {}
    for r in rows:
        by_vec.setdefault(tuple(getattr(r, c) for c in vector_cols), set()).add((r.score, r.label))
    assert all(len(v) == 1 for v in by_vec.values())


def test_ip_forest_job_laws(spark, small_dir):
    rows = detection.ip_forest_job(spark, small_dir).collect()
    _check_laws(rows, ["failed_z", "successful_z"])


def test_time_forest_job_laws(spark, small_dir):
    from authwatch.plans import jobs

    rows = detection.time_forest_job(spark, small_dir).collect()
    vecs = {r.window_start: tuple(r.features_z) for r in jobs.window_feature_table(spark, small_dir).collect()}
    assert len(rows) == len(vecs)
    by_vec = {}
    for r in rows:
        by_vec.setdefault(vecs[r.window_start], set()).add((r.score, r.label))
    assert all(len(v) == 1 for v in by_vec.values())
    assert sum(1 for r in rows if r.label == -1) < 0.01 * len(rows) + 1


def test_planted_outliers_rank_first(spark, small_dir):
    rows = detection.forest_outlier_recall(spark, small_dir).collect()
    planted = [r for r in rows if r.planted]
    real = [r for r in rows if not r.planted]
    assert sorted(r.score_rank for r in planted) == [1, 2, 3, 4, 5]
    assert min(r.score for r in planted) > max(r.score for r in real)


def test_stored_forest_scores_like_fitted(spark, small_dir, tmp_path):
    path = str(tmp_path / "ipf")
    fitted = {r.ip_address: r.score for r in detection.ip_forest_job(spark, small_dir, model_dir=path).collect()}
    from pyspark.sql import functions as F

    from authwatch.plans import jobs

    rows = jobs.ip_feature_table(spark, small_dir).select(
        "ip_address", F.array("failed_z", "successful_z").alias("_v"))
    again = {r.ip_address: r.score for r in detection.score_with_stored_forest(rows, path, "_v").collect()}
    assert again == pytest.approx(fitted)


def test_high_contamination_flags_some_addresses(spark, small_dir):
    rows = detection.ip_forest_job_high_contamination(spark, small_dir).collect()
    flagged = sum(r.label == -1 for r in rows)
    top = max(r.score for r in rows)
    tied = sum(r.score == top for r in rows)
    assert flagged < 0.1 * len(rows) + 1
    assert flagged >= 1 or tied > 0.1 * (len(rows) - 1)
