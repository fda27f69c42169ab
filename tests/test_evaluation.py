"""Evaluation of stored detector verdicts against reference SQL, plus sketch bounds."""

from __future__ import annotations

import pytest
from authwatch.plans import jobs
from conftest import assert_same_as_sql, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_threshold_rank_within_one_percent(spark, which):
    import os

    from conftest import data_root

    folder = os.path.join(data_root(), which)
    got = {r.run_id: r for r in jobs.approx_score_threshold(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute("""
        WITH v AS (SELECT DISTINCT * FROM detector_verdicts WHERE score IS NOT NULL)
        SELECT run_id, list(score), any_value(s.threshold_percentile) FROM v JOIN (SELECT run_id, min(setting_id) AS setting_id FROM v GROUP BY run_id) rs USING (run_id) JOIN detector_settings s ON s.setting_id = rs.setting_id
        GROUP BY run_id""").fetchall()
    assert rows
    for run_id, scores, p in rows:
        r = got[run_id]
        k = len(scores)
        at_or_below = sum(1 for s in scores if s <= r.threshold)
        assert r.scores == k
        assert abs(at_or_below - p / 100.0 * k) <= max(1.0, 0.01 * k)
        assert r.flagged == sum(1 for s in scores if s > r.threshold)


def test_score_roc_curve_is_monotone(spark, small_dir):
    from pyspark.sql import functions as F

    rows = jobs.score_roc_curve(spark, small_dir).where(F.col("threshold").isNotNull()).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    for pts in by_run.values():
        pts.sort(key=lambda r: -r.threshold)
        for a, b in zip(pts, pts[1:]):
            assert b.fpr >= a.fpr and b.tpr >= a.tpr
        assert pts[-1].fpr == 1.0 and pts[-1].tpr == 1.0
