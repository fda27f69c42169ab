"""Country hops, aliases, updated window features, explained windows and burst groups."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from authwatch.operators import aliases, burst_patterns, explain, feature_updates, features, forest, sequential
from authwatch.plans import jobs
from authwatch.schema import WINDOW_FEATURES
from authwatch.sources import tables
from conftest import assert_same_as_sql

LOGINS = (
    "attempt_id bigint, source string, timestamp timestamp_ntz, username string, location string, ip_address string, "
    "port string, protocol string, login_status string, received_at timestamp_ntz"
)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(jobs.country_hop_logins, sequential.COUNTRY_HOP_LOGINS_SQL), (jobs.update_window_features, feature_updates.UPDATE_WINDOW_FEATURES_SQL)], ids=["hops", "updates"])
def test_equals_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), sql, path)


def _logins(spark, rows):
    """Login rows from (id, seconds after noon, username, place, status)."""
    noon = datetime(2025, 3, 10, 12)
    return spark.createDataFrame([(i, "benign", noon + timedelta(seconds=s), name, place, None, "22", "SSH", status, noon) for i, s, name, place, status in rows], LOGINS)


def test_hops_between_countries(spark):
    rows = [
        (1, 0, "a", "('Rome', 'Italy')", "success"),
        (2, 10, "a", "somewhere", "success"),
        (3, 20, "a", "('Oslo', 'Norway')", "failure"),
        (4, 3600, "a", "(\"L'Isle\", 'France')", "success"),
        (5, 7200.5, "a", "('Rome', 'Italy')", "success"),
        (6, 7200.5, "a", "('Abidjan', \"Cote d'Ivoire\")", "success"),
        (7, 0, "A", "('Oslo', 'Norway')", "success"),
    ]
    found = {r.attempt_id: (r.country, r.previous_id, r.previous_country, r.gap_seconds) for r in sequential.country_hop_logins(_logins(spark, rows)).collect()}
    assert found == {4: ("France", 1, "Italy", 3600.0), 6: ("Cote d'Ivoire", 5, "Italy", 0.0)}
    assert sequential.country_hop_logins(_logins(spark, rows).limit(0)).count() == 0


def test_aliases_are_keyed_hashes(spark):
    names = ["bob", "Bob", "bob ", "", None, "\u00e9", "e\u0301"]
    rows = _logins(spark, [(i, i, name, None, "success") for i, name in enumerate(names)])
    for key in ("made-up key", "k" * 100):
        out = aliases.pseudonymise_logins(rows.union(rows), key)
        found = {r.attempt_id: r.username_alias for r in out.collect()}
        assert found == {i: None if n is None else hmac.new(key.encode(), n.encode(), hashlib.sha256).hexdigest() for i, n in enumerate(names)}
        assert key not in out._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        aliases.pseudonymise_logins(rows, "")
    assert aliases.stored_key(spark) == aliases.stored_key(spark)


def test_aliases_leave_features_alike(spark, small_dir, tmp_path):
    renamed = {"username_alias": "username", "location_alias": "location", "ip_alias": "ip_address"}
    jobs.pseudonymise_logins(spark, small_dir, "made-up key").withColumnsRenamed(renamed).write.parquet(f"{tmp_path}/login_attempts.parquet")
    before, after = (jobs.window_feature_table(spark, folder) for folder in (small_dir, str(tmp_path)))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
    before, after = (jobs.ip_feature_table(spark, folder).drop("ip_address") for folder in (small_dir, str(tmp_path)))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_each_batch_leaves_the_features_of_all_logins_so_far(spark, small_dir, tmp_path):
    attempts, target = tables.login_attempts(spark, small_dir), str(tmp_path)
    for day, last in ((3, 3), (4, 4), (5, 5), (4, 5)):
        feature_updates.apply_batch(attempts, date(2025, 3, day), target)
        so_far = attempts.where(F.to_date("received_at") <= F.lit(date(2025, 3, last))).distinct()
        expected = features.window_series(so_far, 30).select("window_start", *WINDOW_FEATURES)
        found = feature_updates.window_table(spark, target).select("window_start", *WINDOW_FEATURES)
        assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_contributions_to_a_score(spark):
    rng = np.random.default_rng(5)
    counts = rng.poisson(2, (60, len(WINDOW_FEATURES))).astype(float)
    counts[:, 4] = counts[:, 0] / 30
    z = (counts - counts.mean(axis=0)) / counts.std(axis=0)
    z[0, 1] = 0.0
    z[:, 4] = z[:, 0]
    start = datetime(2025, 3, 3)
    data = [(i, start + timedelta(seconds=30 * i), *map(float, c), [float(x) for x in v]) for i, (c, v) in enumerate(zip(counts, z))]
    rows = spark.createDataFrame(data, "idx bigint, window_start timestamp_ntz, " + ", ".join(f"{c} double" for c in WINDOW_FEATURES) + ", _v array<double>")
    model = forest.fit_forest(rows, "_v", "idx", n_trees=10, max_samples=32)
    found = explain.feature_contributions(forest.score_forest(rows, model, "_v"), model).toPandas()
    nodes, c_m = forest.node_arrays(model.trees.toPandas()), float(forest.average_path([32])[0])
    assert len(found) == 60 * 9
    for i, name in enumerate(WINDOW_FEATURES):
        altered = z.copy()
        altered[:, [0, 4] if i in (0, 4) else [i]] = 0.0
        part = found[found["feature"] == name].sort_values("window_start")
        assert np.allclose(part["contribution"], forest.score_vectors(nodes, z, c_m) - forest.score_vectors(nodes, altered, c_m))
    first = found[found["window_start"] == start].set_index("feature")
    assert first.loc["unique_ips", "contribution"] == 0
    assert first.loc["failed_attempts", "contribution"] == first.loc["failed_attempts_rate", "contribution"]
    assert (first["contribution_rank"] == first["contribution"].rank(method="min", ascending=False)).all()


def test_groups_of_bursts_are_settled(spark, small_dir, tmp_path):
    bursts = jobs.attack_bursts(spark, small_dir).checkpoint()
    first, again = (burst_patterns.group_bursts(bursts.repartition(n), f"{tmp_path}/{n}") for n in (1, 7))
    assert first.exceptAll(again).count() == 0 and first.count() == bursts.count()
    found = first.toPandas()
    assert sorted(found["pattern"].unique()) == [1, 2, 3, 4]
    assert (found.groupby(burst_patterns.VALUES)["pattern"].nunique() == 1).all()
    x = np.log1p(found[burst_patterns.VALUES].to_numpy(float))
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) == 0, 1, x.std(axis=0))
    means = np.array([z[found["pattern"] == g].mean(axis=0) for g in (1, 2, 3, 4)])
    distances = ((z[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(len(z)), found["pattern"] - 1]
    assert (distances.min(axis=1) < own - 1e-9).mean() <= 0.001
    saved = spark.read.parquet(f"{tmp_path}/1/means").orderBy("pattern").toPandas()[burst_patterns.VALUES]
    assert np.allclose(saved, means, atol=1e-6)


def test_few_kinds_of_bursts(spark, tmp_path):
    at = datetime(2025, 3, 3)
    rows = [(f"ip{i}", at, at + timedelta(seconds=i % 2), 1 + i % 2, 1, 1) for i in range(10)]
    bursts = spark.createDataFrame(rows, "ip_address string, burst_start timestamp_ntz, burst_end timestamp_ntz, attempts bigint, distinct_usernames bigint, distinct_protocols bigint")
    found = burst_patterns.group_bursts(bursts, f"{tmp_path}/two").select("attempts", "pattern").distinct().collect()
    assert len(found) == 2 and len({r.pattern for r in found}) == 2
    assert burst_patterns.group_bursts(bursts.limit(0), f"{tmp_path}/none").count() == 0
    assert {r.pattern for r in burst_patterns.group_bursts(bursts.where("attempts = 1"), f"{tmp_path}/one").collect()} == {1}
