"""Streaks, bursts, failures before a success and campaign groups against brute-force SQL."""

from __future__ import annotations

import pytest

from authwatch.operators import campaigns, sequential
from authwatch.plans import jobs
from conftest import assert_same_as_sql

CASES = [
    (jobs.failure_streaks, sequential.FAILURE_STREAKS_SQL),
    (jobs.attack_bursts, sequential.ATTACK_BURSTS_SQL),
    (jobs.success_after_failures, sequential.SUCCESS_AFTER_FAILURES_SQL),
    (jobs.distributed_attack_groups, campaigns.DISTRIBUTED_ATTACK_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same_as_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def _attempts(spark, rows):
    import datetime

    base = datetime.datetime(2025, 3, 10, 12, 0, 0)
    data = [
        (i, "attack", base + datetime.timedelta(seconds=s), user, None, ip, "22", "SSH", status, base)
        for i, (s, user, ip, status) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "attempt_id bigint, source string, timestamp timestamp_ntz, username string, location string, "
        "ip_address string, port string, protocol string, login_status string, received_at timestamp_ntz",
    )


def test_long_chain_is_one_group(spark):
    # A chain of made-up addresses: address k and k+1 share a username in window k.
    rows = []
    for k in range(40):
        rows.append((k * 300, f"name{k}", f"10.0.{k // 250}.{k % 250}", "failure"))
        rows.append((k * 300 + 5, f"name{k}", f"10.0.{(k + 1) // 250}.{(k + 1) % 250}", "failure"))
    rows.append((0, "solo", "10.9.9.9", "failure"))
    out = {r.ip_address: r for r in campaigns.distributed_attack_groups(_attempts(spark, rows)).collect()}
    assert len(out) == 42
    assert {r.group_id for ip, r in out.items() if ip != "10.9.9.9"} == {"10.0.0.0"}
    assert out["10.0.0.17"].group_size == 41
    assert out["10.9.9.9"].group_id == "10.9.9.9" and out["10.9.9.9"].group_size == 1


def test_success_after_failures_edges(spark):
    # Made-up attempts: failures at the window edges and ties with the success time.
    names = ["a", "b", "c", "a", "b", "c"]
    rows = [(s, n, "10.1.1.1", "failure") for s, n in zip((0, 60, 120, 180, 240, 599), names)]
    rows += [(600, "d", "10.1.1.1", "failure"), (600, "victim", "10.1.1.1", "success")]
    rows += [(601, "victim", "10.1.1.1", "success")]
    out = {r.timestamp.second + 60 * r.timestamp.minute: r for r in sequential.success_after_failures(_attempts(spark, rows)).collect()}
    # At t=600 the window [0, 600) holds six failures; the failure at 600 is not before t.
    assert out[600].prior_failures == 6 and out[600].prior_usernames == 3
    # At t=601 the window [1, 601) drops the failure at 0 (a, still present at 180)
    # and gains the one at 600 (d).
    assert out[601].prior_failures == 6 and out[601].prior_usernames == 4
