"""CSV ingest against a brute-force parse with Python's csv module, and idempotent daily loads."""

from __future__ import annotations

import csv
import datetime
import os
import re

import pytest

from authwatch.operators import upsert
from authwatch.plans import jobs
from authwatch.sources import csv_lines
from authwatch.sources.tables import login_attempts, raw_log_lines
from conftest import assert_same_as_sql, data_root

TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
PORT = re.compile(r"-?[0-9]+(\.0)?")


def _brute_force(rows):
    names = {r.file_name for r in rows}
    out = {}
    for r in rows:
        name = r.file_name
        if name.endswith("_retry.csv") and name[: -len("_retry.csv")] + ".csv" in names:
            continue
        if r.line_no == 1 or r.line == "":
            continue
        source = "benign" if name.startswith("benign_logs_") else "attack" if name.startswith("brute_force_") else None
        if source is None:
            continue
        try:
            fields = next(csv.reader([r.line], strict=True))
        except csv.Error:
            continue
        if len(fields) != 7:
            continue
        fields = [f if f != "" else None for f in fields]
        ts, port = fields[0], fields[4]
        if ts is None or not TIME.fullmatch(ts):
            continue
        try:
            when = datetime.datetime.fromisoformat(ts)
        except ValueError:
            continue
        if port is not None:
            if not PORT.fullmatch(port):
                continue
            port = int(port[:-2] if port.endswith(".0") else port)
            if not -(2 ** 31) <= port < 2 ** 31:
                continue
        out[(name, r.line_no)] = (source, when, fields[1], fields[2], fields[3], port, fields[5], fields[6])
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_ingest_matches_brute_force(spark, which):
    folder = os.path.join(data_root(), which)
    lines = raw_log_lines(spark, folder)
    typed, quarantine = csv_lines.parse_login_lines(lines)
    got = {
        (r.file_name, r.line_no): (r.source, r.timestamp, r.username, r.location, r.ip_address, r.port, r.protocol,
                                   r.login_status)
        for r in typed.collect()
    }
    want = _brute_force(lines.collect())
    assert len(got) == len(want)
    diff = [k for k in want if got.get(k) != want[k]]
    assert not diff, (diff[:3], [got.get(k) for k in diff[:3]], [want[k] for k in diff[:3]])
    q = quarantine.collect()
    assert all(r.reason for r in q)
    assert not ({(r.file_name, r.line_no) for r in q} & set(got))


def test_merge_matches_sql_and_is_idempotent(spark, small_dir, tmp_path):
    from authwatch.operators.upsert import MERGE_LOGIN_BATCHES_SQL

    target = str(tmp_path / "target")
    first = jobs.merge_login_batches(spark, small_dir, target)
    assert_same_as_sql(first, MERGE_LOGIN_BATCHES_SQL, small_dir)
    before = first.count()
    # Re-apply one batch and re-run the whole load: nothing changes.
    attempts = login_attempts(spark, small_dir)
    day = upsert.batch_dates(attempts)[3]
    assert upsert.apply_batch(spark, attempts, day, target, target + "_batches") == 0
    again = upsert.merge_login_batches(attempts, target)
    assert again.count() == before
    assert again.exceptAll(first).count() == 0


def test_records_may_span_lines(spark, tmp_path):
    """Names made up for the test: line breaks, quotes, blanks at the edges, a very long one."""
    names = ['two\nlines', 'cr\r\nlf', ' edge ', 'a "quoted", name', "null", "x" * 200_000, "\ttab", "back\\slash\\"]
    os.makedirs(tmp_path / "benign")
    with open(tmp_path / "benign" / "a.csv", "w", newline="") as f:
        writer = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_ALL)
        writer.writerow("abcdefg")
        for i, name in enumerate(names):
            writer.writerow([f"2025-03-03 00:00:0{i}.000001", name, "", "10.0.0.1", " 80.0 ", "HTTP", "failure"])
        f.write("\n2025-03-03 00:00:00,too few\n2025-03-03 00:00:00,bad,,,abc,,\nnever,bad,,,1,,\n,no time,,,,,\n")
    loaded = csv_lines.load_login_files(spark, {"benign": str(tmp_path / "benign")}, str(tmp_path / "out"))
    rows = {r.username: r for r in loaded.collect()}
    assert set(rows) == {*names, "no time"} and rows["two\nlines"].port == 80 and rows["no time"].timestamp is None
    assert rows[" edge "].timestamp == datetime.datetime(2025, 3, 3, 0, 0, 2, 1) and rows["null"].location is None
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(r.reason for r in aside.collect()) == ["bad_port", "bad_timestamp", "field_count"]
