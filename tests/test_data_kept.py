"""Rows that earlier versions lost or stumbled over: odd widths, late rows, far times, long fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from authwatch.operators import feature_updates, features, upsert
from authwatch.schema import ATTEMPT_COLUMNS
from authwatch.sources import csv_lines


def _logins(spark, rows):
    """Rows made up for the test: (attempt_id, timestamp, received_at)."""
    full = [(i, "benign", t, "ann", None, "10.0.0.1", "80", "HTTP", "failure", r) for i, t, r in rows]
    kinds = dict(attempt_id="bigint", timestamp="timestamp_ntz", received_at="timestamp_ntz")
    return spark.createDataFrame(full, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in ATTEMPT_COLUMNS))


def test_windows_that_do_not_divide_a_day_keep_all_failures(spark):
    start = dt.datetime(2025, 3, 3, 0, 1)
    times = [start + dt.timedelta(hours=5 * i) for i in range(20)]
    series = features.window_series(_logins(spark, [(i, t, t) for i, t in enumerate(times)]), 420)
    assert series.agg(F.sum("failed_attempts")).first()[0] == 20


def test_rows_that_arrive_later_for_a_loaded_day_are_added(spark, tmp_path):
    day = dt.datetime(2025, 3, 3, 12)
    target = str(tmp_path / "target")
    upsert.merge_login_batches(_logins(spark, [(1, day, day)]), target)
    merged = upsert.merge_login_batches(_logins(spark, [(1, day, day), (2, day, day)]), target)
    assert sorted(r.attempt_id for r in merged.collect()) == [1, 2]


def _counted(rows, reads):
    """``rows``, adding to the accumulator ``reads`` how many of them are read."""

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema)


def _deliveries(spark):
    """Copies on one day, an id that comes again a day later, ids and times that are missing."""
    days = [dt.datetime(2025, 3, d, 12) for d in (3, 4, 5)]
    return _logins(spark, [
        (1, days[0], days[0]), (1, days[0], days[0]), (1, days[0], days[1]), (2, days[0], days[1]), (2, days[0], days[2]),
        (3, None, days[2]), (None, days[1], days[0]), (None, days[1], days[2]),
    ])


def test_a_load_of_several_batches_reads_the_logins_once(spark, tmp_path):
    reads, rows, target = spark.sparkContext.accumulator(0), _deliveries(spark), str(tmp_path / "target")
    merged = upsert.merge_login_batches(_counted(rows, reads), target)
    assert reads.value == rows.count()
    found = sorted(((r.attempt_id or 0), r.received_at.day, r.batch_date.day) for r in merged.collect())
    assert found == [(0, 3, 3), (0, 5, 5), (1, 3, 3), (2, 4, 4), (3, 5, 5)]
    log = spark.read.parquet(f"{target}_batches")
    assert sorted((r.batch_date.day, r.inserted) for r in log.collect()) == [(3, 2), (4, 1), (5, 2)]
    again = upsert.merge_login_batches(rows.where("attempt_id IS NOT NULL"), target)
    assert again.count() == len(found)


def test_updates_of_several_batches_read_the_logins_once(spark, tmp_path):
    reads, rows = spark.sparkContext.accumulator(0), _deliveries(spark)
    windows = feature_updates.update_window_features(_counted(rows, reads), str(tmp_path), 3600)
    assert reads.value == rows.count()
    found = {r.window_start.day: (r.batches, r.first_batch.day, r.last_batch.day) for r in windows.where("batches > 0").collect()}
    assert windows.count() == 25 and found == {3: (3, 3, 5), 4: (2, 3, 5)}


def test_a_very_long_quoted_field_is_read(spark):
    name = "x" * 200_000
    lines = [("benign_logs_1.csv", 1, "a,b,c,d,e,f,g"), ("benign_logs_1.csv", 2, f'2025-03-03 00:00:01,"{name}",,10.0.0.1,80,HTTP,success')]
    typed, _ = csv_lines.parse_login_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert typed.first()["username"] == name


def test_files_are_read_by_position(spark, tmp_path):
    (tmp_path / "brute_force_1.csv").write_text('when,who,where,ip,p,proto,ok\n2025-03-03 00:00:01.5,"a ""b"", c",,10.0.0.1,80.0,SSH,failure\n')
    row = csv_lines.read_login_files(spark, str(tmp_path)).first()
    assert (row.source, row.timestamp, row.username, row.location, row.port) == ("attack", dt.datetime(2025, 3, 3, 0, 0, 1, 500000), 'a "b", c', None, "80.0")
