"""Split, detector features, truth labels and sequences against their reference SQL."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from authwatch.operators import features, sequences, split, truth
from authwatch.plans import jobs
from authwatch.session import stored
from authwatch.sources.tables import login_attempts
from conftest import assert_same_as_sql

CASES = [
    (jobs.split_train_test, split.SPLIT_TRAIN_TEST_SQL),
    (jobs.ip_feature_table, features.IP_FEATURE_TABLE_SQL),
    (jobs.ip_features_test_scaled, features.IP_FEATURES_TEST_SCALED_SQL),
    (jobs.window_feature_table, features.WINDOW_FEATURE_TABLE_SQL),
    (jobs.window_features_multi_width, features.WINDOW_FEATURES_MULTI_WIDTH_SQL),
    (jobs.window_truth_labels, truth.WINDOW_TRUTH_LABELS_SQL),
    (jobs.window_source_truth, truth.WINDOW_SOURCE_TRUTH_SQL),
    (jobs.ip_truth_labels, truth.IP_TRUTH_LABELS_SQL),
    (jobs.ip_source_truth, truth.IP_SOURCE_TRUTH_SQL),
    (jobs.lstm_sequences, sequences.LSTM_SEQUENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same_as_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_split_does_not_depend_on_partitioning(spark, small_dir):
    from authwatch.sources.tables import login_attempts

    a = login_attempts(spark, small_dir)
    one = split.temporal_split(a.repartition(1)).select("attempt_id", "split", "pos")
    many = split.temporal_split(a.repartition(13, "username")).select("attempt_id", "split", "pos")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_ordered_scan_hot_key(spark):
    """Running sums and previous values equal a window function even when one key dominates."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from authwatch.operators.scan import ordered_scan

    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))).alias("k"),
        F.col("id").alias("t"),
        (F.col("id") % 7).alias("v"),
    )
    got = ordered_scan(df, ["k"], [F.col("t").asc()], sums=["v"], lags=["t"], num_partitions=11)
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("v_cum", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "t_prev", F.lag("t").over(w)
    )
    cols = ["k", "t", "v", "v_cum", "t_prev"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == 5000


def test_split_csv_round_trip(spark, odd_dir, tmp_path):
    """The written train and test CSV read back to the same rows, in time order."""
    import csv
    import glob

    from pyspark.sql import types as T

    from authwatch.schema import LOGIN_FIELDS
    from authwatch.sources.tables import login_attempts

    s = split.temporal_split(login_attempts(spark, odd_dir))
    paths = split.write_split_csv(s, str(tmp_path))
    schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "timestamp" else T.StringType())
                           for c in LOGIN_FIELDS])
    for part, path in paths.items():
        back = (spark.read.schema(schema).option("header", True).option("escape", '"')
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
        want = s.where(s.split == part).select(*LOGIN_FIELDS)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
        stamps = []
        for f in sorted(glob.glob(f"{path}/part-*.csv")):
            with open(f, newline="") as fh:
                rows = list(csv.reader(fh))
            stamps += [r[0] for r in rows[1:]]
        present = [x for x in stamps if x]
        assert present == sorted(present)
        assert all(len(x) == 26 for x in present)


def test_sequences_do_not_depend_on_block_size(spark):
    from pyspark.sql import functions as F

    vectors = spark.range(0, 200).select(
        F.col("id").alias("idx"),
        F.timestamp_seconds(F.col("id") * 30).cast("timestamp_ntz").alias("window_start"),
        F.array((F.col("id") % 7).cast("double"), (F.col("id") * 0.5).cast("double")).alias("vec"),
    )
    small = sequences.sliding_sequences(vectors, 10, block=12).collect()
    big = sequences.sliding_sequences(vectors, 10, block=4096).collect()
    assert len(small) == 190
    by_idx = {r.idx: r for r in big}
    for r in small:
        assert r.x == by_idx[r.idx].x and r.y == by_idx[r.idx].y
        assert [v[1] for v in r.x] == [(r.idx - 10 + k) * 0.5 for k in range(10)]


def test_train_and_test_equal_the_numbered_split(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        a = login_attempts(spark, folder)
        for fraction in (0.0, 0.8, 1.0):
            numbered = split.temporal_split(a, fraction)
            for part, rows in zip(("train", "test"), split.train_and_test(a, fraction, ["source"])):
                want = {r.attempt_id for r in numbered.where(F.col("split") == part).select("attempt_id").collect()}
                got = [r.attempt_id for r in rows.collect()]
                assert len(got) == len(want) and set(got) == want


def test_splits_at_several_fractions_read_the_places_once(spark, odd_dir, monkeypatch):
    a, read = login_attempts(spark, odd_dir), []
    places = split._places
    monkeypatch.setattr(split, "_places", lambda rows: read.append(rows) or places(rows))
    columns = ["source", "timestamp", "username"]
    parts = split.train_and_test_by_fraction(a, [0.8, 0.0, 0.7, 1.0, 0.8], columns)
    assert len(read) == 1 and set(parts) == {0.0, 0.7, 0.8, 1.0}
    for fraction, found in parts.items():
        for got, want in zip(found, split.train_and_test(a, fraction, columns)):
            assert got.columns == want.columns and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_split_ties_nulls_and_far_times(spark):
    """Rows made up for the test: one source of equal times, one of null and far times, one of a single row."""
    columns = "attempt_id bigint, source string, timestamp timestamp_ntz"
    same, far = datetime(2025, 3, 3, 1), datetime(9999, 12, 31)
    rows = [(i, "tied", same) for i in range(50)] * 2 + [(100, "far", far), (101, "far", None), (102, "far", same), (103, None, far)]
    a = spark.createDataFrame(rows, columns)
    for c in split.ATTEMPT_COLUMNS:
        if c not in a.columns:
            a = a.withColumn(c, F.lit(None).cast("timestamp_ntz" if c == "received_at" else "string"))
    train, test = split.train_and_test(a, 0.8, ["timestamp"])
    assert sorted(r.attempt_id for r in train.collect()) == [*range(40), 100, 102]
    assert sorted(r.attempt_id for r in test.collect()) == [*range(40, 50), 101, 103]
    pos = {r.attempt_id: (r.split, r.pos) for r in split.temporal_split(a, 0.8).select("attempt_id", "split", "pos").collect()}
    assert [pos[i] for i in (0, 49, 102, 100, 101, 103)] == [("train", 0), ("test", 49), ("train", 0), ("train", 1), ("test", 2), ("test", 0)]


def test_ordered_scan_keeps_far_and_null_times(spark):
    from authwatch.operators.scan import ordered_scan

    rows = [("a", 1, datetime(9999, 12, 31, 23, 59, 59, 999999)), ("a", 2, None), ("b", 3, datetime(2025, 3, 3))]
    df = spark.createDataFrame(rows, "k string, v bigint, t timestamp_ntz")
    got = ordered_scan(df, ["k"], [F.col("v").asc()], sums=["v"]).collect()
    assert sorted((r.k, r.v, r.t) for r in got) == rows
    assert {r.v: r.v_cum for r in got} == {1: 1, 2: 3, 3: 3}


def test_deviation_does_not_depend_on_partitioning(spark):
    df = spark.range(5000).select((F.xxhash64("id") % 1000 + 10**6).alias("x"))
    found = {features.standard_stats(df.repartition(n), ["x"]).first().x_sd for n in (1, 3, 7)}
    assert len(found) == 1
    assert abs(found.pop() - df.agg(F.stddev_pop("x")).first()[0]) < 1e-6


def test_feature_plans_do_not_sort_or_use_python(spark, small_dir):
    plan = jobs.ip_feature_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan and "SortMergeJoin" not in plan


def test_split_reads_few_rows_after_the_first_buckets(spark, monkeypatch):
    """Logins made up for the test, ten minutes apart: finding the cut keeps only those of its bucket."""
    kept = []

    def counted(rows, name):
        table = stored(rows, name)
        kept.append((name, table.count()))
        return table

    monkeypatch.setattr(split, "stored", counted)
    logins = spark.range(1000).selectExpr("id attempt_id", "'benign' source", "timestampadd(MINUTE, id * 10, timestamp_ntz'2025-03-03') timestamp")
    cut = split.first_test_rows(logins, 0.8).first()
    places = [rows for name, rows in kept if name == "places"]
    assert cut["cut"]["id"] == 800 and places[0] == 1000 and places[1] < 10
