"""The chronological train/test split, per source, by row count.

Each feed is ordered by time (nulls last, ties by attempt_id) and cut at
``floor(train_fraction * n)`` rows, so the two feeds are cut at different times
and train and test may overlap in time.

Jobs that only need the two parts use :func:`train_and_test`: it finds the first
test row of each source from counts per time bucket and then filters, so the
logins are neither sorted nor gathered by source. :func:`temporal_split` also
numbers the rows. Neither depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authwatch.functions.parsing import ATTEMPTS_CTE_SQL
from authwatch.functions.timefns import micros
from authwatch.schema import ATTEMPT_COLUMNS, LOGIN_FIELDS
from authwatch.session import fresh_path, shuffle_partitions, stored, work_dir

_LONGEST = 2**63 - 1
#: Cuts of the time in microseconds into buckets: 72 minutes, 2 milliseconds, one microsecond.
_TIME_SHIFTS = (32, 11, 0)
_ID_SHIFTS = (42, 21, 0)


def time_order() -> list:
    """Time ascending, nulls last, ties by attempt_id: a total order within a source."""
    return [F.col("timestamp").asc_nulls_last(), F.col("attempt_id").asc()]


def _place() -> Column:
    """:func:`time_order` as one comparable value."""
    return F.struct(
        F.coalesce(micros("timestamp"), F.lit(_LONGEST)).alias("time"),
        F.coalesce("attempt_id", F.lit(-_LONGEST)).alias("id"),
    )


def first_test_rows(attempts: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """``(source, cut)``: the place in time order of each source's first test row.

    Rows are counted per time bucket, and the bucket that holds the cut is
    counted again in smaller ones, until a single row is left of each source.
    """
    return _cuts(_places(attempts), train_fraction)


def _places(attempts: DataFrame) -> DataFrame:
    """``(source, cut)``: the place of each attempt, copies once."""
    return stored(attempts.select("source", _place().alias("cut")).distinct(), "places")


def _cuts(rows: DataFrame, train_fraction: float) -> DataFrame:
    """The first test row of each source among the places ``rows``."""
    within = Window.partitionBy("of")
    rank = None
    for part, shifts in (("time", _TIME_SHIFTS), ("id", _ID_SHIFTS)):
        for shift in shifts:
            # Within the buckets chosen so far, higher bits are equal.
            bucket = F.shiftright(F.col("cut")[part], shift)
            counts = rows.groupBy(F.col("source").alias("of"), bucket.alias("bucket")).agg(F.count("*").alias("n"))
            if rank is None:
                counts = counts.withColumn("rank", F.floor(F.sum("n").over(within) * F.lit(Decimal(str(train_fraction)))).cast("long"))
            else:
                counts = counts.join(F.broadcast(rank), F.col("of").eqNullSafe(F.col("ranked"))).drop("ranked")
            before = F.sum("n").over(within.orderBy("bucket")) - F.col("n")
            chosen = stored(
                counts.withColumn("before", before)
                .where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("n")))
                .select("of", "bucket", "n", (F.col("rank") - F.col("before")).alias("rank")),
                "cut-buckets",
            )
            # One row per source.
            rows = rows.join(F.broadcast(chosen), F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("bucket"))).select("source", "cut")
            if rank is None:
                # The first buckets leave a small part of the rows, so that only two passes read them all.
                rows = stored(rows, "places")
            rank = chosen.select(F.col("of").alias("ranked"), "rank")
            if chosen.where("n > 1").isEmpty():
                return stored(rows, "cuts")
    return stored(rows, "cuts")


def train_and_test(attempts: DataFrame, train_fraction: float = 0.8, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The train and the test rows, each attempt once, with ``attempt_id`` and ``columns`` (all by default)."""
    cuts = first_test_rows(attempts, train_fraction).select(F.col("source").alias("of"), "cut")
    # One row per source; a source without a first test row is all train.
    placed = attempts.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("of")), "left")
    is_test = F.coalesce(_place() >= F.col("cut"), F.lit(False))
    kept = list(dict.fromkeys(["attempt_id", *(columns or ATTEMPT_COLUMNS)]))
    return placed.where(~is_test).select(*kept).distinct(), placed.where(is_test).select(*kept).distinct()


def train_and_test_by_fraction(attempts: DataFrame, fractions: Iterable[float], columns: list[str]) -> dict[float, tuple[DataFrame, DataFrame]]:
    """:func:`train_and_test` for each of several train fractions, from one stored copy of the logins.

    A login that is a test row at one fraction is one at every smaller fraction.
    So the logins are stored by the number of fractions that make them test
    rows, and each part reads only its folders.
    """
    fractions = sorted(set(fractions), reverse=True)
    places = _places(attempts)
    kept = list(dict.fromkeys(["attempt_id", *columns]))
    placed, tests = attempts, F.lit(0)
    for i, fraction in enumerate(fractions):
        # One row per source; a source without a first test row is all train.
        cuts = _cuts(places, fraction).select(F.col("source").alias(f"_of{i}"), F.col("cut").alias(f"_cut{i}"))
        placed = placed.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col(f"_of{i}")), "left")
        tests = tests + F.coalesce(_place() >= F.col(f"_cut{i}"), F.lit(False)).cast("int")
    path = fresh_path(attempts.sparkSession, "logins")
    once = placed.select(*kept, tests.alias("_tests")).distinct()
    once.write.partitionBy("_tests").parquet(path)
    rows = attempts.sparkSession.read.schema(once.schema).parquet(path)
    # The largest fraction comes first and has the fewest test rows.
    least = {fraction: len(fractions) - i for i, fraction in enumerate(fractions)}
    return {x: (rows.where(F.col("_tests") < n).select(*kept), rows.where(F.col("_tests") >= n).select(*kept)) for x, n in least.items()}


def temporal_split(attempts: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Every attempt once, plus ``split`` ('train'/'test') and ``pos`` within its source.

    Rows are sorted over many tasks and numbered within each; the rows of a
    source in earlier tasks are then added, from one count per task and source.
    """
    spark = attempts.sparkSession
    work_dir(spark)  # the checkpoint below needs the shared folder
    # Copies are identical rows, so de-duplicating after the range exchange
    # reuses it instead of shuffling on attempt_id first.
    ordered = (
        attempts.select(*ATTEMPT_COLUMNS)
        .repartitionByRange(shuffle_partitions(spark), "source", *time_order())
        .distinct()
        .sortWithinPartitions("source", *time_order())
    )
    # The checkpoint fixes which task holds which rows.
    numbered = ordered.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")).checkpoint(eager=True)
    counts = numbered.groupBy(F.col("source").alias("_of"), F.col("_task").alias("_in")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    within = Window.partitionBy("_of")
    starts = counts.select(
        "_of", "_in",
        (F.sum("_n").over(within.orderBy("_in")) - F.col("_n") - F.col("_first")).alias("_add"),
        F.floor(F.sum("_n").over(within) * F.lit(Decimal(str(train_fraction)))).cast("long").alias("_cut"),
    )
    # At most one row per task and one more per source.
    joined = numbered.join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("_of")) & (F.col("_task") == F.col("_in")))
    pos = F.col("_at") + F.col("_add")
    return joined.select(*ATTEMPT_COLUMNS, F.when(pos < F.col("_cut"), "train").otherwise("test").alias("split"), pos.alias("pos"))


def split_sql(train_fraction: float = 0.8) -> str:
    """Reference SQL of :func:`temporal_split` (DuckDB)."""
    return f"""
{ATTEMPTS_CTE_SQL}, r AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY timestamp ASC NULLS LAST, attempt_id) - 1 AS pos,
         count(*) OVER (PARTITION BY source) AS n
  FROM a
)
SELECT attempt_id, source, timestamp, username, location, ip_address, port, protocol, login_status, received_at,
       CASE WHEN pos < floor(n * {float(train_fraction)}) THEN 'train' ELSE 'test' END AS split, pos
FROM r"""


SPLIT_TRAIN_TEST_SQL = split_sql(0.8)


def write_split_csv(split: DataFrame, folder: str) -> dict:
    """Write ``train`` and ``test`` as headed CSV in ascending time order.

    Times keep six fractional digits, embedded quotes are doubled and
    surrounding blanks are kept (the CSV writer trims them by default), so the
    files read back to the same rows. Returns the two output paths.
    """
    paths = {}
    for part in ("train", "test"):
        path = f"{folder.rstrip('/')}/{part}_logs"
        (
            split.where(F.col("split") == part)
            .orderBy(*time_order())
            .select(*LOGIN_FIELDS)
            .write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(path)
        )
        paths[part] = path
    return paths
