"""Groups of failure bursts that behave alike, found by k-means.

A burst counts by how many attempts it has, how long it lasts and how many names
and protocols it tries, each as ln(1 + x) and standardised. Starting means are
drawn by k-means++: a burst far from the means so far is likelier to be next.
Every step is one aggregation that returns a row per group, so bursts never leave
the executors. Sums are decimals and draws are hashes, hence the groups do not
depend on how the bursts are partitioned.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.hashrand import exponential
from authwatch.functions.timefns import micros, seconds_between
from authwatch.session import stored

VALUES = ["attempts", "duration_s", "distinct_usernames", "distinct_protocols"]
_LOGS = [f"_{c}" for c in VALUES]


def _statistics(rows: DataFrame) -> tuple[int, list[float], list[float]]:
    """Number of bursts, and mean and population deviation of each logarithm, from exact sums."""
    squares = [F.sum((F.col(c) * F.col(c)).cast("decimal(28,18)")) for c in _LOGS]
    n, *sums = rows.agg(F.count(F.lit(1)), *[F.sum(c) for c in _LOGS], *squares).first()
    if not n:
        return 0, [0.0] * len(_LOGS), [0.0] * len(_LOGS)
    means = [Fraction(s) / n for s in sums[: len(_LOGS)]]
    return n, [float(m) for m in means], [float(Fraction(q) / n - m * m) ** 0.5 for q, m in zip(sums[len(_LOGS):], means)]


def _distance(mean: list[float], sds: list[float]) -> Column:
    """Squared distance of a burst from ``mean`` over the standardised values."""
    parts = [F.pow((F.col(c).cast("double") - F.lit(m)) / F.lit(sd), F.lit(2.0)) for c, m, sd in zip(_LOGS, mean, sds) if sd]
    return sum(parts, F.lit(0.0))


def _nearest(means: list[list[float]], sds: list[float]) -> Column:
    """Number, from 1, of the nearest mean; of equally near ones the first."""
    distances = F.array(*[_distance(m, sds) for m in means])
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _starting_means(rows: DataFrame, sds: list[float], k: int, seed: int) -> list[list[float]]:
    """Up to ``k`` different bursts; fewer only if no more combinations of values exist."""
    means: list[list[float]] = []
    while len(means) < k:
        far = F.least(*[_distance(m, sds) for m in means], F.lit(float("inf"))) if means else F.lit(1.0)
        draw = exponential(1.0, seed, f"mean-{len(means)}", F.col("ip_address"), micros("burst_start")) / far
        best = rows.where(far > 0).agg(F.min(F.struct(draw.alias("draw"), *_LOGS)).alias("b")).first().b
        if best is None:
            break
        means.append([float(best[c]) for c in _LOGS])
    return means


def _settled_means(rows: DataFrame, n: int, means: list[list[float]], sds: list[float], unsettled: float) -> tuple[list, list]:
    """The means that give the final groups, and the means of those groups."""
    before = None
    while True:
        group = _nearest(means, sds)
        moved = F.lit(True) if before is None else group != _nearest(before, sds)
        own = F.least(*[_distance(m, sds) for m in means], F.lit(float("inf")))
        found = rows.select(*_LOGS, group.alias("g"), moved.alias("moved"), own.alias("own")).groupBy("g").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("moved").alias("moved"), F.max(F.struct("own", *_LOGS)).alias("farthest"), *[F.sum(c).alias(c) for c in _LOGS]
        ).collect()
        if before is not None and sum(r.moved for r in found) <= unsettled * n:
            return before, means
        before, new = means, {r.g: [float(Fraction(r[c]) / r.n) for c in _LOGS] for r in found}
        lost = [g for g in range(1, len(means) + 1) if g not in new]
        if lost:
            # A group that lost all its bursts starts anew at the burst that fits its own group worst.
            worst = max(found, key=lambda r: tuple(r.farthest)).farthest
            new[lost[0]] = [float(worst[c]) for c in _LOGS]
            new |= {g: means[g - 1] for g in lost[1:]}
            before = None
        means = [new[g] for g in range(1, len(means) + 1)]


def group_bursts(bursts: DataFrame, model_dir: str, k: int = 4, seed: int = 42, unsettled: float = 0.0005) -> DataFrame:
    """Give each burst the number of its group, 1 to ``k``.

    Steps repeat until at most the share ``unsettled`` of the bursts would still
    change groups. The standardised means of the groups are saved below ``model_dir``
    as ``means``, the mean and deviation of each logarithm as ``scaler``.
    """
    spark = bursts.sparkSession
    rows = bursts.withColumn("duration_s", seconds_between("burst_end", "burst_start"))
    logs = {f"_{c}": F.round(F.log1p(c), 9).cast("decimal(14,9)") for c in VALUES}
    rows = stored(rows.select("ip_address", "burst_start", *VALUES).withColumns(logs), "bursts")
    n, centre, sds = _statistics(rows)
    if not n:
        return rows.select("ip_address", "burst_start", *VALUES, F.lit(1).alias("pattern"))
    dividing, means = _settled_means(rows, n, _starting_means(rows, sds, k, seed), sds, unsettled)
    scaled = [(g, *[(x - m) / sd if sd else 0.0 for x, m, sd in zip(mean, centre, sds)]) for g, mean in enumerate(means, 1)]
    spark.createDataFrame(scaled, "pattern int, " + ", ".join(f"{c} double" for c in VALUES)).write.mode("overwrite").parquet(f"{model_dir}/means")
    names = ", ".join(f"{c}_{s} double" for s in ("mean", "sd") for c in VALUES)
    spark.createDataFrame([(*centre, *sds)], names).write.mode("overwrite").parquet(f"{model_dir}/scaler")
    return rows.select("ip_address", "burst_start", *VALUES, _nearest(dividing, sds).alias("pattern"))
