"""Window features with those of the hour before, so that slow attacks stand out.

An attack of one try every few minutes leaves no trace in a single window. Its
failures add up over an hour, which the means of the windows before show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authwatch.schema import WINDOW_FEATURES


def with_past_means(series: DataFrame, back: int = 120, features: list[str] = WINDOW_FEATURES, block: int = 4096) -> DataFrame:
    """``series`` with ``<feature>_past``, the mean over the up to ``back`` windows directly before, and ``past_failures``, their sum of failures.

    The first window has no past, which gives 0. The series is cut into blocks by
    ``idx``, and each block gets the last ``back`` windows of the one before it, so
    no task holds the whole series.
    """
    size = max(int(block), int(back))
    own = series.withColumns({"_block": F.floor(F.col("idx") / size), "_own": F.lit(True)})
    edge = series.where(F.pmod("idx", F.lit(size)) >= size - int(back)).withColumns({"_block": F.floor(F.col("idx") / size) + 1, "_own": F.lit(False)})
    before = Window.partitionBy("_block").orderBy("idx").rowsBetween(-int(back), -1)
    means = {f"{c}_past": F.coalesce(F.avg(c).over(before), F.lit(0.0)) for c in features}
    failures = F.coalesce(F.sum("failed_attempts").over(before), F.lit(0)).cast("bigint")
    return own.unionByName(edge).withColumns(means | {"past_failures": failures}).where("_own").drop("_block", "_own")
