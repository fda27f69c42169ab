"""Mixing sources to target weights by Poisson replication.

Each source has a target rate: the mean number of times that one of its
documents should appear. A hash of the document draws a number from 0 to 1, and
the Poisson distribution with that mean, inverted there, gives the document's
count. So every document decides alone and alike on each run, while the
sources' totals meet the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.sources.tables import read_table

SEED = 17
#: Means above this are drawn as a sum of smaller ones, so that tables of the distribution stay short.
LARGEST_MEAN = 50.0


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, 2 ... until the rest is below the precision of a double."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")), first, add)["sums"]


def source_rates(docs: DataFrame, source_col: str, weights: dict[str, float] | None, flatten: float, total: float) -> DataFrame:
    """``(source, rate)``: the mean number of copies of a document of each source."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights can't be negative")
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "given string, weight double")
        weighted = counts.join(given, F.col("source").cast("string").eqNullSafe(F.col("given")), "left").fillna(0.0, ["weight"])
    sums = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    return weighted.crossJoin(F.broadcast(sums)).select("source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_n") * F.lit(total), F.col("all_weight") * F.col("n")), F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    total: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Repeat or thin documents until sources have their target weights, in random order.

    ``weights`` gives the share of each source in the output, in any unit; a
    source that it lacks is left out. Without it, a source of n documents weighs
    ``n ** flatten``: 1 keeps the sources as they are, 0 makes them equal. The
    output has about ``total`` times as many rows as the input.

    Returns the columns of ``docs`` and ``copy`` (1, 2 ... for the copies of a
    document), which replaces a column of that name. Rows without a source are a
    source of their own, weighed under the key None. Rows alike in id and source
    get equal counts.
    """
    rates = staged(source_rates(docs, source_col, weights, flatten, total), "rates")
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    # A written table's size is known: a short one is broadcast, and no source gathers in one task.
    laws = staged(rates.where("rate > 0").select("source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("law")), "laws")

    packed = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"))

    def draw(part: Column) -> Column:
        at = _uniform(F.lit(seed), F.col("source"), F.col("id"), part)
        return F.size(F.filter("law", lambda below: below <= at))

    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda sum_, part: sum_ + draw(part))
    copies = (
        packed.join(laws.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("count", count)
        .where("count > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
        .select("row", "copy", F.xxhash64(F.lit(seed), F.lit("order"), "id", "copy", "source").alias("order"))
    )
    return copies.repartition("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with each source weighed by the square root of its size, shuffled."""
    return mix_sources(read_table(spark, folder, "documents"))
