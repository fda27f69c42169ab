"""Boilerplate lines: lines that stand on many pages of one site.

Menus, notices and footers repeat within a site but differ between sites. So a
line is judged by its site alone: the pages that hold it, divided by all pages
of the site. Exact copies of a page count as one page on both sides. Some of
these lines stand on every page and others on few, so a hundredth is enough; in
small sites a least number of pages keeps lines that recur by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.sources.tables import read_table


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_id(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: Column, text_col: str = "text", ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``(site, lines)``: hashes of the lines on more than ``ratio`` of a site's pages, and on ``min_pages`` at least.

    A site has at most (lines of a mean page) / ``ratio`` of them.
    """
    pages = docs.where(F.col(text_col).isNotNull()).select(site.alias("site"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"))
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", "page", F.explode(F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda line: F.trim(line) != ""), _line_id))).alias("line"))
    held = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    frequent = held.join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of"))).where(F.col("n") > F.lit(ratio) * F.col("pages"))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, site: Column, text_col: str = "text", ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Remove boilerplate lines from every text; all rows stay.

    A page that has nothing but boilerplate stays whole, so that no text is lost
    altogether.

    Returns the columns of ``docs`` with new texts, and ``lines_dropped``, which
    replaces a column of that name. Lines are compared without surrounding
    blanks, and blank lines stay. A null text stays null; rows without a site
    form a site of their own; repeated rows get the same text.
    """
    # A written table's size is known: a short one is broadcast, and the texts of a large site stay spread out.
    frequent = staged(boilerplate_lines(docs, site, text_col, ratio, min_pages), "boilerplate").select(F.col("site").alias("of"), F.col("lines").alias("drop"))
    columns = [c for c in docs.columns if c != "lines_dropped"]
    packed = docs.select(F.struct(*columns).alias("row"), site.alias("site"), F.col(text_col).alias("text"))
    joined = packed.join(frequent, F.col("site").eqNullSafe(F.col("of")), "left")
    # A site can have thousands of such lines, and a page only few of them.
    own = joined.withColumn("own", F.array_intersect(F.transform(_lines(F.col("text")), _line_id), "drop"))
    rest = F.when(F.col("drop").isNull(), _lines(F.col("text"))).otherwise(F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("own", _line_id(line))))
    cut = own.withColumn("rest", rest).withColumn("cut", F.array_join("rest", "\n"))
    good = F.exists("rest", lambda line: F.trim(line) != "")
    dropped = F.when(good, F.size(_lines(F.col("text"))) - F.size("rest")).otherwise(0)
    kept = [F.when(good, F.col("cut")).otherwise(F.col("text")).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns]
    return cut.select(*kept, dropped.alias("lines_dropped"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the lines that repeat across their source."""
    return drop_boilerplate(read_table(spark, folder, "documents"), F.col("source"))
