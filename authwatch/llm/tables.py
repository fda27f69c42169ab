"""Intermediate tables in the shared work folder, and components over links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the written table.

    The plan behind ``df`` runs once, and a lost executor costs no more than
    reading the table again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_rows_at_a_time(spark: SparkSession) -> None:
    """Texts may be long, so Python workers get fewer of them at once from now on; this bounds their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph, as ``(node, component)``.

    Every node moves to its smallest neighbour, and the links move along, until
    no link joins two different nodes. Nodes should be hashes: in random order,
    each step leaves only a fraction of the nodes, whatever the graph's shape.
    The component is one of its nodes. Nodes without links don't appear; nulls
    and links of a node with itself are ignored.
    """
    edges = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    moves: list[DataFrame] = []
    while True:
        edges = staged(edges, "links")
        if edges.isEmpty():
            break
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = staged(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to")), "moves")
        moves.append(move)
        first = move.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        second = move.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        edges = (
            edges.join(first, "a").join(second, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1].select("node", F.col("to").alias("component"))
    for move in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("to"), "component")
        found = move.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return staged(found, "components")
