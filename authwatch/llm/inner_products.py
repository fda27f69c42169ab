"""Exact search for the vectors with the largest inner products.

Vectors are searched in shards, the batches that a task reads. A shard becomes a
ball tree: each node knows the centre c and the radius r of its vectors, so that
no inner product of a query q with one of them exceeds q * c + |q| * r. Queries
descend together, each into the child with the higher bound first, and leave out
every node whose bound lies below the score of their current last place. That
score is shared: it starts from the queries' products with each other, goes to
all tasks with the queries, and rises from shard to shard.

Components become integers, floor(scale * x), so that equal products tie exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.operators.topk import top_k_per_group
from authwatch.sources.tables import read_table

#: Queries searched in one pass over the vectors; they are sent to every task.
QUERY_BLOCK = 8192
LEAF_ROWS = 128
#: Below every score; its negative fits 64 bits as well.
_LOWEST = -np.iinfo(np.int64).max


def integer_rows(column: pa.Array, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each vector length the places and the integer forms of the usable vectors."""
    column = column.cast(pa.list_(pa.float64()))
    usable = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.take(pa.array(usable))
    lengths, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    starts, found = np.cumsum(lengths) - lengths, {}
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        with np.errstate(over="ignore", invalid="ignore"):
            rows = np.floor(scale * flat[starts[at][:, None] + np.arange(length)].reshape(len(at), length))
        finite = np.isfinite(rows).all(axis=1)
        if finite.any():
            found[length] = usable[at[finite]], rows[finite]
    return found


def exact_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; those beyond 64 bits are set to the nearest 64-bit number."""
    if np.abs(queries).sum(axis=1).max() * np.abs(rows).max(initial=0) < 2**53:
        return (queries @ rows.T).astype(np.int64)
    as_int = np.frompyfunc(int, 1, 1)
    return np.clip(as_int(queries) @ as_int(rows).T, _LOWEST + 1, np.iinfo(np.int64).max).astype(np.int64)


class BallTree:
    """Nested balls around the rows of one shard, split at the median along the widest direction."""

    def __init__(self, rows: np.ndarray):
        self.centres, self.radii, self.children, self.members = [], [], [], []
        self._add(rows, np.arange(len(rows)))
        self.centres, self.radii = np.stack(self.centres), np.array(self.radii)

    def _add(self, rows: np.ndarray, at: np.ndarray) -> int:
        node, inside = len(self.radii), rows[at]
        centre = inside.mean(axis=0)
        away = np.sqrt(((inside - centre) ** 2).sum(axis=1))
        self.centres.append(centre)
        self.radii.append(away.max())
        self.children.append(None)
        self.members.append(at)
        if len(at) > LEAF_ROWS and away.max() > 0:
            far = inside[away.argmax()]
            other = inside[((inside - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(inside @ (other - far), kind="stable")
            half = len(at) // 2
            self.children[node] = self._add(rows, at[order[:half]]), self._add(rows, at[order[half:]])
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no inner product in the node exceeds."""
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        reach = lengths * (np.sqrt((self.centres**2).sum(axis=1)) + self.radii)
        return queries @ self.centres.T + lengths * self.radii + 1e-9 * reach + 1e-6


class Ranking:
    """The best scores of each query so far, equal ones by id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries = ids, queries
        self.scores, self.ids = np.full((len(ids), k), _LOWEST), np.zeros((len(ids), k), np.int64)
        self.last = np.full(len(ids), _LOWEST)

    def take(self, at: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Compare the queries ``at`` with ``rows``."""
        scores = exact_products(self.queries[at], rows)
        scores[self.own[at][:, None] == ids] = _LOWEST
        better = (scores >= np.maximum(self.last[at], _LOWEST + 1)[:, None]).any(axis=1)
        at, scores = at[better], scores[better]
        if len(at):
            scores = np.concatenate([self.scores[at], scores], axis=1)
            ids = np.concatenate([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))], axis=1)
            best = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
            self.scores[at], self.ids[at] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
            self.last[at] = np.maximum(self.last[at], self.scores[at, -1])

    def search(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in the rows of a shard, without those that cannot reach a query's last place."""
        tree = BallTree(rows)
        bounds = tree.bounds(self.queries)

        def visit(node: int, at: np.ndarray) -> None:
            at = at[bounds[at, node] >= self.last[at]]
            if not len(at):
                return
            if tree.children[node] is None:
                self.take(at, ids[tree.members[node]], rows[tree.members[node]])
                return
            left, right = tree.children[node]
            leftward = bounds[at, left] >= bounds[at, right]
            for near, far, some in ((left, right, at[leftward]), (right, left, at[~leftward])):
                visit(near, some)
                visit(far, some)

        visit(0, np.arange(len(self.own)))


def _searcher(held, k: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = {}
        for length, (ids, queries, last) in held.value.items():
            rankings[length] = Ranking(ids, queries, k)
            rankings[length].last = last.copy()
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for length, (places, rows) in integer_rows(batch.column("vector"), scale).items():
                if length in rankings:
                    rankings[length].search(ids[places], rows)
        for ranking in rankings.values():
            query, place = np.nonzero((ranking.scores > _LOWEST) & (ranking.scores >= ranking.last[:, None]))
            yield pa.record_batch({"query_id": pa.array(ranking.own[query]), "vec_id": pa.array(ranking.ids[query, place]), "score": pa.array(ranking.scores[query, place])})

    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products, as ``(query_id, rank, vec_id, score)``.

    ``is_query`` marks the rows of ``vectors`` that are queries; all rows are
    candidates, but for those with the query's own id. Equal scores rank by id. Only
    vectors of one length are compared. A row takes no part if its id or vector
    is null or a component is null or not finite, also after scaling. Repeated
    rows are candidates each; a repeated query counts once. Other columns aren't read.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    column = F.col(vector_col).cast("array<double>").alias("vector")
    candidates = rows.select(F.col(id_col).cast("long").alias("id"), column)
    queries = staged(rows.where(is_query).select(F.col(id_col).cast("long").alias("id"), column).dropDuplicates(["id"]), "queries")

    found, waiting = [], queries.toLocalIterator()
    while block := list(islice(waiting, QUERY_BLOCK)):
        ids, sent = np.array([row["id"] for row in block]), {}
        for length, (places, numbers) in integer_rows(pa.array([row["vector"] for row in block], pa.list_(pa.float64())), scale).items():
            among = Ranking(ids[places], numbers, k)
            among.search(ids[places], numbers)
            sent[length] = ids[places], numbers, among.last
        held = spark.sparkContext.broadcast(sent)
        found.append(staged(candidates.mapInArrow(_searcher(held, k, scale), "query_id long, vec_id long, score long"), "products"))
        held.unpersist()
    best = found[0] if found else spark.createDataFrame([], "query_id long, vec_id long, score long")
    for part in found[1:]:
        best = best.unionAll(part)
    ranked = top_k_per_group(best, ["query_id"], [F.col("score").desc(), F.col("vec_id").asc()], k, "vec_id")
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector of ``embeddings``."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
