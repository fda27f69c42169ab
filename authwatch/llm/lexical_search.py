"""Ranked lexical search that reads impact-sorted lists no further than needed.

A document scores, for each term of a query, the term's weight times a factor that
grows with its count in the document and falls with the document's length.
Each shard of documents lists its documents for every query term, highest factor
first. The lists of a query are read in step from the top, without looking
anything up (the NRA method). What was read of a document gives its lowest possible
score; the places reached in the lists it hasn't appeared in give its highest.
Reading ends when no document that could still take a place has an open score.

Each document is in one shard, so the best of all shards are the best overall. A
task goes on with the last place's score from shard to shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.operators.topk import top_k_per_group
from authwatch.sources.tables import read_table

#: Terms of the queries searched in one pass over the documents; they are sent to every task.
BLOCK_TERMS = 100_000
#: Documents and bytes of text in a shard.
SHARD_ROWS, SHARD_BYTES = 4000, 16_000_000
#: List entries read in the first step; each step reads twice as many as the one before.
FIRST_STEP = 64

_KEPT = (ascii_lowercase + digits).encode()
_FOLD = bytes(c if c > 127 or c in _KEPT else ord(chr(c).lower()) if chr(c) in ascii_uppercase else 32 for c in range(256))


def split_terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, A-Z in lower case."""
    return text.translate(_FOLD).split()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and terms of the documents, some thousand at a time."""
    ids, terms, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            data = text.as_py()
            ids.append(key)
            terms.append(split_terms(data))
            size += len(data)
            if len(ids) == SHARD_ROWS or size >= SHARD_BYTES:
                yield ids, terms
                ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def _counter(held):
    """Counts documents, terms, and the documents that hold each query term; the term '' stands for totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, holding, documents, total = held.value, Counter(), 0, 0
        for _, shard in _shards(batches):
            for terms in shard:
                documents += bool(terms)
                total += len(terms)
                holding.update(wanted.intersection(terms))
        names = [b"", *holding]
        yield pa.record_batch({"term": pa.array(names, pa.binary()), "documents": pa.array([documents, *holding.values()], pa.int64()), "terms": pa.array([total] + [0] * len(holding), pa.int64())})

    return run


def read_in_step(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best ``k`` and score ``least`` or more, with their final scores.

    Each list holds documents and their impacts, highest first.
    """
    lowest = np.zeros(documents, np.int64)
    unread = np.ones((len(lists), documents), bool)
    at, step = 0, FIRST_STEP
    while True:
        for i, (docs, impacts) in enumerate(lists):
            part = docs[at : at + step]
            lowest[part] += impacts[at : at + step]
            unread[i, part] = False
        at, step = at + step, 2 * step
        # What a document can still get from a list that it hasn't appeared in.
        ahead = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], np.int64)
        if documents > k:
            least = max(least, int(np.partition(lowest, documents - k)[documents - k]))
        open_part = ahead @ unread
        if not ((open_part > 0) & (lowest + open_part >= least)).any():
            found = np.flatnonzero((lowest >= max(least, 1)) & (open_part == 0))
            return found, lowest[found]


def _searcher(held, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries, documents, total = held.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for ids, shard in _shards(batches):
            keys, factors, holders = [], [], []
            for row, terms in enumerate(shard):
                if not terms or ids[row] is None:
                    continue
                known = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
                found, counts = np.unique(known[known >= 0], return_counts=True)
                length = 75 + 25 * len(terms) * documents // total
                keys.append(found)
                factors.append(1_000_000_000 * counts // (1000 * counts + 12 * length))
                holders.append(np.full(len(found), row))
            if not keys:
                continue
            key, factor, holder = map(np.concatenate, (keys, factors, holders))
            order = np.lexsort((-factor, key))
            key, factor, holder = key[order], factor[order], holder[order]
            starts = np.searchsorted(key, np.arange(len(vocabulary) + 1))
            for best_here, (_, terms) in zip(best, queries, strict=True):
                lists = [(holder[starts[t] : starts[t + 1]], weight * factor[starts[t] : starts[t + 1]]) for t, weight in terms if starts[t] < starts[t + 1]]
                if lists:
                    last = -best_here[-1][0] if len(best_here) == k else 1
                    rows, scores = read_in_step(lists, len(ids), k, last)
                    best_here += [(-score, ids[row]) for row, score in zip(rows.tolist(), scores.tolist(), strict=True)]
                    best_here.sort()
                    del best_here[k:]
        out = [(item, doc, -score) for (item, _), rows in zip(queries, best, strict=True) for score, doc in rows]
        item, doc, score = zip(*out) if out else ((), (), ())
        yield pa.record_batch({"item": pa.array(item, pa.int64()), "doc_id": pa.array(doc, pa.int64()), "score": pa.array(score, pa.int64())})

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Items and the counts of their terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = Counter(split_terms(row["text"].encode()))
        block.append((row["item"], terms))
        size += len(terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item, as ``(item_id, rank, doc_id, score)``, equal scores by id.

    A document that shares no term with an item, or only terms that nearly all
    documents hold, scores 0 and isn't returned. Null texts have no terms. Rows of
    ``docs`` without an id count in the statistics but aren't returned; rows that
    repeat an id are ranked each. Equal rows of ``items`` count as one. Other columns aren't read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    asked = items.select(F.col(item_col).alias("item_id"), F.col(query_col).alias("text")).where("text is not null").distinct()
    asked = staged(asked.select("*", F.monotonically_increasing_id().alias("item")), "items")
    found = []
    for block in _blocks(asked.select("item", "text")):
        vocabulary = {term: i for i, term in enumerate(sorted({term for _, terms in block for term in terms}))}
        wanted = spark.sparkContext.broadcast(frozenset(vocabulary))
        counted = texts.mapInArrow(_counter(wanted), "term binary, documents long, terms long")
        holding = {bytes(row["term"]): row for row in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
        if not holding or not holding[b""]["terms"]:
            continue
        documents, total = holding[b""]["documents"], holding[b""]["terms"]
        weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term]["documents"] + 1))) for term in vocabulary if term in holding}
        queries = [(item, [(vocabulary[term], n * weights[term]) for term, n in terms.items() if weights.get(term)]) for item, terms in block]
        held = spark.sparkContext.broadcast((vocabulary, queries, documents, total))
        found.append(staged(texts.mapInArrow(_searcher(held, k), "item long, doc_id long, score long"), "matches"))
    best = found[0] if found else spark.createDataFrame([], "item long, doc_id long, score long")
    for part in found[1:]:
        best = best.unionAll(part)
    ranked = top_k_per_group(best, ["item"], [F.col("score").desc(), F.col("doc_id").asc()], k, "doc_id")
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each item of ``benchmark`` best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
