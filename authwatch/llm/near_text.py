"""Near-duplicate documents: MinHash signatures joined by multi-index Hamming search.

A document is the set of its shingles (runs of words). Its signature holds
``CHUNKS * CHUNK`` MinHash values of ``VALUE_BITS`` bits. Two signatures that
differ in at most ``2 * CHUNKS - 1`` values have, by the pigeonhole principle, a
chunk with at most one differing value. Each chunk is therefore indexed once for
each value left out: documents with such a chunk in common meet in a bucket.
At a similarity of 0.8, 99.99 % of pairs meet; at 0.85, all but one in a million.

Documents with equal sets form a class, and only classes are compared. Every
bucket sends its classes to its hub, the class that shares most buckets, so
that the classes around one text gather in one group instead of forty. Groups
are compared in blocks of bounded size on full sets, and a block returns only
the links that join classes not yet joined in it. No list of all pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import linked_components, staged
from authwatch.sources.tables import read_table

CHUNKS, CHUNK, VALUE_BITS = 8, 5, 14
#: Shingles in one side of a block; it bounds the memory of a comparing task.
BLOCK_SHINGLES = 250_000

_DRAWS = np.random.default_rng(20240229).integers(0, 2**63, (3, CHUNKS * CHUNK), dtype=np.uint64)


def shingle_hashes(text: bytes | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z count as lower case; words end at ASCII white space. A text with fewer
    than ``words`` words is one shingle; without any, the set is empty.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(found) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signature(shingles: np.ndarray) -> np.ndarray:
    """``CHUNKS * CHUNK`` MinHash values of a non-empty set, each cut to ``VALUE_BITS`` bits."""
    factors, offsets, turns = _DRAWS[0] | np.uint64(1), _DRAWS[1], _DRAWS[2] | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        part = shingles[start : start + 2048]
        np.minimum(least, (part * factors[:, None] + offsets[:, None]).min(axis=1), out=least)
    return (least * turns) >> np.uint64(64 - VALUE_BITS)


def bucket_keys(values: np.ndarray) -> np.ndarray:
    """A key for each chunk and each value left out of it: its place, then the remaining values."""
    chunks = values.reshape(CHUNKS, CHUNK)
    keys = np.arange(CHUNKS * CHUNK, dtype=np.uint64).reshape(CHUNKS, CHUNK)
    for left_out in range(CHUNK):
        for i in range(CHUNK):
            if i != left_out:
                keys[:, left_out] = (keys[:, left_out] << np.uint64(VALUE_BITS)) | chunks[:, i]
    return keys.ravel().view(np.int64)


def _sketches(words: int):
    schema = pa.schema([("id", pa.int64()), ("text_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sizes, sets, keys = [], [], []
                for key, text in zip(part.column("id"), part.column("text").cast(pa.binary()), strict=True):
                    shingles = shingle_hashes(text.as_py(), words)
                    sizes.append(len(shingles))
                    comparable = len(shingles) and key.is_valid
                    sets.append(set_digest(shingles) if comparable else None)
                    keys.append(bucket_keys(signature(shingles)) if comparable else None)
                yield pa.record_batch([part.column("id"), part.column("text_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    return run


def _links(percent: int):
    """Compares the sets within a block, or across two blocks, and returns links that span what they join."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_pylist()
        columns = table.column("shingles").combine_chunks()
        sizes = columns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        _, flat = np.unique(columns.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        side = table.column("block").to_numpy()
        across = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        label, out = np.arange(len(ids)), []
        marked = np.zeros(int(flat.max()) + 1, np.int64)
        rest = np.ones(len(ids), bool)
        hub = table.column("hub")[0].as_py()
        for x in sorted(range(len(ids)), key=lambda k: ids[k] != hub):
            rest[x] = False
            near = rest & (label != label[x]) & (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x]))
            if across:
                near &= side != side[x]
            others = np.flatnonzero(near)
            if not len(others):
                continue
            mine = flat[starts[x] : starts[x + 1]]
            marked[mine] = 1
            lengths = sizes[others]
            begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            places = np.arange(int(lengths.sum())) + np.repeat(starts[others] - begins, lengths)
            shared = np.add.reduceat(marked[flat[places]], begins)
            marked[mine] = 0
            for y in others[100 * shared >= percent * (sizes[x] + lengths - shared)]:
                if label[y] != label[x]:
                    label[label == label[y]] = label[x]
                    out.append((ids[x], ids[y]))
        return pa.table({"a": pa.array([a for a, _ in out], pa.binary()), "b": pa.array([b for _, b in out], pa.binary())}, schema=schema)

    return run


def _sets(words: int):
    schema = pa.schema([("set_id", pa.binary()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingle_hashes(text.as_py(), words) for text in part.column("text").cast(pa.binary())]
                # An id may stand for several texts; only the one that made the class has its digest.
                same = [(key, shingles.view(np.int64)) for key, shingles in zip(part.column("set_id").to_pylist(), sets, strict=True) if set_digest(shingles) == key]
                yield pa.record_batch([pa.array([k for k, _ in same], pa.binary()), pa.array([x for _, x in same], pa.list_(pa.int64()))], schema=schema)

    return run


def _components(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``(id, text_id, n_shingles, component_id, kept)`` for each row of ``docs``."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("text"))
    rows = staged(texts.mapInArrow(_sketches(words), "id long, text_id long, n_shingles long, set_id binary, keys array<long>"), "sketches")
    classes = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first_id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size"))

    # Buckets of two classes or more, then the hub of each.
    slots = classes.select("set_id", "size", F.explode("keys").alias("key"))
    shared = slots.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = staged(slots.join(shared, "key"), "buckets")
    ranks = met.groupBy("set_id").agg(F.sum("n").alias("rank"))
    hubs = met.join(ranks, "set_id").groupBy("key").agg(F.max(F.struct("rank", "set_id")).alias("hub")).select("key", F.col("hub.set_id").alias("hub"))
    members = staged(met.join(hubs, "key").select("hub", "set_id", "size").distinct(), "groups")

    # Large groups are cut into blocks; each pair of blocks is a task's work.
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "hub")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("hub", "set_id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    # Full sets are made again, only for classes that met another, from the first document of each.
    wanted = members.select("set_id").distinct().join(classes.select("set_id", F.col("first_id").alias("id")), "set_id")
    sets = staged(
        texts.join(wanted, "id").select("set_id", "text").mapInArrow(_sets(words), "set_id binary, shingles array<long>").dropDuplicates(["set_id"]),
        "sets",
    )
    links = dealt.join(sets, "set_id").groupBy("hub", "i", "j").applyInArrow(_links(percent), "a binary, b binary")

    # A class without links is a component of its own.
    found = linked_components(links, "a", "b").withColumnRenamed("node", "set_id")
    placed = classes.select("set_id", "first_id").join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(named, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "text_id", "n_shingles", "set_id").join(placed, "set_id", "left").select(
        "id", "text_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` % or more.

    Returns a row for each row of ``docs``: the id, ``n_shingles`` (size of its
    set), ``component_id`` (the smallest id that links reach, its own included)
    and ``kept`` (whether it is that one). Links are confirmed on full sets.
    Null, empty and blank texts have no shingles and link with nothing, and nor do
    rows without an id, which are kept with a null component. Rows that repeat
    an id are each compared by their own text. Other columns are not read.
    """
    found = _components(docs, id_col, text_col, words, percent)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group that ``near_duplicates`` finds, the one with the smallest id.

    Of rows alike in id and text one stays.
    """
    kept = _components(docs, id_col, text_col, words, percent).where("kept").select("id", "text_id")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("own_id"), F.xxhash64(text_col).alias("own_text"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_text") == F.col("text_id"))
    return packed.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_text"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` that share 85 % or more of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
