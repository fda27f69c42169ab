"""Near-duplicate embeddings: balanced binary codes searched through multi-index Hamming tables.

Iterative quantisation turns the vectors so that the signs of their coordinates
describe them well, which gives one bit a coordinate. The bits are cut into
chunks, and each chunk is an index of its own: two vectors are compared if they
differ in at most one bit of any chunk. Pairs that meet are compared by their
original vectors.

Chunks grow with the logarithm of the number of vectors, so that a chunk's
value stays selective, and there are as many of them as it takes for
``MISSED`` of the pairs at the least cosine never to meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import linked_components, staged
from authwatch.sources.tables import read_table

#: Vectors from which the rotations are learned; all vectors are indexed.
FIT_ROWS = 10_000
#: Lengths with fewer vectors among those take random rotations.
FIT_ROWS_OF_A_LENGTH = 250
#: Share of pairs at the least cosine that the tables may miss by design, and when measured with the learned rotations.
MISSED, MISSED_MEASURED = 0.0002, 0.01


@dataclass(frozen=True)
class Tables:
    """``count`` chunks of ``bits`` bits, packed into 64-bit words."""

    count: int
    bits: int

    @property
    def in_word(self) -> int:
        return 64 // self.bits

    @property
    def words(self) -> int:
        return -(-self.count // self.in_word)

    def pack(self, signs: np.ndarray) -> np.ndarray:
        """The words of each row of ``count * bits`` signs."""
        chunks = signs.reshape(len(signs), self.count, self.bits) @ (1 << np.arange(self.bits, dtype=np.uint64))
        words = np.zeros((len(signs), self.words), np.uint64)
        for table in range(self.count):
            word, place = divmod(table, self.in_word)
            words[:, word] |= chunks[:, table] << np.uint64(place * self.bits)
        return words.view(np.int64)

    def chunk(self, words: list[Column], table: int) -> Column:
        word, place = divmod(table, self.in_word)
        return F.shiftrightunsigned(words[word], place * self.bits).bitwiseAND(F.lit(2**self.bits - 1).cast("long"))


def tables_for(rows: int, cosine: float) -> Tables:
    """Chunks long enough to tell ``rows`` vectors apart, and enough of them to find pairs at ``cosine``.

    A plane through the origin parts two vectors with a chance of their angle over pi.
    """
    bits = min(32, max(16, math.ceil(math.log2(max(rows, 1)))))
    parted = math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
    meets = (1 - parted) ** bits + bits * parted * (1 - parted) ** (bits - 1)
    return Tables(1 if meets >= 1 else math.ceil(math.log(MISSED) / math.log1p(-meets)), bits)


def learn_rotations(rest: np.ndarray, bits: int, rounds: int = 30, seed: int = 5) -> np.ndarray:
    """A ``dimension x bits`` matrix whose signs code the vectors of ``rest``.

    Each rotation starts at random and then alternates between coding the sample
    and turning the axes to lie closest to the codes. As many rotations are
    joined as ``bits`` takes.
    """
    width, rng, turns = rest.shape[1], np.random.default_rng(seed), []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(rest @ turn >= 0, 1.0, -1.0).T @ rest)
            turn = (left @ right).T
        turns.append(turn)
    return np.concatenate(turns, axis=1)[:, :bits]


def missed_share(sample: np.ndarray, centre: np.ndarray, turns: np.ndarray, tables: Tables, cosine: float) -> float:
    """Share of pairs at ``cosine`` that meet in no table.

    Each vector is paired with one on its way to another vector of the sample,
    so that pairs differ in the directions in which the vectors do.
    """
    other = np.roll(sample, 1, axis=0)
    near = (sample * other).sum(axis=1, keepdims=True)
    away = other - near * sample
    size = np.linalg.norm(away, axis=1, keepdims=True)
    told = size[:, 0] > 1e-9
    c = np.maximum(near[told], cosine)
    pairs = c * sample[told] + np.sqrt(np.maximum(1 - c * c, 0)) * away[told] / size[told]
    differ = ((sample[told] - centre) @ turns >= 0) != ((pairs - centre) @ turns >= 0)
    meet = (differ.reshape(len(pairs), tables.count, tables.bits).sum(axis=2) <= 1).any(axis=1)
    return float(1 - meet.mean()) if len(meet) else 0.0


def learn_codes(samples: dict[int, np.ndarray], tables: Tables, cosine: float) -> tuple[Tables, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The tables to use, and for each length of vectors the point from which to code them and the rotations.

    Codes are balanced around the vectors' mean. Where many vectors point one
    way, linked pairs look further apart from there, so tables are added until
    they find them. Vectors that four times the tables can't tell apart are coded by
    random planes through the origin: these find pairs of any vectors, but
    compare most of them, which is the work that such vectors ask for.
    """
    for more in (1, 2, 4):
        wider = Tables(more * tables.count, tables.bits)
        codes = {width: (rows.mean(axis=0), learn_rotations(rows - rows.mean(axis=0), wider.count * wider.bits)) for width, rows in samples.items()}
        found = {width: code for width, code in codes.items() if missed_share(samples[width], *code, wider, cosine) <= MISSED_MEASURED}
        if len(found) == len(samples):
            return wider, found
    return (wider, found) if found else (tables, {})


@lru_cache(maxsize=64)
def random_codes(width: int, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Random planes through the origin for vectors of ``width`` components."""
    planes = np.random.default_rng(width).standard_normal((width, tables.count * tables.bits))
    return np.zeros(width), planes


def _vectors(column: pa.Array) -> tuple[list[int], np.ndarray]:
    """Places and unit forms of the usable vectors, grouped to one length by the caller."""
    places, rows = [], []
    for i, item in enumerate(column.to_pylist()):
        if item and None not in item:
            row = np.asarray(item, np.float64)
            length = np.sqrt(row @ row)
            if np.isfinite(length) and length > 0:
                places.append(i)
                rows.append(row / length)
    return places, rows


def _codes(learned: dict[int, tuple[np.ndarray, np.ndarray]], tables: Tables):
    schema = pa.schema([("id", pa.int64()), ("label", pa.string()), ("vector", pa.list_(pa.float64())), ("same", pa.binary()), ("code", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
            for i, row in zip(*_vectors(batch.column("vector")), strict=True):
                if batch.column("label")[i].is_valid and batch.column("id")[i].is_valid:
                    by_width.setdefault(len(row), []).append((i, row))
            vectors, same, codes = ([None] * batch.num_rows for _ in range(3))
            for width, fit in by_width.items():
                centre, turns = learned.get(width) or random_codes(width, tables)
                packed = tables.pack((np.stack([row for _, row in fit]) - centre) @ turns >= 0)
                for (i, row), code in zip(fit, packed, strict=True):
                    label = batch.column("label")[i].as_py().encode()
                    vectors[i], codes[i], same[i] = row, code, xxhash.xxh3_128_digest(row.tobytes() + label)
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(vectors, pa.list_(pa.float64())), pa.array(same, pa.binary()), pa.array(codes, pa.list_(pa.int64()))], schema=schema)

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of ``cosine`` or more.

    Returns a row for each row of ``vectors``: the id, ``n_links`` (other vectors
    that it links with directly), ``component_id`` (the smallest id that links
    reach, its own included) and ``kept`` (whether it is that one). A vector
    links with nothing if it, its label or its id is null, or if it has a null or
    non-finite component or no length, and only with vectors of as many
    components. Equal vectors are linked, counted and compared once. Other
    columns aren't read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    sample = rows.where("size(vector) > 0").orderBy(F.xxhash64("id", "vector")).select("vector").limit(FIT_ROWS).toArrow()
    _, fit = _vectors(sample.column("vector").combine_chunks())
    by_width: dict[int, list[np.ndarray]] = {}
    for row in fit:
        by_width.setdefault(len(row), []).append(row)
    samples = {width: np.stack(found) for width, found in by_width.items() if len(found) >= FIT_ROWS_OF_A_LENGTH}
    tables, learned = learn_codes(samples, tables_for(rows.count(), cosine), cosine)
    coded = staged(rows.mapInArrow(_codes(learned, tables), "id long, label string, vector array<double>, same binary, code array<long>"), "codes")

    classes = staged(coded.where("same is not null").groupBy("same").agg(F.min("id").alias("first_id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("code").alias("code"), F.first("vector").alias("vector")), "classes")
    words = [F.col("code")[i] for i in range(tables.words)]
    chunks = F.array(*[F.struct(F.lit(t).alias("table"), tables.chunk(words, t).alias("value")) for t in range(tables.count)])
    indexed = classes.select("same", "label", F.size("vector").alias("width"), *[w.alias(f"w{i}") for i, w in enumerate(words)], F.inline(chunks))
    flips = F.array(*[F.lit(x).cast("long") for x in [0, *(1 << b for b in range(tables.bits))]])
    probes = indexed.select(F.col("same").alias("a"), "label", "width", "table", *[F.col(f"w{i}").alias(f"v{i}") for i in range(tables.words)], F.explode(F.transform(flips, lambda flip: F.col("value").bitwiseXOR(flip))).alias("value"))

    # A pair is taken up in the first table where it meets, so that it comes once.
    differing = [F.col(f"v{i}").bitwiseXOR(F.col(f"w{i}")) for i in range(tables.words)]
    first_table = F.coalesce(*[F.when(F.bit_count(tables.chunk(differing, t)) <= 1, t) for t in range(tables.count)])
    pairs = probes.join(indexed.withColumnRenamed("same", "b"), ["label", "width", "table", "value"]).where((F.col("a") < F.col("b")) & (first_table == F.col("table"))).select("a", "b")

    left = classes.select(F.col("same").alias("a"), F.col("n").alias("n_a"), F.col("vector").alias("x"))
    right = classes.select(F.col("same").alias("b"), F.col("n").alias("n_b"), F.col("vector").alias("y"))
    product = F.aggregate(F.zip_with("x", "y", lambda x, y: x * y), F.lit(0.0), lambda sum_, x: sum_ + x)
    links = staged(pairs.join(left, "a").join(right, "b").where(product >= cosine).select("a", "b", "n_a", "n_b"), "vector-links")

    ends = links.select(F.col("a").alias("same"), F.col("n_b").alias("n")).unionAll(links.select(F.col("b").alias("same"), F.col("n_a").alias("n")))
    linked = ends.groupBy("same").agg(F.sum("n").alias("n_linked"))
    found = linked_components(links, "a", "b").withColumnRenamed("node", "same")
    placed = classes.select("same", "first_id", "n").join(found, "same", "left").join(linked, "same", "left").withColumn("component", F.coalesce("component", "same"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = placed.join(named, "component").select("same", "component_id", (F.col("n") - 1 + F.coalesce("n_linked", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return coded.select("id", "same").join(counted, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of ``embeddings`` of one label with a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))
