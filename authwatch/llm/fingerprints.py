"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
paragraphs. Every digest is added to ``TABLES`` cells, and a cell holds the
number, the exclusive or of the digests and that of their check values. Two
fingerprints subtract cell by cell, so that what both texts have cancels out. A
cell left with one digest gives it away; taking that digest out of its other
cells may leave one in those, and so on. When cells remain that hold several
digests each, the comparison is made again with larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.session import shuffle_partitions
from authwatch.sources.tables import read_table

TABLES, CELLS = 3, 20
#: Rounds of taking out digests; a table that needs more counts as too small.
ROUNDS = 8
#: Into how many larger tables the digests of a table go that was too small.
GROWTH = 4

#: A line; long ones are cut at the first sentence end after 100 characters.
_PARAGRAPH = r"\S[^\n]{99,}?[.!?](?=\s)|\S[^\n]*"


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, without regard to surrounding blanks."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_PARAGRAPH), F.lit(0)), lambda part: F.xxhash64(F.trim(part))))


def _check(digest: Column) -> Column:
    return F.hash(digest).cast("long")


def _in_cell(digest: Column, place: Column, level: Column) -> Column:
    """Whether ``digest`` belongs to the cell at ``place``: it has one in each table, and others on each level."""
    table = F.floor(place / CELLS).cast("int")
    return F.pmod(F.xxhash64(digest, table, level), F.lit(CELLS)) == place % CELLS


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total.bitwiseXOR(value))


def cells(digests: Column, level: Column) -> Column:
    """The table's cells, each with ``n``, ``key`` and ``check``."""
    held = F.transform(F.sequence(F.lit(0), F.lit(TABLES * CELLS - 1)), lambda place: F.filter(digests, lambda digest: _in_cell(digest, place, level)))
    return F.transform(held, lambda own: F.struct(F.size(own).alias("n"), _xor(own).alias("key"), _xor(F.transform(own, _check)).alias("check")))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct((a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")))


def peel(difference: Column, level: Column) -> Column:
    """What the cells of a difference give away.

    ``found`` lists the digests, each with ``n`` 1 if only the left text has it
    and -1 if only the right one; ``whole`` tells whether these are all.
    """
    single = lambda cell: (F.abs(cell["n"]) == 1) & (_check(cell["key"]) == cell["check"])

    def take_out(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda cell: F.struct(cell["n"].alias("n"), cell["key"].alias("key"))))

        def left(cell: Column, own: Column) -> Column:
            keys = F.transform(own, lambda one: one["key"])
            return F.struct(
                (cell["n"] - F.aggregate(own, F.lit(0), lambda total, one: total + one["n"])).alias("n"),
                cell["key"].bitwiseXOR(_xor(keys)).alias("key"), cell["check"].bitwiseXOR(_xor(F.transform(keys, _check))).alias("check"),
            )

        def without(cell: Column, place: Column, found: Column) -> Column:
            own = F.filter(found, lambda one: _in_cell(one["key"], place, level))
            return F.when(cell["key"] == 0, cell).otherwise(F.transform(F.array(own), lambda x: left(cell, x))[0])

        step = lambda found: F.struct(F.transform(state["cells"], lambda cell, place: without(cell, place, found)).alias("cells"), F.concat(state["found"], found).alias("found"))
        return F.when(F.exists(state["cells"], single), F.transform(F.array(found), step)[0]).otherwise(state)

    start = F.struct(difference.alias("cells"), F.array().cast("array<struct<n:int,key:bigint>>").alias("found"))
    end = lambda state: F.struct(state["found"].alias("found"), (~F.exists(state["cells"], lambda cell: (cell["n"] != 0) | (cell["key"] != 0) | (cell["check"] != 0))).alias("whole"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, take_out, end)


def as_text(table: Column) -> Column:
    """A fingerprint as text: each cell's number, digests and checks in hex, or a dash if it is empty."""
    return F.array_join(F.transform(table, lambda cell: F.when(cell["n"] == 0, "-").otherwise(F.concat_ws(".", cell["n"].cast("string"), F.hex(cell["key"]), F.hex(cell["check"].bitwiseAND(0xFFFFFFFF))))), " ")


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """``(pair, n)``: how many paragraphs of each pair's ``left`` and ``right`` digests are in one of them only.

    For pairs whose fingerprints were too small: the digests are dealt to
    ``GROWTH`` tables, those of a table that is still too small again, and so on.
    Each table is a row, so that long texts spread over tasks.
    """
    done, level = [], 0
    waiting = pairs.select("pair", F.lit(0).cast("long").alias("part"), "left", "right")
    while not waiting.isEmpty():
        level += 1
        sides = [waiting.select("pair", "part", F.lit(side).alias("side"), F.explode(side).alias("digest")) for side in ("left", "right")]
        dealt = sides[0].unionAll(sides[1]).withColumn("part", F.col("part") * GROWTH + F.pmod(F.xxhash64("digest", F.lit(-level)), F.lit(GROWTH)))
        one_side = lambda side: F.collect_list(F.when(F.col("side") == side, F.col("digest")))
        tables = dealt.groupBy("pair", "part").agg(one_side("left").alias("left"), one_side("right").alias("right"))
        at = F.lit(level)
        tried = staged(tables.withColumn("result", peel(subtract(cells(F.col("left"), at), cells(F.col("right"), at)), at)).select("pair", "part", F.size("result.found").alias("n"), "result.whole", *[F.when(~F.col("result.whole"), F.col(s)).alias(s) for s in ("left", "right")]), "tables")
        done.append(tried.where("whole").select("pair", "n"))
        waiting = tried.where("not whole").select("pair", "part", "left", "right")
    found = done[0] if done else pairs.select("pair", F.lit(0).alias("n")).limit(0)
    for more in done[1:]:
        found = found.unionAll(more)
    return found.groupBy("pair").agg(F.sum("n").alias("n"))


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, next_text)``: each text with that of the next lower id; the lowest is followed by the highest.

    Ids are cut into ranges of about equal numbers, four for each shuffle
    partition, and only the first text of each range goes to another.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bits = max(6, (4 * shuffle_partitions(docs.sparkSession) - 1).bit_length())
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = [int(x) for x in rows.approxQuantile("id", shares, 0.25 / 2**bits)] or [0] * len(shares)
    bounds = F.lit([*cuts]).cast("array<bigint>")
    # Binary search for the number of cuts at or below the id.
    place = F.aggregate(F.array(*[F.lit(1 << b) for b in reversed(range(bits))]), F.lit(0), lambda at, step: F.when(F.element_at(bounds, at + step) <= F.col("id"), at + step).otherwise(at))
    # As a generated column, the range stays out of the filters that the optimizer infers for joins on it.
    ranged = rows.select("id", "text", F.xxhash64("text").alias("text_id"), F.explode(F.array(place)).alias("range"))
    order = F.struct("id", "text_id")
    heads = ranged.groupBy("range").agg(F.max(order).alias("head"))
    # One row a range: their number is a setting.
    around = Window.orderBy(F.desc("range"))
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = heads.select("range", F.coalesce(F.lead("head").over(around), F.first("head").over(whole)).alias("head"))
    own = ranged.select("id", "text_id", F.col("text").alias("edge_text"))
    edges = staged(own.join(F.broadcast(follows), own["id"].eqNullSafe(F.col("head.id")) & (own["text_id"] == F.col("head.text_id"))).select("range", "edge_text").dropDuplicates(["range"]), "edges")
    within = Window.partitionBy("range").orderBy(F.desc("id"), F.desc("text_id"))
    led = ranged.withColumn("next_text", F.lead("text").over(within))
    return led.join(edges, "range").select("id", "text", F.coalesce("next_text", "edge_text").alias("next_text"))


def compare_fingerprints(versions: DataFrame, others: list[str]) -> DataFrame:
    """Fingerprints of ``text``, and how like those of the columns ``others`` are to it.

    Returns the remaining columns of ``versions``, ``fingerprint``, and for each
    other text NAME ``NAME_fingerprint`` and ``NAME_likeness``: the share of the
    two texts' paragraphs that both have, from 0 to 1. Texts without paragraphs
    are fully alike. Null texts count as empty; equal texts have equal
    fingerprints.
    """
    texts = ["text", *others]
    rest = [c for c in versions.columns if c not in texts]
    base = F.lit(0)
    digested = staged(versions.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *rest).alias("kept"), *[paragraph_digests(F.coalesce(F.col(t), F.lit(""))).alias(t) for t in texts]), "digests")
    tables = digested.withColumns({f"{t}_cells": cells(F.col(t), base) for t in texts})
    peeled = tables.withColumns({f"{t}_result": peel(subtract(F.col("text_cells"), F.col(f"{t}_cells")), base) for t in others})
    whole = {t: F.col(f"{t}_result.whole") for t in others}
    tried = staged(
        peeled.select(
            "row", "kept", *[F.size(t).alias(f"{t}_size") for t in texts], *[as_text(F.col(f"{t}_cells")).alias(f"{t}_print") for t in texts],
            *[F.when(w, F.size(f"{t}_result.found")).alias(f"{t}_n") for t, w in whole.items()],
            *[F.when(~w, F.struct(F.col("text").alias("left"), F.col(t).alias("right"))).alias(f"{t}_again") for t, w in whole.items()],
        ),
        "fingerprints",
    )
    # Only rows with a comparison that needed larger tables are joined with its result.
    again = " or ".join(f"{t}_n is null" for t in others)
    late = tried.where(again)
    for t in others:
        larger = staged(differing_paragraphs(tried.where(f"{t}_n is null").select(F.col("row").alias("pair"), f"{t}_again.*")), "differences")
        late = late.join(larger.select(F.col("pair").alias("row"), F.col("n").alias(f"{t}_more")), "row", "left").withColumn(f"{t}_n", F.coalesce(f"{t}_n", f"{t}_more").cast("int")).drop(f"{t}_more")
    out = tried.where(f"not ({again})").unionByName(late)
    likeness = lambda t: F.coalesce(1 - F.try_divide(F.col(f"{t}_n"), F.col("text_size") + F.col(f"{t}_size")), F.lit(1.0))
    return out.select(*[F.col("kept")[c].alias(c) for c in rest], F.col("text_print").alias("fingerprint"), *[c for t in others for c in (F.col(f"{t}_print").alias(f"{t}_fingerprint"), likeness(t).alias(f"{t}_likeness"))])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of ``documents``, compared with an edited version and with the next document.

    The edited version has its latter half replaced by the beginning of the next document.
    """
    docs = with_next_text(read_table(spark, folder, "documents"), "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    versions = docs.select(F.col("id").alias("doc_id"), F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), F.col("next_text").alias("next"))
    compared = compare_fingerprints(versions.withColumn("edited_sha256", F.sha2("edited", 256)), ["edited", "next"])
    return compared.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", F.col("edited_likeness").alias("near_edited"), F.col("next_likeness").alias("near_next"))
