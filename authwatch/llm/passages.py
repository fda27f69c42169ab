"""Passages repeated across documents, found by hashing their sentences.

A text is cut into units, its lines and the sentences in them. Units that read
alike share a digest, and of each digest the occurrence that ranks earliest, by
document id and place, stays. The others go, but for a short sentence that stands
alone within a line of new text, as such phrases recur by chance. What was
removed is reported by its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.sources.tables import read_table

#: Characters that a repeated sentence needs to be removed from between new ones.
SENTENCE_CHARS = 40

#: White space after a sentence or around a line's end, tried only where a run of it begins.
_BREAK = re.compile(r"(?<=[.!?])\s+|(?<!\s)\s*\n\s*")
SPAN = "struct<start: int, end: int, first_id: bigint>"


def units(text: str) -> Iterator[tuple[int, int, bool, list[str]]]:
    """Start and end in code points, whether it is a whole line, and the lower-case words of each line or sentence that has words."""
    start, opens = 0, True
    for gap in [*_BREAK.finditer(text), None]:
        end = gap.start() if gap else len(text)
        closes = gap is None or gap.end() == len(text) or "\n" in gap[0]
        if words := text[start:end].lower().split():
            yield start, end, opens and closes, words
        start, opens = gap.end() if gap else end, closes


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            rows = [
                (row, at, start, end, line, xxhash.xxh3_128_digest(" ".join(words)))
                for row, text in enumerate(part.column("text").to_pylist())
                for at, (start, end, line, words) in enumerate(units(text or ""))
            ]
            row, at, start, end, line, digest = zip(*rows) if rows else [()] * 6
            own = part.select(["id", "text_id"]).take(pa.array(row, pa.int64()))
            yield pa.record_batch({
                "id": own.column("id"), "text_id": own.column("text_id"), "at": pa.array(at, pa.int32()), "start": pa.array(start, pa.int32()),
                "end": pa.array(end, pa.int32()), "line": pa.array(line, pa.bool_()), "digest": pa.array(digest, pa.binary()),
            })


def runs(repeated: list, sentence_chars: int) -> list[dict]:
    """Joins neighbouring repeated units, given in order, into spans, without single sentences of under ``sentence_chars`` characters."""
    found = []
    for _, run in groupby(enumerate(repeated), lambda unit: unit[1]["at"] - unit[0]):
        (_, first), *more = run
        end = more[-1][1]["end"] if more else first["end"]
        if more or first["line"] or end - first["start"] >= sentence_chars:
            found.append({"start": first["start"], "end": end, "first_id": first["first_id"]})
    return found


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentence_chars: int = SENTENCE_CHARS) -> DataFrame:
    """Remove passages that an earlier document, or an earlier part of the same one, already has.

    Returns the columns of ``docs`` with new texts, and ``removed``, which
    replaces a column of that name: the start and end of each span taken out, in
    code points of the original text, and the id of the document that keeps its
    first unit. Repeated lines go whatever their length; a single sentence between
    new ones goes if it has ``sentence_chars`` characters. All rows stay. A null
    text stays null, an exact copy becomes empty, and a text without repeated
    passages is unchanged. Rows alike in id and
    text count as one document. Texts without an id rank first.
    """
    columns = [c for c in docs.columns if c != "removed"]
    packed = docs.select(F.struct(*columns).alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_id"), F.col(text_col).alias("text"))
    found = staged(
        packed.where("text is not null").select("id", "text_id", "text")
        .mapInArrow(_digests, "id long, text_id long, at int, start int, end int, line boolean, digest binary"),
        "units",
    )
    rank = F.struct("id", "text_id", "at")
    first = found.groupBy("digest").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first <> last").select("digest", "first")
    repeated = found.join(first, "digest").where(rank != F.col("first"))
    unit = F.struct("at", "start", "end", "line", F.col("first.id").alias("first_id"))

    # The repeated units of a document are no more than the document itself.
    gathered = repeated.groupBy("id", "text_id").agg(F.array_sort(F.collect_set(unit)).alias("repeated"))

    @F.udf(f"array<{SPAN}>")
    def spans(repeated: list) -> list[dict]:
        return runs(repeated, sentence_chars)

    @F.udf("string")
    def without(text: str | None, removed: list | None) -> str | None:
        if not removed:
            return text
        ends = [0, *(span["end"] for span in removed)]
        starts = [*(span["start"] for span in removed), len(text)]
        return "".join(text[a:b] for a, b in zip(ends, starts, strict=True)).strip()

    cuts = staged(gathered.select(F.col("id").alias("of"), F.col("text_id").alias("of_text"), spans("repeated").alias("removed")).where("size(removed) > 0"), "spans")
    joined = packed.join(cuts, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_id") == F.col("of_text")), "left")
    return joined.select(*[without("text", "removed").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns], F.coalesce("removed", F.array().cast(f"array<{SPAN}>")).alias("removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that earlier documents already have."""
    return drop_repeated_passages(read_table(spark, folder, "documents"))
