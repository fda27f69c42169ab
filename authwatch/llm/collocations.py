"""Collocations: word sequences that recur far more often than their parts suggest.

A phrase with count a, cut into two parts with counts l and r, scores
1000 * a * n / (l * r), n being the language's word count; its lowest-scoring cut
counts. As a is at most either part's count, no phrase that begins with a word
scores above 1000 * n / (count of that word), and the same goes for its last word.

Phrases grow from their prefixes, best bound first. Word and pair counts give a
first ranking, and its last score tells which longer prefixes can still reach
it. Those with bounds far above it are grown first, which lifts that score; then
the rest that still reach it. When no bound is left above the last score, ties
included, the ranking is settled.

Each step reads the texts once and counts only what can matter: a filter of bounded
size holds the words or phrases to grow from. In a corpus so large that it fills
up, it lets through more than needed, which is counted and then left out. Pairs
are first counted by the bits of such a filter, as most are too rare to matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import few_rows_at_a_time, staged
from authwatch.operators.topk import top_k_per_group
from authwatch.sources.tables import read_table

#: A filter has a bit for every few words of the corpus, but no more than ``2**MOST_BITS``, 128 MB.
LEAST_BITS, MOST_BITS = 20, 30
#: Texts counted at once in a task.
CHUNK_BYTES = 4_000_000
#: How far above the last score the bounds of the prefixes lie that grow first.
FIRST_REACH = 4

_BREAKS = ".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans((ascii_uppercase + _BREAKS + "\t").encode(), (ascii_lowercase + "\n" * len(_BREAKS) + " ").encode())
_BREAK = xxhash.xxh3_64_intdigest(b"\n")
_FACTOR, _MASK = 0x9E3779B97F4A7C15, 2**64 - 1


def split_words(texts: list[bytes]) -> list[bytes]:
    """The words of the texts, A-Z in lower case, with a line feed wherever a piece ends."""
    return list(filter(None, b"\n".join(texts).translate(_FOLD).replace(b"\n", b" \n ").split(b" ")))


def phrase_key(lang: str, phrase: str) -> int:
    """The hash that stands for a phrase of a language in a filter."""
    key = xxhash.xxh3_64_intdigest(lang)
    for word in phrase.split(" "):
        key = ((key ^ xxhash.xxh3_64_intdigest(word)) * _FACTOR) & _MASK
        key ^= key >> 29
    return key


def _grown(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``phrase_key`` of phrases with one more word each."""
    keys = (keys ^ words) * np.uint64(_FACTOR)
    return keys ^ (keys >> np.uint64(29))


def _slots(keys: np.ndarray, width: int) -> np.ndarray:
    """The bits of a filter of ``2**width`` bits that stand for the keys."""
    return keys >> np.uint64(64 - width)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = _slots(keys, len(bits).bit_length() + 5)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def _bits(slots: DataFrame, width: int) -> np.ndarray:
    """A filter with the bits in ``slot`` set; nothing but these bits reaches the driver."""
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(2 ** (width - 6), np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint64)


def _filter(phrases: DataFrame, width: int) -> np.ndarray:
    """A filter that lets the ``(lang, phrase)`` rows through."""

    @F.pandas_udf("long")
    def slot(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        return pd.Series([phrase_key(a, b) >> (64 - width) for a, b in zip(langs, phrases, strict=True)], dtype="int64")

    return _bits(phrases.select(slot("lang", "phrase").alias("slot")), width)


class Growth:
    """The phrases of some texts of one language, grown word by word from their first ones.

    ``first`` and ``last`` are filters of the words that a phrase may begin and end
    with, ``pairs`` of the neighbouring words it may have, ``whole`` of phrases.
    """

    def __init__(self, lang: str, texts: list[bytes], longest: int):
        self.words = split_words(texts)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        hashes[hashes == _BREAK] = 0
        self.hashes, self.single = hashes, _grown(np.uint64(xxhash.xxh3_64_intdigest(lang)), hashes)
        #: Each word's hash one place on, with zeros where no word is.
        self.around = np.concatenate([np.zeros(1, np.uint64), hashes, np.zeros(longest, np.uint64)])

    def phrases(self, lengths: list[int], bits: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where its phrases begin, and their keys, in the order of the keys."""
        may_end = _passes(bits["last"], self.single) if "last" in bits else None
        may_pair = _passes(bits["pairs"], _grown(self.single[:-1], self.hashes[1:])) if "pairs" in bits else None
        at = np.flatnonzero((self.hashes != 0) & _passes(bits["first"], self.single) if "first" in bits else self.hashes != 0)
        keys = self.single[at]
        for length in range(1, max(lengths) + 1):
            if length > 1:
                end = at + length - 1
                on = self.around[end + 1] != 0
                if may_pair is not None:
                    on[on] = may_pair[end[on] - 1]
                at, keys = at[on], _grown(keys[on], self.hashes[end[on]])
            if length in lengths:
                wanted = np.ones(len(at), bool) if may_end is None else may_end[at + length - 1]
                if "whole" in bits:
                    wanted &= _passes(bits["whole"], keys)
                order = np.argsort(keys[wanted], kind="stable")
                if len(order):
                    yield length, at[wanted][order], keys[wanted][order]

    def neighbours(self, length: int, at: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """For each phrase the hash of the word before it, and of the one after, if that is always the same, else 0."""
        sides = []
        for near in (self.around[at], self.around[at + length + 1]):
            least = np.minimum.reduceat(near, starts)
            sides.append(np.where(least == np.maximum.reduceat(near, starts), least, np.uint64(0)).view(np.int64))
        return sides


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _grower(emit, lengths: list[int], filters: dict):
    """Runs ``emit`` on the phrases of a task's texts, some megabytes of one language at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {name: held.value for name, held in filters.items()}
        for batch in batches:
            texts, size = {}, 0
            langs, column = batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())
            for i, lang in enumerate(langs):
                texts.setdefault(lang, []).append(column[i].as_py())
                size += len(texts[lang][-1])
                if size >= CHUNK_BYTES or i == len(langs) - 1:
                    for key, part in texts.items():
                        growth = Growth(key, part, max(lengths))
                        for found in growth.phrases(lengths, bits):
                            yield emit(key, growth, *found)
                    texts, size = {}, 0

    return run


def _emit_phrases(lang: str, growth: Growth, length: int, at: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    starts = _firsts(keys)
    phrases = [b" ".join(growth.words[i : i + length]) for i in at[starts].tolist()]
    sides = growth.neighbours(length, at, starts) if length > 1 else [np.zeros(len(starts), np.int64)] * 2
    columns = [pa.array([lang] * len(starts), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.diff(np.append(starts, len(keys)))), *map(pa.array, sides)]
    return pa.record_batch(columns, names=["lang", "phrase", "n", "before", "after"])


def _likely(rows: DataFrame, length: int, least: int, width: int, **filters: np.ndarray) -> np.ndarray:
    """A filter of the phrases that may occur ``least`` times: those whose bits do, all phrases of a bit together."""

    def emit(lang: str, growth: Growth, length: int, at: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        slots = _slots(keys, width)
        starts = _firsts(slots)
        return pa.record_batch([pa.array(slots[starts].astype(np.int32)), pa.array(np.diff(np.append(starts, len(slots))).astype(np.int32))], names=["slot", "n"])

    held = {name: rows.sparkSession.sparkContext.broadcast(bits) for name, bits in filters.items()}
    slots = rows.mapInArrow(_grower(emit, [length], held), "slot int, n int")
    return _bits(slots.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least), width)


def _count(rows: DataFrame, lengths: list[int], least: int, **filters: np.ndarray) -> DataFrame:
    """``(lang, phrase, words, a, inner)`` of phrases with a count of ``least``; ``inner`` if one longer phrase has them all."""
    held = {name: rows.sparkSession.sparkContext.broadcast(bits) for name, bits in filters.items()}
    parts = rows.mapInArrow(_grower(_emit_phrases, lengths, held), "lang string, phrase string, n long, before long, after long")
    sides = [f(side).alias(f"{f.__name__}_{side}") for side in ("before", "after") for f in (F.min, F.max)]
    always = [(F.col(f"min_{side}") == F.col(f"max_{side}")) & (F.col(f"min_{side}") != 0) for side in ("before", "after")]
    counted = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("a"), *sides).where(F.col("a") >= least)
    return staged(counted.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "a", (always[0] | always[1]).alias("inner")), "phrases")


def _cuts(phrases: DataFrame) -> DataFrame:
    """A row for each way to cut a phrase in two, with the parts."""
    words = F.split("phrase", " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    return cut.withColumns({"left": F.array_join(F.slice(words, 1, F.col("k")), " "), "right": F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ")})


def _scored(phrases: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the lowest score of the cuts whose parts are ``known``, and whether that is all of them."""
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    # Decimals, since the products may need more than 64 bits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))) div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    cuts = _cuts(phrases).join(left, ["lang", "left"], "left").join(right, ["lang", "right"], "left").join(totals, "lang")
    cut = F.when(score.isNotNull(), F.struct(score.alias("score"), "k", "l", "r"))
    best = cuts.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(cut).alias("cut"), F.every(score.isNotNull()).alias("settled"))
    return best.select("lang", "phrase", "words", "a", "n", "cut.score", "cut.l", "cut.r", "settled")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    return top_k_per_group(found, ["lang"], order, top, "phrase")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` best-scoring phrases of 2 to ``longest`` words of each language.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the
    parts that its lowest-scoring cut leaves, the language's word count ``n`` and the
    ``score``. Words end at blanks and tabs, and no phrase spans punctuation or a
    line's end; A-Z count as lower case. A phrase takes part if it occurs ``least``
    times and no longer one, of up to ``longest`` words, has all its occurrences. Equal
    scores rank by count, then by text. Texts without a language are ``und``; null and empty texts have no
    words. Repeated rows count each time. Other columns aren't read.
    """
    few_rows_at_a_time(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    vocabulary = _count(rows, [1], 1)
    totals = staged(vocabulary.groupBy("lang").agg(F.sum("a").alias("n")), "totals")
    words = staged(vocabulary.where(F.col("a") >= least), "words")
    size = totals.agg(F.sum("n")).first()[0] or 0
    width = min(max((size // 4).bit_length(), LEAST_BITS), MOST_BITS)
    frequent = _filter(words, width)
    # Phrases that aren't part of a longer candidate with the same count.
    outer = ~F.col("inner") | (F.col("words") == longest)
    likely = _likely(rows, 2, least, width, first=frequent, last=frequent)
    pairs = _count(rows, [2], least, first=frequent, last=frequent, whole=likely)
    known = words.unionAll(pairs)
    found = staged(_scored(pairs.where(outer), known, totals), "scores")

    prefixes = words.join(totals, "lang").select("lang", "phrase", F.expr("1000 * n div a").alias("bound"))
    grown_from = prefixes.limit(0)
    for reach in (FIRST_REACH, 1) if longest > 2 else ():
        # The score that a language's last place needs so far; 0 while places are free.
        last = staged(_ranked(found, top).where(F.col("rank") == top).select("lang", F.col("score").alias("last")), "last-scores")
        able = staged(prefixes.join(last, "lang", "left").fillna(0, "last").where("bound >= last"), "prefixes")
        first = staged(able.where(F.col("bound") >= reach * F.col("last")).join(grown_from, ["lang", "phrase"], "left_anti"), "frontier")
        if first.isEmpty():
            continue
        grown_from = first
        grown = _count(rows, list(range(3, longest + 1)), least, first=_filter(first, width), last=_filter(able, width), pairs=_filter(pairs, width))
        known = known.unionAll(grown)
        scored = staged(_scored(grown.where(outer), known, totals).join(last, "lang", "left").where("score is null or score >= coalesce(last, 0)").drop("last"), "scores")
        unsettled = scored.where("not settled").select("lang", "phrase", "words", "a")
        cuts = _cuts(unsettled)
        parts = cuts.select("lang", F.col("left").alias("phrase")).unionAll(cuts.select("lang", F.col("right").alias("phrase"))).distinct()
        missing = staged(parts.join(known, ["lang", "phrase"], "left_anti"), "missing-parts")
        found = found.unionAll(scored.where("settled"))
        if not missing.isEmpty():
            counted = _count(rows, list(range(3, longest)), least, whole=_filter(missing, width))
            every = known.unionAll(counted.join(missing, ["lang", "phrase"], "left_semi"))
            found = found.unionAll(staged(_scored(unsettled, every, totals), "scores"))
    return _ranked(found, top).select("lang", F.col("rank").cast("int"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of ``documents``."""
    return mine_phrases(read_table(spark, folder, "documents"))
