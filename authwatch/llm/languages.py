"""Language identification with error-correcting output codes.

Every language has a codeword, and for each of its bits a binary classifier over
byte n-grams tells the languages with a one from those with a zero. A text gets
the language whose codeword costs least, each bit's loss weighed by how well its
classifier separates the languages; if another codeword costs nearly as little,
the text is flagged as ambiguous. A classifier that errs is outvoted by the rest.

The classifiers come from n-gram counts of each language, which Spark sums over
all labelled texts; the model's size depends on the number of languages only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.sources.tables import read_table

GRAM, BUCKET_BITS = 3, 16
UNKNOWN = "und"
#: A text whose best language has a lower score is flagged as ambiguous.
SURE = 0.6

_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def gram_buckets(text: str) -> np.ndarray:
    """The hashed byte n-grams of a text in lower case, with a blank on either side."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = data[: len(data) - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams |= data[i : len(data) - GRAM + 1 + i] << np.uint32(8 * i)
    return (grams * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A row of +1 and -1 for each language, with the rows far apart.

    Up to five languages take every way to part them in two. More take, of many
    drawn tables, the one whose nearest rows are farthest apart.
    """
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, float).reshape(-1, languages).T
    rng, bits = np.random.default_rng(seed), 8 + 4 * int(np.ceil(np.log2(languages)))
    best, apart = None, -1
    for _ in range(200):
        columns = np.stack([rng.permutation(np.resize([1.0, -1.0], languages)) for _ in range(bits)], axis=1)
        nearest = int(((bits - columns @ columns.T) / 2 + bits * np.eye(languages)).min())
        if nearest > apart:
            best, apart = columns, nearest
    return best


def has_letter(text: str) -> bool:
    """Whether the text has a letter; number forms such as ½ and Ⅷ aren't letters."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


@dataclass
class LanguageModel:
    """Languages, their codewords, the classifiers' weights for each n-gram bucket, and each bit's weight."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and a score from 0 to 1; ``und`` and 0 without letters or languages."""
        if not self.languages or text is None or not has_letter(text):
            return UNKNOWN, 0.0
        # Neighbouring n-grams overlap, so they count for less than independent ones.
        margins = self.weights[gram_buckets(text)].sum(axis=0, dtype=np.float64) / GRAM
        cost = np.logaddexp(0, -self.codes * margins) @ self.trust
        chance = np.exp(cost.min() - cost)
        best = int(cost.argmin())
        return self.languages[best], float(chance[best] / chance.sum())


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            total = counts.setdefault(lang, np.zeros(2**BUCKET_BITS, np.int64))
            buckets = gram_buckets(text.as_py())
            if len(buckets) > 20_000:
                total += np.bincount(buckets, minlength=2**BUCKET_BITS)
            else:
                found, n = np.unique(buckets, return_counts=True)
                total[found] += n
    for lang, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "bucket": pa.array(found, pa.int32()), "n": pa.array(total[found], pa.int64())})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages of ``lang_col`` from all rows with a text and a language.

    What reaches the driver is a count for each language and n-gram bucket.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counted = rows.mapInArrow(_count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((len(languages), 2**BUCKET_BITS))
    table[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    # Languages count alike, however many texts they have.
    share = (table + 0.05) / (table + 0.05).sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 0))
    ones = (share.T @ (codes > 0)) / np.maximum((codes > 0).sum(axis=0), 1)
    zeros = (share.T @ (codes < 0)) / np.maximum((codes < 0).sum(axis=0), 1)
    weights = np.log(ones) - np.log(zeros)
    apart = np.abs(share @ weights).min(axis=0) if languages else np.zeros(0)
    trust = apart / apart.sum() if apart.sum() > 0 else np.full(len(apart), 1.0)
    return LanguageModel([str(x) for x in languages], codes, weights.astype(np.float32), trust)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, which replace columns of these names.

    Only the text decides. A text that is null or has no letter is ``und`` with
    score 0, and isn't called ambiguous.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    own = ("lang_pred", "score", "ambiguous")
    packed = docs.select(F.struct(*[c for c in docs.columns if c not in own]).alias("row"), predict(F.col(text_col)).alias("found"))
    return packed.select("row.*", "found.*", ((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") < SURE)).alias("ambiguous"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of ``documents``, learned from four fifths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
