"""From raw documents to training sequences.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works
on; between stages the documents are written and read again, so that a failed
stage starts from the last written table.

1. Documents without a recognisable language go.
2. Lines that repeat across a source go from the texts.
3. Of near-duplicate documents one stays.
4. Sources are repeated or thinned to their target weights, and shuffled.
5. Texts become piece ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.boilerplate import drop_boilerplate
from authwatch.llm.languages import identify_languages, learn_languages
from authwatch.llm.mixing import mix_sources
from authwatch.llm.near_text import drop_near_duplicates
from authwatch.llm.pieces import default_model, encode_pieces
from authwatch.llm.tables import few_rows_at_a_time, staged
from authwatch.sources.tables import read_table


def _others(docs: DataFrame) -> Column:
    """All columns but the text in one, so that none clashes with what an operator adds."""
    return F.struct(*[c for c in docs.columns if c != "text"]).alias("others")


def _restored(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs``, in order, from a table with the text and the others, or anew."""
    return [new[c].alias(c) if c in new else F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null, has no letter or could be of several languages alike.

    The languages are learned from ``lang``. Where no text has one, nothing tells
    languages apart, and only texts that are null or have no letter go.
    """
    few_rows_at_a_time(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select(_others(docs), "text"), model)
    return found.where("lang_pred <> 'und' and not ambiguous").select(*_restored(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the boilerplate lines of each source out of its texts; ``n_chars`` follows the new text."""
    cut = drop_boilerplate(docs.select(_others(docs), "text", "source"), F.col("source"))
    return cut.select(*_restored(docs, n_chars=F.length("text").cast("long")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % or more of its five-word shingles."""
    few_rows_at_a_time(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh each source by the square root of its size; a document may appear several times or not at all."""
    return mix_sources(docs.select(F.struct(*docs.columns).alias("row"), "source", "doc_id")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document."""
    few_rows_at_a_time(spark)
    encoded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), default_model())
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
