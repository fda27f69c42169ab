"""SentencePiece encoding and decoding, with words that share a prefix encoded together.

Texts are normalised as the model asks and cut into marked words. The distinct
new words of a batch are sorted, which lays them out as a trie in depth-first
order: each word goes on from the prefix that it shares with the word before,
whose forward states are kept on a stack.

The models served here rank their pieces by order of merging, so the forward
state of a prefix isn't the best sum of scores but the last piece of the
prefix's encoding. Exactly one piece that ends there follows on validly: one that
merging keeps apart from the last piece of the rest. The result is what
merging the whole word pair by pair gives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from authwatch.sources.tables import read_table

MARK = "▁"
#: Words and pairs of pieces that a task remembers before it starts anew; they bound its memory.
REMEMBERED = 300_000


class PieceCoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i) for i in range(size)]
        names = [self.model.id_to_piece(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.scores = {name: self.model.get_score(i) for name, i in self.ids.items()}
        self._build_endings()
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        self.unknown = self.model.unk_id()
        if any(re.search(f"[^{MARK}]{MARK}", name) for name in self.ids):
            raise ValueError("this model has pieces that reach over several words")
        # Characters that stand side by side in no piece never merge, so words end between them too.
        group: dict[str, set[str]] = {}
        for name in self.ids:
            for a, b in zip(name.lstrip(MARK), name.lstrip(MARK)[1:] or name.lstrip(MARK)):
                joined = group.setdefault(a, {a}) | group.setdefault(b, {b})
                if joined != group[a]:
                    group.update(dict.fromkeys(joined, joined))
        runs = sorted({"".join(sorted(chars)) for chars in group.values()}, key=len, reverse=True)
        self.words = re.compile(f"{MARK}*(?:" + "|".join(f"[{re.escape(run)}]+" for run in runs if len(run) > 1 or run * 2 in self.ids) + f")|{MARK}*.|{MARK}+", re.DOTALL)
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        # For decoding: what each id stands for in UTF-8; control pieces stand for nothing.
        bytes_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.parts = [bytes_of.get(i, b"" if special[i] else names[i].encode()) for i in range(size)]
        self.parts[self.unknown] = " ⁇ ".encode()
        self.leads = self.model.normalize("a").startswith(MARK)

    def _build_endings(self) -> None:
        """For each beginning of a piece: the pieces that end there, longest first, and the longest shorter ending that begins a piece."""
        self.next: list[dict[str, int]] = [{}]
        self.endings: list[tuple[str, ...]] = [()]
        self.shorter = [0]
        for piece in self.ids:
            at = 0
            for c in piece:
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.endings.append(())
                    self.shorter.append(0)
                at = self.next[at][c]
            self.endings[at] = (piece,)
        layer = list(self.next[0].values())
        while layer:
            below = []
            for at in layer:
                for c, child in self.next[at].items():
                    self.shorter[child] = self._step(self.shorter[at], c)
                    self.endings[child] += self.endings[self.shorter[child]]
                    below.append(child)
            layer = below

    def _step(self, at: int, c: str) -> int:
        while at and c not in self.next[at]:
            at = self.shorter[at]
        return self.next[at].get(c, 0)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the best-ranked neighbours merge, the leftmost first, until none can."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether merging keeps the two pieces apart, and the second whole."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        last, piece = pair
        self.apart[pair] = self.merge(last + piece) == ([last, piece] if last else [piece])
        return self.apart[pair]

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        # A character without a piece of its own is spelt in bytes.
        return [self.byte_ids.get(b, self.unknown) for b in piece.encode()] if self.byte_ids else [self.unknown]

    def learn_words(self, words: set[str]) -> None:
        """Encode words, in sorted order, each from the prefix it shares with the one before."""
        before, last, places = "", [""], [0]
        after, endings, apart = self.next, self.endings, self.apart
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], places[shared + 1 :]
            at = places[shared]
            for end in range(shared, len(word)):
                c = word[end]
                at = after[at][c] if c in after[at] else self._step(at, c)
                # One piece follows validly, so the shortest, a single character, needs no check.
                piece = c
                for longer in endings[at]:
                    if len(longer) == 1:
                        break
                    pair = (last[end + 1 - len(longer)], longer)
                    if apart[pair] if pair in apart else self._follows(pair):
                        piece = longer
                        break
                last.append(piece)
                places.append(at)
            end, pieces = len(word), []
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            self.known[word] = array("i", chain.from_iterable(map(self._piece_ids, reversed(pieces)))).tobytes()
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The piece ids of each text; none for an empty one, and null for null."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [None if text is None else self.words.findall(self.model.normalize(text)) if text else [] for text in texts]
        self.learn_words(set(chain.from_iterable(words for words in cut if words)) - self.known.keys())
        return [None if words is None else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: np.ndarray | list[int] | None) -> str | None:
        """The text that the ids stand for, in the model's normalised form; bytes that are no UTF-8 become U+FFFD."""
        if ids is None:
            return None
        text = b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.leads and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """One coder for all tasks of a Python worker."""
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", decodes_col: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col``, which replaces a column of that name.

    ``model`` is the content of a model file. A null text has null ids, an empty
    one none; repeated rows get the same ids. With ``decodes_col``, that column
    tells whether the ids decode to the very same text.
    """

    rows = docs.drop(ids_col, *([decodes_col] if decodes_col else []))
    schema = StructType(rows.schema.fields + [StructField(ids_col, ArrayType(IntegerType()))] + ([StructField(decodes_col, BooleanType())] if decodes_col else []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(text_col).to_pylist()
                ids = coder.encode(texts)
                found = [pa.array(ids, pa.list_(pa.int32()))]
                if decodes_col:
                    found.append(pa.array([coder.decode(one) == text for one, text in zip(ids, texts, strict=True)]))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=schema.names)

    return rows.mapInArrow(encode, schema)


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``ids_col`` stand for in ``text_col``, which replaces a column of that name.

    Null ids give a null text, and an id that the model lacks stops the job.
    """

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(model)
        for batch in ids:
            yield pd.Series([coder.decode(one) for one in batch], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def default_model() -> bytes:
    """The model ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every text of ``documents``, and whether they decode to the same text."""
    encoded = encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), default_model(), decodes_col="decodes")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decodes")
