"""The two exact searches against full comparisons; texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from authwatch.llm import inner_products, lexical_search
from authwatch.llm.inner_products import largest_products
from authwatch.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k):
    texts = {i: _terms(text) for i, text in docs}
    n, total = sum(bool(t) for t in texts.values()), sum(map(len, texts.values()))
    holding = Counter(term for terms in texts.values() for term in set(terms))
    counts, out = {i: Counter(terms) for i, terms in texts.items()}, set()
    for item, query in items:
        scores = []
        for doc, terms in texts.items():
            score = 0
            for term in _terms(query):
                if tf := counts[doc][term]:
                    df = holding[term]
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * (75 + 25 * len(terms) * n // total)))
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 12)
    rng = random.Random(5)
    words = [f"t{i}" for i in range(40)] + ["É", "the", "The", "x_y", "a-b"]
    text = lambda n: " ".join(rng.choice(words[: rng.randrange(1, len(words))]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "the " * 100_000)]
    items = [(i, text(rng.randrange(1, 12))) for i in range(9)] + [(20, docs[3][1]), (21, None), (22, "nowhere"), (23, "")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, item long, term string").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    assert {tuple(r) for r in search_documents(table, asked, k=7).collect()} == plain_search(docs, items, 7)
    assert search_documents(table.limit(0), asked).count() == search_documents(table, asked.limit(0)).count() == 0


def test_products_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 16)
    monkeypatch.setattr(inner_products, "LEAF_ROWS", 4)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, rows[50][1]) for i in range(20)] + [(700, [0.0] * 6), (750, [1.0, 2.0]), (751, [3.0, 1.0]), (800, [3e30] * 6), (801, [2e7] * 6)]
    odd = [(900, None), (950, [float("nan")] * 6), (951, [None] * 6), (952, [float("inf")] * 6), (None, rows[0][1]), (1000, [])]
    numbers = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in numbers if i % 50 == 0):
        scores = [(-max(min(sum(a * b for a, b in zip(numbers[q], v)), 2**63 - 1), 2 - 2**63), i) for i, v in numbers.items() if i != q and len(v) == len(numbers[q])]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)}
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, score int").repartition(3)
    assert {tuple(r) for r in largest_products(table, F.col("vec_id") % 50 == 0).collect()} == expected
    assert largest_products(table.limit(0), F.lit(True)).count() == 0
