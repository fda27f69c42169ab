"""Collocations against a plain count of every phrase; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from authwatch.llm.collocations import mine_phrases


def plain_ranking(rows, least, longest, top):
    """Every phrase counted and scored, without bounds or filters."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, words[i:j]) for (lang, words), a in phrases.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words) and a == phrases[lang, words[i:j]]}
    found = {}
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], totals[lang]))
    return {(lang, rank, phrase.decode(), -a, left, right, n, -score) for lang, rows in found.items() for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1)}


def mined(spark, rows, **limits):
    docs = spark.createDataFrame([(i, text, lang, 1, "x") for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string, a int, phrase string")
    return {tuple(r) for r in mine_phrases(docs, **limits).collect()}


@pytest.mark.parametrize("seed,top", [(1, 15), (2, 40), (3, 10_000)])
def test_equals_a_plain_count(spark, seed, top):
    rng, rows = random.Random(seed), []
    common, rare = ["the", "of", "And", "to", "é"], [f"w{i}" for i in range(60)]
    idioms = [[rng.choice(common + rare[:20]) for _ in range(rng.randrange(2, 7))] for _ in range(25)]
    for _ in range(120):
        words = []
        while len(words) < 60:
            words += rng.choice(idioms) if rng.random() < 0.5 else [rng.choice(common if rng.random() < 0.6 else rare)]
            words += [rng.choice([".", ",", "\n", "\t"])] if rng.random() < 0.1 else []
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(words)))
    expected = plain_ranking(rows, 4, 5, top)
    assert len(expected) > 30 and mined(spark, rows, least=4, top=top) == expected


def test_odd_rows(spark):
    rows = [(None, None), ("en", ""), ("en", " \t\n.,"), ("und", "a a a a"), (None, "A a\x0ba"), ("en", "long text " * 50_000), ("en", "long text " * 50_000)]
    assert mined(spark, rows, least=2) == plain_ranking(rows, 2, 5, 2000)
    assert mined(spark, rows[:3]) == set()
