"""Corpus operators on small rows made up for the tests: brute force, round trips and odd rows."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from authwatch.llm import boilerplate, fingerprints, languages, mixing, near_text, near_vectors, passages, pieces, shards, warc

DOCS = "doc_id long, text string, lang string, source string, copy int, score double, row string"


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 9, 0.5, "r") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """A null and an empty text, blanks, a repeated row, a very long text, null ids."""
    return _docs(spark, [(1, None), (2, ""), (3, " \n "), (4, "same words here"), (4, "same words here"), (5, "long text. " * 20_000), (None, "no id"), (None, None)])


def _words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(90)) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(4), []
    for _ in range(12):
        base = _words(rng, 80)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(80)] = "edit" + str(rng.randrange(999))
            texts.append((len(texts), " ".join(copy)))
    sets = {i: {tuple(t.split()[k : k + 3]) for k in range(len(t.split()) - 2)} for i, t in texts}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[b] < component[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True
    found = near_text.near_duplicates(_docs(spark, texts), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (component[r.doc_id] == r.doc_id) for r in found)


def test_near_duplicates_of_odd_rows(spark, odd):
    found = near_text.near_duplicates(odd).collect()
    assert len(found) == 8 and all(r.component_id == r.doc_id for r in found)
    assert [r.n_shingles for r in found if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert near_text.drop_near_duplicates(odd).where("doc_id = 4").count() == 1
    assert near_text.near_duplicates(odd.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = random.Random(2)
    base = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(20)]
    rows = [(i, v, i % 2) for i, v in enumerate(base)] + [(100 + i, [x + 0.02 for x in v], i % 2) for i, v in enumerate(base)]
    rows += [(200, base[0], 1), (201, None, 0), (202, [0.0] * 32, 0), (203, [float("nan")] * 32, 0), (204, base[0], None), (205, base[0], 0), (206, [1.0], 0), (207, [None] * 32, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found[0] == found[100] == found[205] == (2, 0)
    assert all(found[i] == (1, i) and found[100 + i] == (1, i) for i in range(1, 20))
    assert all(found[i] == (0, i) for i in (200, 201, 202, 203, 204, 206, 207))


@pytest.mark.parametrize("mean", [0.0, 0.7, 0.9])
def test_links_of_unevenly_spread_vectors_match_brute_force(spark, mean):
    """Vectors of two lengths that all point ``mean`` of the way in one direction, some with a close copy."""
    rng, rows = np.random.default_rng(4), []
    for width in (64, 24):
        noise = rng.standard_normal((300, width))
        noise = np.concatenate([noise, noise[:150] + 0.3 * rng.standard_normal((150, width))])
        noise /= np.linalg.norm(noise, axis=1, keepdims=True)
        vectors = np.sqrt(1 - mean) * noise + np.sqrt(mean) * np.eye(width)[0]
        rows += [(len(rows) + i, v.tolist(), "a") for i, v in enumerate(vectors)]
    linked = {i: set() for i, _, _ in rows}
    for half in (rows[:450], rows[450:]):
        unit = np.array([v for _, v, _ in half])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for i, j in zip(*np.nonzero(unit @ unit.T >= 0.93), strict=True):
            if i != j:
                linked[half[i][0]].add(half[j][0])
    component = {}
    for i in sorted(linked):
        todo = [] if i in component else [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += linked[j]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    links = {r.vec_id: r.n_links for r in found.collect()}
    ends = sum(map(len, linked.values()))
    assert ends > 200 and sum(links.values()) >= 0.998 * ends  # the index may miss a few of the pairs at the very threshold
    assert all(links[i] <= len(linked[i]) for i in linked)
    assert {r.vec_id: r.component_id for r in found.collect()} == component


def test_boilerplate_lines_go_and_copies_stay(spark, odd):
    pages = [(i, f"Menu\nThis is what page {i} says about topic {i}") for i in range(20)] + [(99, "Menu")]
    out = {r.doc_id: r for r in boilerplate.drop_boilerplate(_docs(spark, pages), F.col("source")).collect()}
    assert out[3].text == "This is what page 3 says about topic 3" and out[3].lines_dropped == 1
    assert out[99].text == "Menu" and out[3].copy == 9
    same = boilerplate.drop_boilerplate(odd, F.col("source"))
    assert same.drop("lines_dropped").exceptAll(odd).count() == 0 and same.count() == 8


def test_boilerplate_lines_of_any_frequency_go(spark):
    every = {"Menu": 2, "Share this page": 12, "Subscribe to our letter": 40, "Printed by chance": 200}
    pages = [(i, "\n".join([*(line for line, n in every.items() if i % n == 0), f"This is what page {i} says about topic {i}, at some length"])) for i in range(600)]
    out = {r.doc_id: r.text.split("\n")[:-1] for r in boilerplate.drop_boilerplate(_docs(spark, pages), F.col("source")).collect()}
    assert {line for lines in out.values() for line in lines} == {"Printed by chance"} and len(out) == 600


def test_short_pages_lose_their_boilerplate(spark):
    menu = "\n".join(f"Menu entry number {i} of this site" for i in range(30))
    pages = [(i, f"{menu}\nPage {i}") for i in range(20)] + [(99, menu)]
    out = {r.doc_id: (r.text, r.lines_dropped) for r in boilerplate.drop_boilerplate(_docs(spark, pages), F.col("source")).collect()}
    assert out == {i: (f"Page {i}", 30) for i in range(20)} | {99: (menu, 0)}


def test_repeated_passages_go_from_later_documents(spark, odd):
    passage = " ".join(f"word{i}" for i in range(60)) + "."
    texts = [(1, f"First begins. {passage} First ends."), (2, f"Second begins. {passage} Second ends."), (3, "Short. Short.")]
    out = {r.doc_id: r for r in passages.drop_repeated_passages(_docs(spark, texts)).collect()}
    assert out[1].text == texts[0][1] and out[3].text == "Short. Short."
    assert passage not in out[2].text and "Second begins." in out[2].text and "Second ends." in out[2].text
    (span,) = out[2].removed
    assert texts[1][1][span.start : span.end] == passage and span.first_id == 1
    assert passages.drop_repeated_passages(odd).count() == 8


def test_short_copies_and_repeated_lines_go(spark):
    texts = [(1, "A short note."), (2, "A short note."), (3, "今日は晴れです\n明日は雨です"), (4, "明日は雨です\n昨日は雪でした"), (5, "A short note. Then something new."), (6, "Yes. It is. "), (7, "New here. Yes. It is. And more.")]
    out = {r.doc_id: r.text for r in passages.drop_repeated_passages(_docs(spark, texts)).collect()}
    assert out[2] == "" and out[4] == "昨日は雪でした" and out[5] == texts[4][1]
    assert out[7].split() == "New here. And more.".split() and all(out[i] == texts[i - 1][1] for i in (1, 3, 6))


def test_languages_are_told_apart(spark, odd):
    rng = random.Random(1)
    words = {"a": "the of and with house water".split(), "b": "der die und mit haus wasser".split(), "c": "el la y con casa agua".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(30))
    rows = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(20)], "text string, lang string")
    model = languages.learn_languages(rows)
    tests = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(20)], "text string, lang string")
    assert languages.identify_languages(tests, model).where("lang_pred <> lang or score < 0.6").count() == 0
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(odd, model).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[5] != "und"
    assert languages.learn_languages(rows.limit(0)).predict("text") == ("und", 0.0)
    apart = languages.codewords(40)
    assert min((apart[i] != apart[j]).sum() for i in range(40) for j in range(i)) >= 6


def test_unlabelled_documents_stay(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(r.text[:10] for r in kept.collect()) == ["long text.", "no id", "same words", "same words"] and kept.columns == odd.columns


def test_fingerprints_find_the_differing_paragraphs(spark):
    lines = [f"paragraph {i}" for i in range(400)]
    rows = [(1, "\n".join(lines), "\n".join(lines[:399])), (2, "\n".join(lines), "nothing alike"), (3, None, ""), (4, "a\nb", "b\na")]
    pairs = spark.createDataFrame(rows, "id int, text string, other string")
    out = {r.id: r for r in fingerprints.compare_fingerprints(pairs, ["other"]).collect()}
    assert out[1].other_likeness == pytest.approx(1 - 1 / 799) and out[2].other_likeness == 0
    assert out[3].other_likeness == out[4].other_likeness == 1 and out[1].fingerprint == out[2].fingerprint


def test_shards_move_only_into_the_new_one(spark, odd):
    placed = shards.place_in_shards(_docs(spark, [(i, "x") for i in range(3000)])).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in placed) and {r.shard for r in placed} == set(range(24))
    for shard in range(24):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shards.place_in_shards(odd).count() == 8


def test_sources_meet_their_weights(spark, odd):
    docs = _docs(spark, [(i, "x") for i in range(4000)], "big").unionAll(_docs(spark, [(i, "x") for i in range(400)], "small"))
    n = {r.source: r["count"] for r in mixing.mix_sources(docs, weights={"big": 1.0, "small": 1.0}).groupBy("source").count().collect()}
    assert abs(n["big"] - 2200) < 250 and abs(n["small"] - 2200) < 250
    assert mixing.mix_sources(odd, weights={"none": 1.0}).count() == 0 and mixing.mix_sources(odd.limit(0)).count() == 0


def test_archives_are_salvaged():
    page = lambda i: warc.record_bytes(f"urn:page:{i}", "http://a.example/", b"x" * i, warc.hashlib.sha1(b"x" * i).hexdigest(), "2025-01-01T00:00:00Z")
    members = [warc.gzip.compress(page(i)) for i in range(1, 5)]
    # Deliberately corrupted: a changed byte in the second member, junk before the fourth, a cut plain record at the end.
    members[1] = members[1][:60] + bytes([members[1][60] ^ 255]) + members[1][61:]
    data = members[0] + members[1] + members[2] + b"junk" + members[3] + page(9) + page(10)[:-30]
    found = list(warc.salvage(data))
    assert [r.get("payload_bytes") for r in found] == [1, None, 3, None, 4, 9, None]
    gap = found[1]
    assert (gap["start"], gap["end"]) == (len(members[0]), len(members[0]) + len(members[1]))


def test_damaged_members_keep_their_sound_records():
    rng = random.Random(6)
    body = {i: rng.randbytes(3000 + i) for i in range(40)}
    page = lambda i: warc.record_bytes(f"urn:page:{i}", None, body[i], warc.hashlib.sha1(body[i]).hexdigest(), "2025-01-01T00:00:00Z")
    ids = lambda data: [r.get("record_id", "gap").removeprefix("urn:page:") for r in warc.salvage(data)]
    records = [page(i) for i in range(40)]
    # Deliberately corrupted: a record changed before packing, a cut member, and one with damage in the middle.
    changed = warc.gzip.compress(b"".join([records[0], records[1].replace(body[1], body[1][::-1]), records[2]]))
    assert ids(changed + warc.gzip.compress(records[3])) == ["0", "2", "gap", "3"]
    packed = warc.gzip.compress(b"".join(records))
    for damaged in (packed[:70_000], packed[:70_000] + b"\xff" * 40_000 + packed[110_000:]):
        found = list(warc.salvage(damaged + warc.gzip.compress(records[3])))
        assert ids(damaged + warc.gzip.compress(records[3]))[:20] == [str(i) for i in range(20)] and found[-1]["record_id"] == "urn:page:3"
        assert found[-2] == {"kind": "gap", "start": 0, "end": len(damaged)}


def test_digests_are_checked_by_their_algorithm():
    record = warc.record_bytes("urn:page:1", None, b"text", warc.hashlib.sha1(b"text").hexdigest(), "2025-01-01T00:00:00Z")
    sha1, other = (f"sha1:{warc.hashlib.sha1(b'text').hexdigest()}".encode(), f"sha256:{warc.hashlib.sha256(b'text').hexdigest()}".encode())
    kinds = lambda digest: [r["kind"] for r in warc.salvage(record.replace(sha1, digest))]
    assert kinds(other) == kinds(b"blake3:00") == kinds(b"md5:" + warc.hashlib.md5(b"text").hexdigest().encode()) == ["response"]
    assert kinds(other[:-2] + b"zz") == ["gap"]


def test_pages_round_trip_through_archives(spark, tmp_path):
    html = "é" * 600
    rows = [(1, "u", html), (2, None, html), (3, "u", None), (4, "u", "short"), (5, "u", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert found["urn:page:1"].refers_to == "urn:page:2" and found["urn:page:1"].payload_bytes == 1200
    assert found["urn:page:2"].payload.decode() == html and found["urn:page:3"].payload == b"" and len(found) == 5


def test_pieces_equal_the_library_and_decode(spark, odd):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    model, rng = pieces.default_model(), random.Random(3)
    coder = pieces.PieceCoder(model)
    texts = ["".join(rng.choice(" aeinrst.,=-_()'\n1é漢😀") for _ in range(200)) for _ in range(200)] + ["", " ", "    x  y ", "a" * 3000, "<s> word"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == coder.model.encode(text) and coder.decode(ids) == text
    encoded = pieces.encode_pieces(odd, model, decodes_col="decodes")
    assert encoded.where("text is not null and not decodes").count() == 0
    assert pieces.decode_pieces(encoded, model).where("not decoded <=> text").count() == 0


def test_long_runs_of_blanks_take_no_time(spark):
    text = "One sentence here. " + " " * 1_000_000 + "\n" + "\t" * 1_000_000 + "another line"
    started = time.monotonic()
    assert [words for *_, words in passages.units(text)] == [["one", "sentence", "here."], ["another", "line"]]
    assert time.monotonic() - started < 1
    docs = spark.createDataFrame([(text,), ("One sentence here.\nanother line",)], "text string")
    (a,), (b,) = docs.select(fingerprints.paragraph_digests(F.col("text"))).collect()
    assert len(a) == 2 and a[1] == b[1]


def test_number_forms_are_no_letters():
    assert not any(map(languages.has_letter, ("", "½ ² Ⅷ", "12_3"))) and languages.has_letter("½ a") and languages.has_letter("語")


def test_large_pages_are_spread_over_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 4_000_000)
    pages = [(i, "u", f"{i}" * (1_500_000 if i % 3 else 200)) for i in range(9)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "out"))
    records = warc.read_archives(spark, str(tmp_path / "out")).where("kind = 'response'").collect()
    assert sorted(bytes(r.payload).decode() for r in records) == sorted(html for *_, html in pages)
    per_file = Counter(r.archive for r in records if r.payload_bytes > 1000)
    assert len(per_file) == 3 and set(per_file.values()) == {2}
