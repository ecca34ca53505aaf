"""Benchmark passages against a plain search, on rows made up here."""

import random
import re

from pyspark.sql import functions as F

from platewise.llm import decontamination as d

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            window = w[k:k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def cases():
    rnd = random.Random(3)
    vocabulary = ["a", "b", "Cé", "d1", "E"]
    items = [(k, " ".join(rnd.choices(vocabulary, k=n))) for k, n in
             enumerate((3, 13, 14, 20, 40, 0, 13))] + [(10, None), (11, "a-b\nd1; E")]
    docs = [" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 60))) for _ in range(40)]
    docs += [f"x {items[4][1].upper()}, y", items[1][1] + " " + items[2][1], None, "", "..."]
    return items, list(enumerate(docs))


def test_overlap_matches_plain_search(spark):
    items, rows = cases()
    docs = spark.createDataFrame([(k, t, "kept") for k, t in rows], "doc_id long, text string, overlap string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for bound in (d.MAX_WINDOWS, 9):  # the second scans the items in parts
        found = d.find_overlap(docs, benchmark, max_windows=bound).select("doc_id", "overlap.*")
        got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()}
        assert got == {k: brute(t, items) for k, t in rows}


def test_passages_are_cut_and_documents_dropped(spark):
    passage = " ".join(f"q{k}" for k in range(20))
    docs = spark.createDataFrame([(1, f"Before, {passage.upper()}! After."), (2, "clean"), (3, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([("i", passage)], "item_id string, text string")
    cut = {r.doc_id: r.text for r in d.cut_passages(docs, benchmark).collect()}
    assert cut == {1: "Before, ! After.", 2: "clean", 3: None}
    kept = d.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3] and kept.columns == docs.columns


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert d.find_overlap(docs, benchmark).select(F.col("overlap.n_hit")).first()[0] == 0
