"""Exact search, against scoring every document with every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from platewise.llm import ball_tree as b

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scored_plainly(docs, items, k):
    counts = [(doc, terms(text)) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n // length
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 4])
def test_search_is_exact(spark, parts, monkeypatch):
    r = random.Random(3)
    words = [f"Wört{i}" for i in range(150)]
    text = lambda n: " ".join(words[min(int(r.expovariate(0.03)), 149)] for _ in range(n))
    docs = [(i, text(r.randint(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(30_000)), (5, docs[5][1])]
    items = [(i, text(12)) for i in range(20)] + [(20, docs[5][1]), (21, None), (22, "?"), (23, "nowhere")]
    got = b.best_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(parts),
                           spark.createDataFrame(items + items[:1], "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == scored_plainly(docs, items, 7)


def test_groups_of_items_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 3} b{i % 5} c") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b{i} c") for i in range(3)], "item_id long, text string")
    together = sorted(b.best_documents(docs, items).collect())
    monkeypatch.setattr(b, "ITEMS", 1)
    assert sorted(b.best_documents(docs, items).collect()) == together


def test_subtrees_are_left_out():
    r = np.random.default_rng(0)
    impacts = np.zeros((2000, 100), np.int64)
    for k in range(2000):  # documents of ten topics with ten terms each
        impacts[k, k % 10 * 10 + r.integers(0, 10, 5)] = r.integers(1, 1000, 5)
    search = b.Search([{3: 1, 5: 2}], np.full(100, 7), 5)
    search.add(np.arange(2000), impacts)
    scores = 7 * (impacts[:, 3] + 2 * impacts[:, 5])
    assert sorted(search.best[0]) == sorted(sorted(((int(s), -k) for k, s in enumerate(scores)), reverse=True)[:5])
    assert search.scored < 400


def test_no_documents_or_items(spark):
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert b.best_documents(some.limit(0), items).count() == 0
    assert b.best_documents(some, items.limit(0)).count() == 0
