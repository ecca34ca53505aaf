"""Near-copy groups against a comparison of all pairs, on rows made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import ngram_join


def shingles(text, size):
    fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", fold)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def brute(rows, size, percent):
    sets, names = [shingles(t, size) for _, t in rows], [d for d, _ in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if names[i] != names[j]:
                names[i] = names[j] = min(names[i], names[j])
                changed = True
    return sorted((d, len(s), n) for (d, _), s, n in zip(rows, sets, names))


def family_rows():
    """Originals with edited copies, copies of copies, and short or odd texts."""
    rnd, rows = random.Random(5), []
    vocabulary = [f"w{k}" for k in range(400)]
    for length in (9, 12, 30, 60, 60, 150, 400):
        base = rnd.choices(vocabulary, k=length)
        family = [base]
        for _ in range(30):
            text = list(rnd.choice(family[-6:] if rnd.random() < .5 else family[:1]))
            for _ in range(rnd.randint(0, 1 + length // 25)):
                at = rnd.randrange(len(text))
                text[at:at + rnd.randint(0, 1)] = rnd.choices(vocabulary, k=rnd.randint(0, 1))
            family.append(text)
        rows += [" ".join(text) for text in family]
    rows += ["", None, " \n", "one", "ONE", "one two", "é é é é", "x" * 100_000, rows[40].upper(), rows[40]]
    rnd.shuffle(rows)
    return [(k * 3 + 1, text) for k, text in enumerate(rows)]


@pytest.mark.parametrize("size, percent, few, more", [(3, 90, 8, 32), (3, 90, 1, 5), (5, 80, 2, 32)])
def test_groups_match_comparison_of_all_pairs(spark, monkeypatch, size, percent, few, more):
    monkeypatch.setattr(ngram_join.similar_sets, "__defaults__", (few,))
    monkeypatch.setattr(ngram_join, "MORE", more)
    rows = family_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.near_duplicates(docs, size, percent)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect())
    assert found == brute(rows, size, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"t{k}" for k in range(50))
    rows = [(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (None, "alone", "c"),
            (7, None, "d"), (8, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == ["b", "c", "d", "e"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(docs).count() == 0


def test_a_group_is_compared_in_several_tasks(spark):
    """All sets of a group meet one centre; that must not put them into one task."""
    words = [f"w{k}" for k in range(60)]
    docs = spark.createDataFrame(
        [(k, " ".join(words[:k % 60] + [f"x{k}"] + words[k % 60:])) for k in range(200)],
        "doc_id long, text string")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        table = ngram_join.set_table(docs, 3, 90, "text").select("doc_id", "text_hash", "node").cache()
        sets = ngram_join._sets_of(table.select("node"), table, docs, 3, "text")
        centre, *others = sorted(row.node for row in table.select("node").collect())
        stars = spark.createDataFrame([(node, 1, centre) for node in others],
                                      "node long, rank long, centre long")
        compared = ngram_join._compared(stars, sets, 90)
        tasks = compared.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t["count"] for t in tasks) == 199
    assert len(tasks) > 1


def test_bucket_counts_never_overstate_differences():
    rnd = np.random.default_rng(3)
    pool = rnd.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(rnd.choice(pool[:most], size)) for most in (5, 300, 3000)
            for size in (1, 2, 3, 60, 255, 256, 900)]
    sets.append(np.arange(1000, dtype=np.uint64) << np.uint64(20))  # all in one bucket
    counts = ngram_join.bucket_counts(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for one, a in zip(sets, counts):
        assert ngram_join.least_differences(a, a) == 0
        for other, b in zip(sets, counts):
            apart = len(set(one.tolist()) ^ set(other.tolist()))
            assert ngram_join.differences(one.tobytes(), other.tobytes()) == apart
            assert ngram_join.least_differences(a, b) <= apart
