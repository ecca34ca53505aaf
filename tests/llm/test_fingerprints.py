"""Fingerprints against plain versions of the subsets and of the order of documents."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from platewise.llm import fingerprints as f


@pytest.mark.parametrize("ids", [
    [k * 7 for k in range(60)] + [None, 7],
    [k for k in range(50)] + [10 ** 15, -(10 ** 17)] + [None] * 40,
    [5] * 60 + list(range(20)), [None] * 3, [4], []])
def test_next_document_follows_the_whole_order(spark, monkeypatch, ids):
    monkeypatch.setattr(f, "RUN_ROWS", 8)
    monkeypatch.setattr(f, "QUANTILES", 4)
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    docs = docs.withColumn("tie", F.xxhash64("text"))
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.tie))
    wanted = {r.text: after.text for r, after in zip(rows, rows[1:] + rows[:1])}
    assert {r.text: r.next for r in f.with_next(docs, "text", "tie").collect()} == wanted


def test_ids_far_off_leave_runs_even(spark):
    docs = spark.range(20 * f.RUN_ROWS).select(F.expr("if(id = 7, 1000000000000000, id)").alias("doc_id"),
                                               F.xxhash64("id").alias("tie"))
    runs = docs.groupBy(f.run_number(docs, "tie")).count().agg(F.max("count")).first()[0]
    assert runs <= 2 * f.RUN_ROWS


def test_wide_subsets_are_equal_where_their_terms_are(spark):
    rnd = random.Random(3)
    base = [f"w{k}" for k in range(30)]
    texts = [" ".join(base)]
    for _ in range(40):  # copies that lack a few words
        texts.append(" ".join(rnd.sample(base, 30 - rnd.randint(0, 3))))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    lexicon = f.lexicon_bits(docs, least=0.0, most=1.0)
    rows = docs.withColumn("lexicon", lexicon).select(
        f.fingerprint(F.col("text"), F.col("lexicon")).alias("print"), f.terms(F.col("text")).alias("terms")).collect()
    for k in range(f.WIDE):
        kept = [(r.print[2 + 16 * k:18 + 16 * k], frozenset(t for t in r.terms if (t >> 44) % f.WIDE != k)) for r in rows]
        assert all((p == q) == (x == y) for p, x in kept for q, y in kept)


def test_likeness(spark):
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words[:200]), " ".join(words[:200]).upper(), " ".join(words[:199] + ["new"]),
             " ".join(words[:100] + words[200:300]), " ".join(words[200:]), "", None, "!?"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    lexicon = f.lexicon_bits(docs, least=0.0, most=1.0)
    rows = docs.withColumn("lexicon", lexicon).select("k", f.fingerprint(F.col("text"), F.col("lexicon")).alias("p"))
    prints = [r.p for r in rows.orderBy("k").collect()]
    assert prints[0] == prints[1] and prints[5] == prints[6] == prints[7]
    near = spark.range(1).select(*[f.likeness(F.lit(prints[0]), F.lit(p)) for p in prints[1:6]]).first()
    assert near[0] == 1.0 and near[1] >= 0.75 and 0 < near[2] < 0.75 and near[3] < 0.2 and near[4] == 0


def test_report_columns(spark, tmp_path):
    texts = {9: "one two three", 5: None, 3: "", 1: "four five 😀 six"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in f.fingerprint_report(spark, str(tmp_path)).collect()}
    for k, text in texts.items():
        text = text or ""
        after = texts[{9: 5, 5: 3, 3: 1, 1: 9}[k]] or ""
        half = len(text) // 2
        whole = text[:len(text) - half] + after[:half]
        assert found[k].n_chars == len(text)
        assert found[k].edited_sha256 == hashlib.sha256(whole.encode()).hexdigest()
