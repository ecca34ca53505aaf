"""Shards of near equal size, against a plain version and as files."""

import random

import pytest
from pyspark.sql import functions as F

from platewise.llm import kd_sharding as k

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def documents(spark, count, copies=0):
    r = random.Random(5)
    rows = [(i, "x" * r.randint(0, 900) + str(i), r.choice("abc"), r.choice(["web", "code"]), "old")
            for i in range(count)]
    rows += [(count + i, "same text " * 9, "a", "web", "old") for i in range(copies)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shards", [1, 2, 5, 8])
def test_shards_are_near_equal_and_slots_gapless(spark, shards):
    rows = k.shard_documents(documents(spark, 400, copies=200), shards).collect()
    assert len(rows) == 600
    sizes = [0] * shards
    for r in rows:
        sizes[r["shard"]] += r["size"]
    mean = sum(sizes) / shards
    assert all(abs(s - mean) < 0.1 * mean for s in sizes), sizes
    for shard in range(shards):
        own = sorted((r["slot"], r["doc_id"]) for r in rows if r["shard"] == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [doc for _, doc in own] == sorted(doc for _, doc in own)


def test_cuts_are_weighted_medians_of_the_widest_dimension(spark):
    r = random.Random(1)
    rows = [(i, i, 0, r.randint(1, 90), [r.randrange(900) << 42 | i, r.randrange(9000) << 42 | i])
            for i in range(300)]
    points = spark.createDataFrame(rows, "text_hash long, size int, piece int, bytes long, at array<long>")
    got = {p["text_hash"]: p["node"] for p in k.kd_leaves(points, 2, 4, 0).collect()}

    def plain(part, leaves, node):
        if leaves == 1:
            return {p[0]: node for p in part}
        spread = [max(p[4][d] >> 42 for p in part) - min(p[4][d] >> 42 for p in part) for d in (0, 1)]
        part = sorted(part, key=lambda p: p[4][spread.index(max(spread))])
        goal, upto, cut = sum(p[3] for p in part) / 2, 0, 0
        while upto < goal:
            upto += part[cut][3]
            cut += 1
        cut -= upto - goal > goal - (upto - part[cut - 1][3])
        return plain(part[:cut], leaves // 2, node) | plain(part[cut:], leaves // 2, node + leaves // 2)

    assert got == plain(rows, 4, 0)


def test_copies_stay_together_unless_they_are_many(spark):
    docs = documents(spark, 400).unionByName(
        documents(spark, 400).withColumn("source", F.lit("books")).withColumn("doc_id", F.col("doc_id") + 1000))
    shards = {r["doc_id"]: r["shard"] for r in k.shard_documents(docs, 4).collect()}
    assert all(shards[i] == shards[i + 1000] for i in range(400))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (None, "", "a", "b", None),
                                  (2, "x" * 100_000, "a", "b", None)], SCHEMA)
    rows = k.shard_documents(docs, 3).collect()
    assert sorted(r["size"] for r in rows) == [16, 16, 16, 100_016]
    assert k.shard_documents(docs.limit(0), 3).count() == 0


def test_written_shards_hold_every_document_once(spark, tmp_path):
    docs = documents(spark, 100)
    k.write_shards(docs, str(tmp_path / "shards"), target_bytes=10_000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select("shard").distinct().count() == round(sum(
        len(r["text"]) + 16 for r in docs.collect()) / 10_000)
    columns = ["doc_id", "text", "lang", "source"]
    assert sorted(map(tuple, back.select(columns).collect())) == sorted(map(tuple, docs.select(columns).collect()))
