"""The permutation, and an exact round trip of token sequences."""

import numpy as np
import pytest

from platewise.llm import training_order as t


@pytest.mark.parametrize("count", [1, 2, 3, 64, 65, 1000])
def test_slots_are_a_permutation(count):
    slots = t.slot_of(np.arange(count), count, key=3)
    assert sorted(slots) == list(range(count))


def test_round_trip(spark):
    ranks = {bytes([k]): k for k in range(256)}  # one token per byte
    texts = ["abc" * k for k in range(40)] + ["é\0\0 \n" * 9, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    order = t.write_order(docs, ranks, length=16, shard_slots=5)
    tokens = {r.slot: r.tokens for r in t.read_order(spark, order.path, 0, 16, 5).collect()}
    slots = {r.slot: r for r in order.slots.collect()}
    assert sorted(tokens) == sorted(slots) == list(range(len(tokens)))
    places = t.slot_of(np.arange(len(tokens)), len(tokens), key=1)
    stream = [x for slot in places for x in tokens[slot]]
    expected = [x for text in texts for x in [*(text or "").encode(), 256]]
    assert stream[:len(expected)] == expected and set(stream[len(expected):]) <= {256}
    assert sorted({d for r in slots.values() for d in r.doc_ids}) == list(range(len(texts)))
    later = t.read_order(spark, order.path, 7, 16, 5).collect()
    assert {r.slot: r.tokens for r in later} == {k: v for k, v in tokens.items() if k >= 7}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert t.write_order(docs, {b"a": 0}).slots.count() == 0
