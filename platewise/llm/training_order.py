"""Writing token sequences to disk in the order in which training reads them.

Documents are encoded, joined with an end mark between them, and cut into
sequences of ``length`` tokens.  A keyed permutation of 0 .. N-1 gives every
sequence its slot in the training order.  It is a Feistel network over the next
power of four; a number beyond N is permuted again until it falls below.  A
shard holds a range of slots, in order, each in the same number of bytes, so a
reader finds any slot by its number and can go on where it stopped.

A slot has ``length`` token ids of two bytes, lowest byte first, then two zero
bytes.  The last sequence of each input partition is filled with end marks.  A
null or empty text gives one end mark; repeated rows are written repeatedly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.storage import keep, new_folder, read

SEQUENCE_TOKENS = 2048
SHARD_SLOTS = 4096
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Cuts a text into the pieces whose byte pairs are merged.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FEISTEL_ROUNDS = 6
_END = "\0\0"


class Order(NamedTuple):
    """Where the shards are, and a table with one row per slot."""

    path: str
    slots: DataFrame


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Token ids by their bytes, from ``folder`` or the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _sequences(ranks: dict[bytes, int], length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks,
                                   special_tokens={}).encode_ordinary
        end, part, place = len(ranks), TaskContext.get().partitionId(), 0
        tokens, owners, marks = np.zeros(0, np.uint16), [], []  # owners start at marks

        def ready(count: int) -> pa.RecordBatch:
            nonlocal tokens, owners, marks, place
            rows, ids = [], []
            starts = np.array(marks)
            for k in range(count):
                first = int(np.searchsorted(starts, k * length, side="right")) - 1
                last = int(np.searchsorted(starts, (k + 1) * length, side="left"))
                own = tokens[k * length:(k + 1) * length].astype("<u2").tobytes()
                rows.append(pa.compress(own, codec="zstd", asbytes=True))
                ids.append(owners[first:last])
            used = max(0, int(np.searchsorted(starts, count * length, side="right")) - 1)
            owners, marks = owners[used:], [m - count * length for m in marks[used:]]
            tokens, place = tokens[count * length:], place + count
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * count, pa.int32()), pa.array(range(place - count, place), pa.int64()),
                 pa.array(ids, pa.list_(pa.int64())), pa.array(rows, pa.binary())],
                names=["part", "place", "doc_ids", "tokens"])

        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                pieces, at = [tokens], len(tokens)
                for doc, text in zip(*(batch.column(c).slice(k, 256).to_pylist() for c in (0, 1))):
                    piece = np.array([*encode(text or ""), end], np.uint16)
                    owners.append(doc)
                    marks.append(at)
                    pieces.append(piece)
                    at += len(piece)
                tokens = np.concatenate(pieces)
                if at >= length:
                    yield ready(at // length)
        if len(tokens):
            tokens = np.concatenate([tokens, np.full(length - len(tokens), end, np.uint16)])
            yield ready(1)
    return cut


def slot_of(number: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each of the numbers 0 .. count-1 in the order of ``key``."""
    half = np.uint64(max(1, -(-(max(count, 2) - 1).bit_length() // 2)))
    mask, mixer = (np.uint64(1) << half) - np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 1 << 63, FEISTEL_ROUNDS, dtype=np.uint64)
    out = number.astype(np.uint64)
    beyond = np.ones(len(out), bool)
    while beyond.any():
        left, right = out[beyond] >> half, out[beyond] & mask
        for own in keys:
            h = (right + own) * mixer
            h = (h ^ (h >> np.uint64(31))) * mixer
            left, right = right, left ^ ((h >> np.uint64(33)) & mask)
        out[beyond] = (left << half) | right
        beyond = out >= count
    return out.astype(np.int64)


def write_order(docs: DataFrame, ranks: dict[bytes, int], key: int = 1, length: int = SEQUENCE_TOKENS,
                shard_slots: int = SHARD_SLOTS) -> Order:
    """Encode ``docs`` (doc_id, text) and write the shards to shared storage."""
    if len(ranks) >= 1 << 16:
        raise ValueError("token ids of two bytes need a vocabulary below 65,536")
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sequences(ranks, length), "part int, place long, doc_ids array<long>, tokens binary")
    rows = keep(rows, "sequences")
    # One row per input partition, however many sequences it has.
    sizes = keep(rows.groupBy("part").agg(F.count("*").alias("n")), "sequence-counts")
    count = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    @F.pandas_udf("long")
    def slot(number):
        import pandas as pd

        return pd.Series(slot_of(number.to_numpy(), count, key))

    placed = rows.join(F.broadcast(offsets), "part").withColumn("slot", slot(F.col("place") + F.col("offset")))
    placed = placed.withColumn("shard", F.call_function("div", F.col("slot"), F.lit(shard_slots)))
    path = new_folder(docs.sparkSession, "training-order")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [pa.decompress(t, 2 * length, "zstd", asbytes=True) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], names=["shard", "value"])

    # Each task writes one shard.  Text output writes the bytes as they are, and
    # _END after each slot.
    (placed.select("shard", "slot", "tokens").repartitionById(max(1, -(-count // shard_slots)), F.col("shard").cast("int"))
     .sortWithinPartitions("slot").select("shard", "tokens").mapInArrow(unpack, "shard long, value binary")
     .select("shard", F.col("value").cast("string")).write.partitionBy("shard").option("lineSep", _END).text(path))
    stride = 2 * length + len(_END)
    return Order(path, placed.select("slot", "shard", (F.col("slot") % shard_slots * stride).alias("offset"), "doc_ids"))


def read_order(spark: SparkSession, path: str, first: int = 0, length: int = SEQUENCE_TOKENS,
               shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """(slot, tokens) of all slots from ``first`` on; earlier shards aren't read."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = 2 * length + len(_END)
        for batch in batches:
            for shard, content in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(content, np.uint8).reshape(-1, stride)[:, :2 * length]
                slots = shard * shard_slots + np.arange(len(data))
                tokens = np.ascontiguousarray(data).view("<u2").astype(np.int32)
                new = slots >= first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots[new]), pa.array(list(tokens[new]), pa.list_(pa.int32()))],
                    names=["slot", "tokens"])

    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= first // shard_slots)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(cut, "slot long, tokens array<int>")


def training_slots(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in training order; per slot its shard, its offset in
    bytes and the documents that it holds."""
    return write_order(read(spark, root, "documents"), read_ranks()).slots
