"""Finding and removing passages of benchmark items in training documents.

Words are runs of digits, letters a-z and characters beyond ASCII, with A-Z
read as a-z.  Each benchmark item is cut into windows of ``size`` consecutive
words; an item with fewer words is one window.  The hashes of all windows are
sent to every task, which scans whole documents and checks the words behind
each hash that matches.

A null text has no words.  Documents are handled row by row, so repeated rows
and repeated ids each get their own result; items without words match nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.storage import keep, read
from platewise.llm.words import hashed_words, ngrams, text_blocks, word_bytes

WINDOW_WORDS = 13
# Windows sent to the tasks at once (about 150 bytes each).  A larger benchmark
# is scanned in several passes, each with another part of the items.
MAX_WINDOWS = 1_000_000

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTES = word_bytes("[0-9A-Za-z]")
_WORDS = re.compile(WORD.encode() + b"+")
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """One row per window of each item: item_id (text), words (bytes), part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, found = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _WORDS.findall((text or "").encode().translate(_FOLD))
                for k in range(max(1, len(words) - size + 1) if words else 0):
                    items.append(item)
                    found.append(b" ".join(words[k:k + size]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(found, pa.binary())],
                names=["item_id", "words"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    return rows.mapInArrow(cut, "item_id string, words binary").distinct()


class WindowSet:
    """The windows of some benchmark items, by their length and hash."""

    def __init__(self, windows: dict[bytes, list[str]]):
        by_length = defaultdict(list)
        for words in windows:
            by_length[words.count(b" ") + 1].append(words)
        self.items = windows
        self.lengths = []
        for length, texts in by_length.items():
            joined = b" ".join(texts)
            data = np.frombuffer(joined, np.uint8)
            words = hashed_words(data, np.array([0, len(data)]), _WORD_BYTES)
            hashes = ngrams(words.hashes, length)[::length]
            near = np.zeros(1 << 22, bool)  # rejects most words with one look
            near[hashes & np.uint64(len(near) - 1)] = True
            self.lengths.append((length, dict(zip(hashes.tolist(), texts)), near))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Per text: number of words, of hit words, hit ranges, items."""
        words = hashed_words(data, offsets, _WORD_BYTES)
        total = len(words.hashes)
        change = np.zeros(total + 1, np.int64)
        items = defaultdict(set)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        for length, known, near in self.lengths:
            grams = ngrams(words.hashes, length)
            at = np.flatnonzero(near[grams & np.uint64(len(near) - 1)])
            at = at[text_of[at] == text_of[at + length - 1]]
            for k, gram in zip(at.tolist(), grams[at].tolist()):
                window = known.get(gram)
                if window is None:
                    continue
                passage = data[words.starts[k]:words.ends[k + length - 1]].tobytes()
                if b" ".join(_WORDS.findall(passage.translate(_FOLD))) == window:
                    change[k] += 1
                    change[k + length] -= 1
                    items[int(text_of[k])].update(self.items[window])
        hit = np.cumsum(change[:-1]) > 0
        counts = np.concatenate(([0], np.cumsum(hit)))
        out = []
        for row in range(len(offsets) - 1):
            a, b = words.first[row], words.first[row + 1]
            n_hit, spans = int(counts[b] - counts[a]), []
            if n_hit:
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b], [0])).astype(np.int8)))
                spans = edges.reshape(-1, 2).tolist()
            out.append((int(b - a), n_hit, spans, sorted(items.get(row, ()))))
        return out


def _scanner(windows: dict[bytes, list[str]], text: str) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowSet(windows)
        for batch in batches:
            found = []
            for _, _, data, offsets in text_blocks(batch.column(text)):
                found += known.find(data, offsets)
            rows = [dict(zip(("n_words", "n_hit", "spans", "items"), x)) for x in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, _ARROW)], names=[*batch.schema.names, "_found"])
    return scan


def find_overlap(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                 text: str = "text", into: str = "overlap",
                 max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add the struct column ``into``: n_words, n_hit, spans (ranges of hit words,
    counted from 0, without their end) and items (ids of the items found).

    A column of that name is replaced.  More than ``max_windows`` windows are
    scanned in parts, and the parts' results put together for each document.
    """
    windows = keep(item_windows(benchmark, size), "benchmark-windows")
    parts = max(1, -(-windows.count() // max_windows))
    windows = windows.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(parts)))
    out = docs.drop(into)
    for part in range(parts):
        known = defaultdict(list)
        for row in windows.where(F.col("part") == part).toLocalIterator():
            known[bytes(row["words"])].append(row["item_id"])
        schema = T.StructType([*out.schema.fields, T.StructField("_found", OVERLAP)])
        out = out.mapInArrow(_scanner(dict(known), text), schema)
        out = out.withColumn(into, F.col("_found") if not part else _joined(into)).drop("_found")
        if part + 1 < parts:
            out = keep(out, "benchmark-overlap")
    return out


def _joined(into: str) -> F.Column:
    """What two parts of the benchmark found in the same document."""
    a, b = F.col(into), F.col("_found")
    spans = F.array_sort(F.array_union(a["spans"], b["spans"]))
    hit = F.flatten(F.transform(spans, lambda s: F.sequence(s[0], s[1] - 1)))
    return F.struct(
        a["n_words"].alias("n_words"),
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"), spans.alias("spans"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def is_contaminated(overlap: F.Column, percent: int = 5) -> F.Column:
    """Whether hit words make up at least ``percent`` % of a document's words."""
    return (overlap["n_hit"] > 0) & (100 * overlap["n_hit"] >= percent * overlap["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with the columns of ``docs``."""
    found = find_overlap(docs, benchmark, into="_overlap")
    return found.where(~is_contaminated(F.col("_overlap"), percent)).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the benchmark's passages removed from the text; what stands
    between the words of a passage goes with it, all else stays as it is."""
    found = find_overlap(docs, benchmark, text=text, into="_overlap")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, ranges in zip(texts, spans):
            if value is not None and len(ranges):
                data, at = value.encode(), 0
                words, pieces = [m.span() for m in _WORDS.finditer(data.translate(_FOLD))], []
                for first, end in sorted(map(tuple, ranges)):
                    pieces.append(data[at:max(at, words[first][0])])
                    at = max(at, words[end - 1][1])
                value = b"".join([*pieces, data[at:]]).decode()
            out.append(value)
        return pd.Series(out, dtype=object)

    return found.withColumn(text, cut(F.col(text), F.col("_overlap.spans"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many of its words lie in passages of the
    benchmark, how many items those come from, a digest of their ids, and
    whether the document counts as contaminated (at least 5 % of its words)."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = find_overlap(docs, read(spark, root, "benchmark"))
    overlap = F.col("overlap")
    return found.select(
        "doc_id", overlap["n_words"].alias("n_words"), overlap["n_hit"].alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(overlap).alias("contaminated"))
