"""Removing repeated passages of lines across documents.

Every run of three consecutive lines is a window; blank lines are skipped.  A
text of fewer lines is one window, and so is every long line, which hardly
repeats by chance whatever its neighbours are.
The first place of a window, by doc_id and then by position, keeps its lines.
Lines that lie in a later place of a repeated window are removed, and windows
that overlap remove the lines that they cover together.

Lines are compared exactly.  A null or empty text has no windows and stays as it
is.  A null doc_id comes after all
others.  Rows with the same doc_id and text are one document: they get the same
result, and do not remove each other's lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.llm.storage import read
from platewise.llm.words import hashed_words, ngrams, text_blocks

WINDOW_LINES = 3
# A line of so many bytes is long.  One of 50 words has more in usual prose.
LONG_LINE = 200
_LINE_BYTES = np.arange(256) != ord("\n")


def _key(text: str) -> list[F.Column]:
    """What names a document: its doc_id (null last) and its text's hash."""
    last = F.lit(2**63 - 1)
    return [F.coalesce(F.col("doc_id").cast("long"), last).alias("_doc"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_hash")]


def line_windows(docs: DataFrame, size: int, text: str) -> DataFrame:
    """One row per window: its hash, its place, and its number of lines."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for row, _, data, offsets in text_blocks(batch.column(2)):
                lines = hashed_words(data, offsets, _LINE_BYTES, fold=False)
                text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.first))
                count = np.diff(lines.first)[text_of]
                long = lines.ends - lines.starts >= LONG_LINE
                for span in range(1, size + 1):
                    grams = ngrams(lines.hashes, span)
                    n = len(grams)
                    within = text_of[:n] == text_of[span - 1:]
                    # Long lines are compared one by one, so windows of nothing else are not needed.
                    all_long = np.logical_and.reduce([long[k:n + k] for k in range(span)])
                    wanted = (count[:n] >= size) if span == size else (count[:n] == span)
                    at = np.flatnonzero(within & ((wanted | long[:n]) if span == 1 else (wanted & ~all_long)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams[at].view(np.int64)), pa.array(doc[row + text_of[at]]),
                         pa.array(key[row + text_of[at]]), pa.array(at - lines.first[text_of[at]]),
                         pa.array(np.full(len(at), span))],
                        names=["window", "_doc", "_hash", "line", "span"])

    rows = docs.select(*_key(text), text)
    return rows.mapInArrow(cut, "window long, _doc long, _hash long, line long, span long")


def repeated_lines(docs: DataFrame, size: int = WINDOW_LINES, text: str = "text") -> DataFrame:
    """Per document with lines to remove (_doc, _hash): the array ``_windows``
    (line, span) of the windows that repeat an earlier one."""
    places = line_windows(docs, size, text)
    first = (places.groupBy("window")
             .agg(F.min(F.struct("_doc", "_hash", "line")).alias("first"),
                  F.max(F.struct("_doc", "_hash", "line")).alias("last"))
             .where("first != last").drop("last"))
    later = places.join(first, "window").where(
        F.struct("_doc", "_hash", "line") != F.col("first"))
    return later.groupBy("_doc", "_hash").agg(F.collect_set(F.struct("line", "span")).alias("_windows"))


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES, text: str = "text",
                          removed: str = "lines_removed") -> DataFrame:
    """``docs`` with later copies of repeated lines cut out of ``text``, and the
    number of lines cut as column ``removed`` (replaced if it exists)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, windows in zip(batch.column(text).to_pylist(),
                                      batch.column("_windows").to_pylist()):
                gone = {w["line"] + j for w in windows or () for j in range(w["span"])}
                if gone:
                    kept, place = [], 0
                    for line in value.split("\n"):
                        if not line or place not in gone:
                            kept.append(line)
                        place += bool(line)
                    value = "\n".join(kept)
                texts.append(value)
                counts.append(len(gone))
            columns = [pa.array(texts, pa.string()) if n == text else batch.column(n)
                       for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())],
                                             names=[*names, removed])

    names = [c for c in docs.columns if c != removed]
    keyed = docs.select(*[F.col(f"`{c}`") for c in names], *_key(text))
    found = keyed.join(repeated_lines(docs, size, text), ["_doc", "_hash"], "left")
    schema = T.StructType([*[docs.schema[c] for c in names], T.StructField(removed, T.LongType())])
    return found.mapInArrow(cut, schema)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the passages of three lines and more, the long lines,
    and the whole short texts that an earlier document (or an earlier place in
    it) has already, cut out."""
    return remove_repeated_lines(read(spark, root, "documents"))
