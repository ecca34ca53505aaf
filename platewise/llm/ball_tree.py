"""Exact search for the documents that match a short text best, with ball trees.

A document is a vector with an impact for each term, and an item (a query) one
with a weight for each; the score is their inner product, all in whole numbers.
Every task builds ball trees over blocks of its documents: a node has the
centroid of its documents and the largest distance from it.  By the inequality of
Cauchy and Schwarz, no document of a node scores more than

    item * centroid + |item| * radius.

Texts differ mostly in terms that the item lacks, which makes such a ball wide.  So
a node also has a radius for each term, how far its documents exceed the centroid
there, and the lower of both bounds counts:

    item * (centroid + radii).

A search opens the node with the highest such bound first, scores the documents
of leaves exactly, and ends when no bound reaches the score of the k-th best
document so far.  Later blocks of a task start from that score.  Bounds are
rounded up by more than the error of their sums, so no document is missed.

For tight bounds, only terms of the items count, and impacts and weights are
both taken with the square root of the term's weight: frequent terms, which say
little, then hardly widen a ball.  Documents go to tasks by their rarest item
term, so that copies and documents with the same passage share a block.

Terms are letters and digits, with A-Z read as a-z.  A null text has none.
Repeated rows of ``items`` count once; an item without terms, or whose terms no
document has, gets no rows.  Repeated documents are ranked like others.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.storage import keep, read
from platewise.llm.words import hashed_words, text_blocks, word_bytes

_WORD_BYTES = word_bytes(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
# Items searched together: so many, or so many characters of text.
ITEMS, ITEM_CHARS = 1024, 1 << 20
# Cells (documents times terms) of a block, and documents of a leaf.
CELLS, LEAF = 1 << 23, 16
# Relative errors that bounds allow for, of single values and of double sums.
ROUNDED, SLACK = 2.0 ** -20, 2.0 ** -30


class Node(NamedTuple):
    start: int
    end: int
    children: tuple[int, ...]


def term_counts(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> DataFrame:
    """(doc_id, n, terms, counts) per row: all its terms with repeats, and those of
    the sorted ``vocabulary`` of term hashes by their places in it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                words = hashed_words(data, offsets, _WORD_BYTES)
                place = np.searchsorted(vocabulary, words.hashes)
                place[place == len(vocabulary)] = 0
                known = np.flatnonzero(vocabulary[place] == words.hashes)
                of = np.searchsorted(words.first[1:], known, side="right")
                cells, counts = np.unique(of * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(cells, np.arange(end - row + 1) * len(vocabulary))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v.astype(np.int32)))
                         for v in (cells % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(words.first)), *lists],
                    names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        scan, "doc_id long, n long, terms array<int>, counts array<int>")


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[Node], np.ndarray, np.ndarray, np.ndarray]:
    """A ball tree over the rows of ``points``: their order in it, its nodes (the
    first is the root), and each node's centroid, radius, and radius per column."""
    order, nodes, centres, radii, excess = np.arange(len(points)), [], [], [], []
    open_nodes = [(0, len(points), None)]
    children: dict[int, list[int]] = {}
    while open_nodes:
        start, end, parent = open_nodes.pop()
        number = len(nodes)
        if parent is not None:
            children[parent].append(number)
        own = points[order[start:end]]
        centre = own.mean(axis=0, dtype=np.float64).astype(np.float32)
        far = np.einsum("ij,ij->i", own - centre, own - centre, dtype=np.float64)
        nodes.append(Node(start, end, ()))
        centres.append(centre)
        radii.append(math.sqrt(far.max()))
        excess.append(own.max(axis=0) - centre)
        children[number] = []
        if end - start > LEAF and far.max() > 0:
            one = own[far.argmax()]
            other = own[np.einsum("ij,ij->i", own - one, own - one).argmax()]
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own @ (other - one), middle)]
            open_nodes += [(start, start + middle, number), (start + middle, end, number)]
    nodes = [n._replace(children=tuple(children[k])) for k, n in enumerate(nodes)]
    return order, nodes, np.array(centres), np.array(radii), np.array(excess)


class Search:
    """The best ``k`` documents of each item over all blocks given to ``add``."""

    def __init__(self, items: list[dict[int, int]], weights: np.ndarray, k: int):
        self.k, self.best = k, [[] for _ in items]
        self.terms = [np.array(sorted(i), np.int64) for i in items]
        self.weights = [weights[t] * [i[x] for x in t.tolist()] for t, i in zip(self.terms, items)]
        self.root = np.sqrt(weights)
        self.scaled = np.zeros((len(weights), len(items)))
        for k, (t, w) in enumerate(zip(self.terms, self.weights)):
            self.scaled[t, k] = w / np.maximum(self.root[t], 1)
        self.length = np.linalg.norm(self.scaled, axis=0)
        self.scored = 0

    def add(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search a block: document ids, and a row of impacts for each."""
        order, nodes, centres, radii, excess = build_tree((impacts * self.root).astype(np.float32))
        ids, columns = ids[order], np.ascontiguousarray(impacts[order].T)
        centres = centres.astype(np.float64)
        # Points, centroids and radii are rounded to 24 bits.
        reach = radii + ROUNDED * (np.linalg.norm(centres, axis=1) + radii)
        ball = centres @ self.scaled + reach[:, None] * self.length
        by_term = (centres + excess + ROUNDED * (centres + np.abs(excess))) @ self.scaled
        bounds = np.minimum(ball, by_term) * (1 + SLACK)
        for item, best in enumerate(self.best):
            own, weights = self.terms[item], self.weights[item]
            waiting = [(-bounds[0, item], 0)]
            while waiting:
                bound, number = heapq.heappop(waiting)
                least = best[0][0] if len(best) == self.k else 1
                if -bound < least:
                    break
                node = nodes[number]
                if node.children:
                    for child in node.children:
                        heapq.heappush(waiting, (-bounds[child, item], child))
                    continue
                self.scored += node.end - node.start
                scores = weights @ columns[own, node.start:node.end]
                for place in np.flatnonzero(scores >= least).tolist():
                    found = (int(scores[place]), -int(ids[node.start + place]))
                    if len(best) < self.k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)


def _ranked(docs: DataFrame, items: list[tuple[int, str]], k: int, text: str) -> DataFrame:
    """``best_documents`` for items that fit one search."""
    every = [hashed_words(data, offsets, _WORD_BYTES)
             for _, _, data, offsets in text_blocks(pa.array([t for _, t in items], pa.string()))]
    hashes = [w.hashes[a:b] for w in every for a, b in zip(w.first[:-1], w.first[1:])]
    vocabulary = np.unique(np.concatenate(hashes))
    schema = "item_id long, doc_id long, score long"
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    vectors = keep(term_counts(docs, vocabulary, text), "term-counts")
    count, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most one row per term of the items.
    frequency = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        frequency[r["term"]] = r["n"]
    weights = np.floor(1000 * np.log((2 * count + 2) / (2 * frequency + 1))).astype(np.int64)
    wanted = [Counter(np.searchsorted(vocabulary, h).tolist()) for h in hashes]
    rows = max(1, CELLS // len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(wanted, weights, k)
        for batch in batches:
            for start in range(0, len(batch), rows):
                ids, n, terms, counts = (c.slice(start, rows) for c in batch.columns)
                sizes = np.diff(terms.offsets.to_numpy())
                tf, n = counts.flatten().to_numpy().astype(np.int64), n.to_numpy()
                m = np.repeat(100 - 75 + 75 * n * count // length, sizes)
                impacts = np.zeros((len(ids), len(vocabulary)), np.int32)
                impacts[np.repeat(np.arange(len(ids)), sizes), terms.flatten().to_numpy()] = 10**9 * tf // (1000 * tf + 8 * m)
                found.add(ids.to_numpy(zero_copy_only=False), impacts)
        out = [(items[i][0], -doc, score) for i, best in enumerate(found.best) for score, doc in best]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["item_id", "doc_id", "score"])

    by_weight = F.array(*[F.lit(int(w)) for w in weights])
    rarest = F.array_max(F.transform("terms", lambda t: F.struct(F.get(by_weight, t), t)))
    matching = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return matching.repartitionByRange(rarest, F.xxhash64("terms"), "doc_id").mapInArrow(search, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a score above 0
    for each row (item_id, text) of ``items``; equal scores by doc_id.

    A document's impact for a term grows with its count there and falls with the
    document's length; a term's weight falls with the number of documents that
    have it.  Documents are read once for every ITEMS items.
    """
    found, group, chars = [], [], 0
    rows = items.select(F.col("item_id").cast("long"), F.col(text).alias("text")).where("text is not null").distinct()
    for item in rows.toLocalIterator():
        if group and (len(group) == ITEMS or chars + len(item["text"]) > ITEM_CHARS):
            found.append(keep(_ranked(docs, group, k, text), "ranked"))
            group, chars = [], 0
        group.append((item["item_id"], item["text"]))
        chars += len(item["text"])
    found.append(_ranked(docs, group or [(0, "")], k, text))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
