"""Linking documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact.  Two sets of similarity ``percent`` / 100 differ in a number
of n-grams that their sizes bound, say H.  Hashing deals the n-grams of every
set of a band of sizes to the same number of segments, more than H of them, so
most segments of two similar sets are the same.  The hash of a segment is a key
under which sets meet.  Segments with few n-grams are shared by many unrelated
sets and so cost the most; every set therefore gives only the keys of its H + 1
fullest segments.  Equal segments are equally full, so two similar sets still
share at least one of these keys.

A key that only few sets share gives all their pairs.  A key that many share,
as in a large group of near copies, gives pairs with one central set only.
Sets that are not similar to the central one meet the others again under the
n-grams in which they differ from it (see ``_difference_keys``), and so on for
such keys that many share.  So a group costs in proportion to its size, also
where most of its pairs are just not similar enough.  All pairs found are
checked on their whole sets, except those that differ too much already in how
many n-grams fall into each bucket of a hash (see ``bucket_counts``).

Words are separated by white space, with A-Z read as a-z.  A text with fewer
words than ``size`` is one n-gram; one without words, or null, has an empty set
and no links.  Sets are named by a 64-bit hash, so documents with equal sets
(repeated rows and ids too) are compared once and always end up together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.storage import keep, read
from platewise.llm.words import hashed_words, mix, ngrams, text_blocks, word_bytes

_WORD_BYTES = word_bytes(r"[^\x20\x09-\x0D]")
# Sets under one key of which all pairs are compared.
FEW = 8
# So many times more may share an n-gram in which they differ from a central set:
# such keys are rare, and further rounds would cost more than their pairs.
MORE = 32


def bands(largest: int, percent: int) -> np.ndarray:
    """First sizes of the bands up to ``largest`` and of three more: a set's
    partners lie in its own band or in one beside it."""
    edges = [1]
    while len(edges) < 4 or edges[-4] <= largest:
        edges.append(max(edges[-1] * 3 // 2, edges[-1] * 100 // percent) + 1)
    return np.array(edges)


def most_differences(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that only one of two similar sets of these sizes can hold."""
    return (one + other) * (100 - percent) // (100 + percent)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, one after the other, and their ends."""
    words = hashed_words(data, offsets, _WORD_BYTES)
    grams, sets = ngrams(words.hashes, size), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        own = grams[a:b - size + 1] if b - a >= size else ngrams(words.hashes[a:b], b - a)[:1]
        own = np.sort(own)
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def segment_sums(shingles: np.ndarray, segment: np.ndarray, count: int) -> np.ndarray:
    """Sum modulo 2**64 of the n-grams in each segment."""
    total = np.zeros(count, np.uint64)
    for shift in (0, 22, 44):  # parts that stay exact in floating point
        part = (shingles >> np.uint64(shift)) & np.uint64((1 << 22) - 1)
        sums = np.bincount(segment, part.astype(np.float64), count)
        total += sums.astype(np.uint64) << np.uint64(shift)
    return total


def bucket_counts(shingles: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Per set, how many of its n-grams (255 at most) fall into each bucket of a
    hash.  Buckets are a power of two, about as many as n-grams."""
    sizes = np.diff(ends)
    buckets = 1 << np.maximum(np.frexp(sizes)[1].astype(np.int64) - 1, 0)
    first = np.concatenate(([0], np.cumsum(buckets)))
    place = (shingles & np.repeat(buckets - 1, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(np.repeat(first[:-1], sizes) + place, minlength=first[-1])
    counts = np.minimum(counts, 255).astype(np.uint8)
    return [counts[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def least_differences(one: bytes, other: bytes) -> int:
    """N-grams that only one of two sets holds: at least so many, by their bucket counts."""
    few, many = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    folded = many.reshape(-1, len(few)).sum(axis=0, dtype=np.int64)
    return int(np.abs(folded - few).sum())


def held_once(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The n-grams that only one of two sets holds."""
    both = np.sort(np.concatenate((one, other)))
    edge = np.concatenate(([True], both[1:] != both[:-1], [True]))
    return both[edge[1:] & edge[:-1]]


def differences(one: bytes, other: bytes) -> int:
    """How many n-grams only one of two whole sets holds."""
    return len(held_once(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)))


class Segments(NamedTuple):
    """The segments of a block's sets, set by set: per set the number of keys it
    must give and its first segment; per n-gram its hash and segment; per segment
    its set, number of n-grams, sum of their hashes and salt."""

    wanted: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    segment: np.ndarray
    of: np.ndarray
    held: np.ndarray
    sums: np.ndarray
    salt: np.ndarray


def segments(shingles: np.ndarray, ends: np.ndarray, percent: int, up: int) -> Segments:
    """Deal n-grams to segments, to meet sets of the own band of sizes (``up`` 0)
    or larger ones of the next band (1)."""
    sizes = np.diff(ends)
    edges = bands(int(sizes.max(initial=1)), percent)
    band = np.maximum(np.searchsorted(edges, sizes, side="right") - 1, 0) + up
    largest = edges[band + 1] - 1
    partner = np.minimum(sizes * 100 // percent, largest)
    some = (sizes > 0) & (partner >= edges[band])
    wanted = np.where(some, most_differences(sizes, partner, percent) + 1, 0)
    counts = most_differences(largest, largest, percent) + 1
    counts = np.where(some, counts + counts // 6, 0)  # spare ones, to leave thin ones out
    first = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(sizes)), np.where(some, sizes, 0))
    hashes = mix(shingles[np.repeat(some, sizes)])
    segment = first[owner] + (hashes % counts[owner].astype(np.uint64)).astype(np.int64)
    total = int(first[-1])
    of = np.repeat(np.arange(len(sizes)), counts)
    place = (np.arange(total) - first[of]).astype(np.uint64)
    return Segments(wanted, first, hashes, segment, of, np.bincount(segment, minlength=total),
                    segment_sums(hashes, segment, total),
                    mix((band[of].astype(np.uint64) << np.uint64(40)) + place))


def segment_keys(shingles: np.ndarray, ends: np.ndarray, percent: int, up: int):
    """Keys of the fullest segments of every set: set and key of each."""
    s = segments(shingles, ends, percent, up)
    keys = mix(s.sums ^ s.salt)
    order = np.lexsort((keys, -s.held, s.of))
    chosen = order[np.arange(len(order)) - s.first[s.of] < s.wanted[s.of]]
    return s.of[chosen], keys[chosen]


def set_table(docs: DataFrame, size: int, percent: int, text: str) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles, node (name of
    the set), keys (none where the same task has given those of an equal set)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                shingles, ends = shingle_sets(data, offsets, size)
                count, sizes = end - row, np.diff(ends)
                owner = np.repeat(np.arange(count), sizes)
                node = mix(segment_sums(mix(shingles), owner, count)).view(np.int64)
                new = np.array([n not in seen and not seen.add(n) for n in node.tolist()], bool)
                new_ends = np.concatenate(([0], np.cumsum(np.where(new, sizes, 0))))
                new_shingles = shingles[np.repeat(new, sizes)]
                (of, keys), (of_up, keys_up) = (
                    segment_keys(new_shingles, new_ends, percent, up) for up in (0, 1))
                of, keys = np.concatenate((of, of_up)), np.concatenate((keys, keys_up))
                lengths = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=count))))
                keys = keys[np.argsort(of, kind="stable")].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, count), batch.column(2).slice(row, count),
                     pa.array(sizes), pa.array(node),
                     pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(keys))],
                    names=["doc_id", "text_hash", "n_shingles", "node", "keys"])

    rows = docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text))
    return rows.mapInArrow(scan, "doc_id long, text_hash long, n_shingles long, node long, "
                                 "keys array<long>")


def _sets_of(nodes: DataFrame, table: DataFrame, docs: DataFrame, size: int, text: str) -> DataFrame:
    """For ``nodes``, built again from one document of each: node, n (size of the
    set), shingles (8 bytes each, sorted) and buckets (see ``bucket_counts``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                shingles, ends = shingle_sets(data, offsets, size)
                whole = [shingles[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(ends)),
                     pa.array(whole, pa.binary()), pa.array(bucket_counts(shingles, ends), pa.binary())],
                    names=["node", "n", "shingles", "buckets"])

    absent = F.lit(-2**63)
    chosen = (table.select("node", F.coalesce("doc_id", absent).alias("_id"),
                           "text_hash").join(nodes, "node")
              .groupBy("node").agg(F.min(F.struct("_id", "text_hash")).alias("one"))
              .select("node", "one.*"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), absent).alias("_id"),
                        F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = texts.join(chosen, ["_id", "text_hash"]).select("node", "text")
    return found.mapInArrow(scan, "node long, n long, shingles binary, buckets binary").dropDuplicates(
        ["node"])


def _shared(rows: DataFrame) -> DataFrame:
    """The rows (key, node) whose key several nodes share, each once, with the
    key's number of rows ``n``."""
    by_node = Window.partitionBy("key").orderBy("node")
    whole = by_node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.select("*", F.first("node").over(whole).alias("first"),
                        F.last("node").over(whole).alias("last"), F.count("*").over(whole).alias("n"),
                        F.lag("node").over(by_node).alias("before"))
            .where("first != last and (before is null or before != node)").select("key", "node", "n"))


def _pairs_under(rows: DataFrame, apart: str | None = None) -> DataFrame:
    """All pairs (a, b) of the nodes that share a key; for keys of few nodes.
    With ``apart``, only pairs that differ in this column."""
    name = F.col(apart) if apart else F.col("node")
    groups = rows.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("node", name.alias("name")))).alias("nodes"))
    pairs = groups.select("nodes", F.posexplode("nodes").alias("place", "a")).select(
        "a", F.explode(F.slice("nodes", F.col("place") + 2, F.size("nodes"))).alias("b"))
    return pairs.where("a.name != b.name").select("a.node", F.col("b.node").alias("other")).toDF("a", "b")


def _undecided(keys: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose key is shared by several components, with
    ``component``.  Links between sets of one component would say nothing new."""
    named = keys.join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = named.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"))
    return named.join(several.where("one != other").select("key"), "key")


def _within(pairs: DataFrame, sets: DataFrame, column: str, differ: Callable[[bytes, bytes], int],
            percent: int) -> DataFrame:
    """The pairs that, going by ``column`` of ``sets``, differ in no more n-grams
    than similar sets of their sizes can."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (batch.column(k).to_pylist() for k in (4, 5))
            most = most_differences(*(batch.column(k).to_numpy() for k in (2, 3)), percent)
            near = np.fromiter(map(differ, one, other), np.int64, len(one)) <= most
            yield batch.select(["a", "b"]).filter(pa.array(near))

    a = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col(column).alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col(column).alias("of_b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "n_a", "n_b", "of_a", "of_b")
    return both.mapInArrow(check, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    likely = _within(pairs.where("a < b").distinct(), sets, "buckets", least_differences, percent)
    return _within(likely, sets, "shingles", differences, percent)


def _ranked(shared: DataFrame, few: int) -> DataFrame:
    """With ``rank``: higher for sets that share their keys of more than ``few`` sets
    with more others.  The lower 48 bits are the node's, so that ranks differ."""
    others = F.sum(F.when(F.col("n") > few, F.col("n")).otherwise(0)).over(Window.partitionBy("node"))
    return shared.withColumn("rank", F.shiftleft((F.log2(others + 1) * 512).cast("long"), 48).bitwiseOR(
        F.col("node").bitwiseAND(F.lit((1 << 48) - 1))))


def _best_centres(groups: DataFrame) -> DataFrame:
    """(key, centre): the set of highest rank that shares a key with one of the key's sets."""
    first = groups.groupBy("key").agg(F.max("rank").alias("best"), F.max_by("node", "rank").alias("centre"))
    of_node = groups.select("key", "node").join(first, "key").groupBy("node").agg(
        F.max("best").alias("best"), F.max_by("centre", "best").alias("centre"))
    return groups.select("key", "node").join(of_node, "node").groupBy("key").agg(
        F.max_by("centre", "best").alias("centre"))


def _compared(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each set of ``stars`` against the centre of its group: ``excess`` (above 0
    where the two are not similar), the sizes n and n_centre, and the first
    n-grams that the set has added to the centre and removed from it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, n_centre = (batch.column(k).to_numpy() for k in (3, 4))
            # A similar set lacks at most so many of the added ones, and has at most so
            # many of the removed ones, so the next is shared.
            lacks = (n * (100 - percent) // 100 + 1).tolist()
            has = (n * (100 - percent) // percent + 1).tolist()
            # One order for all sets of a group, but another in each group: otherwise the
            # same n-grams of a common passage would come first in every round.
            salts = mix(batch.column(2).to_numpy().view(np.uint64))
            differ, added, removed = [], [], []
            wholes = zip(batch.column(5).to_pylist(), batch.column(6).to_pylist())
            for k, (own, other) in enumerate(wholes):
                own = np.frombuffer(own, np.uint64)
                once = held_once(own, np.frombuffer(other, np.uint64))
                differ.append(len(once))
                once = once[np.argsort(mix(once ^ salts[k]))]
                is_own = own[np.minimum(np.searchsorted(own, once), len(own) - 1)] == once
                added.append(once[is_own][:lacks[k]].view(np.int64))
                removed.append(once[~is_own][:has[k]].view(np.int64))
            excess = (100 + percent) * np.array(differ, np.int64) - (100 - percent) * (n + n_centre)
            grams = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(excess), pa.array(added, grams), pa.array(removed, grams)],
                names=["node", "rank", "centre", "n", "n_centre", "excess", "added", "removed"])

    own = sets.select("node", "n", F.col("shingles").alias("own"))
    centre = sets.select(F.col("node").alias("centre"), F.col("n").alias("n_centre"),
                         F.col("shingles").alias("other"))
    # The sets' own n-grams come last: rows are then dealt to tasks by set, and not
    # a whole group to the task of its centre.
    both = stars.join(centre, "centre").join(own, "node").select(
        "node", "rank", "centre", "n", "n_centre", "own", "other")
    return both.mapInArrow(compare, "node long, rank long, centre long, n long, n_centre long, "
                                    "excess long, added array<long>, removed array<long>")


def _difference_keys(compared: DataFrame, percent: int) -> DataFrame:
    """Keys (key, node, rank) under which every set that is not similar to its
    centre meets all sets of the group that it is similar to.

    Let x be such a set and y similar to x.  If y is at least as large as the
    centre, both have added a common n-gram to it; otherwise the distance
    between x and y would exceed that between x and the centre by more than
    their sizes allow.  If y is smaller by s, both have removed a common n-gram,
    and may share no added one only where the excess of x is at most
    2 * percent * s.  For those, keys also hold the binary length of s.
    """
    seeks = F.col("excess") > 0
    rows = compared.withColumn("smaller", F.col("n_centre") - F.col("n"))
    least = F.expr(f"(excess + {2 * percent - 1}) div {2 * percent}")
    most = F.expr(f"n_centre - (n * {percent} + 99) div 100")
    step = lambda s: F.length(F.bin(s))
    added = rows.select("centre", "node", "rank", F.lit(0).alias("step"),
                        F.when(seeks, 3).otherwise(1).alias("role"), F.explode("added").alias("gram"))
    removed = rows.where("smaller > 0").select(
        "centre", "node", "rank", step(F.col("smaller")).alias("step"), F.lit(1).alias("role"),
        F.explode("removed").alias("gram"))
    sought = (rows.where(seeks & (most >= least))
              .withColumn("step", F.explode(F.sequence(step(least), step(most))))
              .select("centre", "node", "rank", "step", F.lit(2).alias("role"),
                      F.explode("removed").alias("gram")))
    keys = (added.unionByName(removed).unionByName(sought)
            .groupBy(F.xxhash64("centre", "step", "gram").alias("key"), "node")
            .agg(F.max("rank").alias("rank"), F.bit_or("role").alias("role")))
    # Of use are keys of several sets, of which one seeks and one can be found.
    useful = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_or("role").alias("roles"))
              .where("n > 1 and roles = 3").drop("roles"))
    return keys.drop("role").join(useful, "key")


def similar_sets(table: DataFrame, docs: DataFrame, size: int, percent: int, text: str,
                 few: int = FEW) -> DataFrame:
    """(node, component) for the sets of ``table`` that have a link."""
    shared = _shared(table.select(F.explode("keys").alias("key"), "node"))
    # The least edited copy of a group shares its keys with the most others.
    shared = keep(_ranked(shared, few), "shared-keys")
    sets = keep(_sets_of(shared.select("node").distinct(), table, docs, size, text), "sets")
    small = shared.where(F.col("n") <= few).select("key", "node")
    links = keep(_linked(_pairs_under(small), sets, percent), "links")
    groups = shared.where(F.col("n") > few).drop("n")
    # A centre need not have every key of the group itself: any set can be the centre of a
    # key, so a key takes the best one among all centres of its sets.
    centres = _best_centres(groups)
    while not groups.isEmpty():
        stars = (groups.join(centres, "key").where("node != centre")
                 .select("node", "rank", "centre").distinct())
        compared = keep(_compared(stars, sets, percent), "compared")
        links = links.unionByName(compared.where("excess <= 0").select(
            F.col("node").alias("a"), F.col("centre").alias("b")))
        names = connected_components(links)
        rest = keep(_undecided(_difference_keys(compared, percent), names), "difference-keys")
        found = _linked(_pairs_under(rest.where(F.col("n") <= MORE * few), "component"), sets, percent)
        # One link between each two components says as much as many.
        links = names.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
            keep(found, "links"))
        groups = rest.where(F.col("n") > MORE * few).drop("n", "component")
        # The order by rank is the same in all rounds and a centre has no part in the
        # groups that it leaves behind, so the rounds come to an end.
        centres = groups.groupBy("key").agg(F.max_by("node", "rank").alias("centre"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles (size of its set) and
    component_id, the smallest doc_id that links lead to, itself included."""
    table = keep(set_table(docs, size, percent, text), "shingle-keys")
    found = similar_sets(table, docs, size, percent, text)
    rows = table.drop("keys").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = rows.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document: linked are documents whose
    sets of three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicates(read(spark, root, "documents"), size=3, percent=90).drop("text_hash")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies (that with the smallest doc_id),
    with the columns of ``docs``.  Of rows with that doc_id and equal text one
    stays, also if it has no words; other documents without words all stay."""
    groups = near_duplicates(docs, size, percent)
    first = (groups.where("n_shingles > 0").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("_one")).select("_one"))
    first = first.unionByName(groups.where("n_shingles = 0").select(
        F.struct("doc_id", "text_hash").alias("_one"))).distinct()
    kept = docs.withColumn("_one", F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                            F.xxhash64("text").alias("text_hash")))
    kept = kept.join(first.select(F.col("_one").alias("_kept")),
                     F.col("_one").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.dropDuplicates(["_one"]).select(*[F.col(f"`{c}`") for c in docs.columns])
