"""Cutting a corpus into shards of near equal size that hold similar documents.

The shards are the leaves of a k-d tree over document metadata.  Every node is
cut at the weighted median of its widest dimension, weighted by bytes, until the
leaves have the wanted size.  (A node of an odd number of leaves is cut in that
proportion.)  A reader that wants one language, source or length then opens few
shards.

Dimensions are the given columns and the logarithm of the size, each scaled to
its range in the corpus.  Text columns count by their first six bytes, which
keeps their order; null comes first.  Documents with equal values are ordered by
a hash of the text.

Copies of a text share one point, with the metadata of their least row, and so
one shard.  Only groups of copies above PIECE of a shard are split, into pieces
below that size, as they would make shards unequal.  A null text is an empty one.
Repeated rows are rows like others; an empty table has no shards.

Only column functions are used.  Medians are found by counting bytes in bins and
looking again into the bin that holds the median, so no task sorts a node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.llm.storage import keep, read
from platewise.operators.row_ids import assign_row_ids

DIMENSIONS = ("lang", "source")
# Bytes that a row takes besides its text.
ROW_BYTES = 16
# Largest part of a shard that one group of copies may take without being split.
PIECE = 0.05
# A coordinate is a whole number: so many bits for the scaled value, the text's
# hash and the piece of a group.
VALUE_BITS, HASH_BITS, PIECE_BITS = 20, 30, 12
# Bins counted in one pass over all nodes; a node has at least LEAST_BINS.
BINS, LEAST_BINS = 1 << 16, 16


def _value(docs: DataFrame, name: str) -> Column:
    """A column as a number that keeps its order."""
    column = F.col(f"`{name}`")
    kind = docs.select(column).dtypes[0][1]
    if kind in ("string", "binary") or kind.startswith(("char", "varchar")):
        prefix = F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0")
        return F.conv(prefix, 16, 10).cast("double")
    return (F.unix_micros(column.cast("timestamp")) if kind in ("date", "timestamp", "timestamp_ntz")
            else column).cast("double")


def text_rows(docs: DataFrame, dimensions: Sequence[str], text: str) -> DataFrame:
    """What sharding needs of every document, without its text."""
    content = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(content).cast("long") + ROW_BYTES
    return docs.select(
        "doc_id", size.alias("size"), F.crc32(content).alias("text_crc32"), F.xxhash64(content).alias("text_hash"),
        F.array(*[F.coalesce(_value(docs, d), F.lit(-1.0)) for d in dimensions], F.log2(size)).alias("values"))


def _pieces(rows: DataFrame, most: float) -> DataFrame:
    """``rows`` with ``piece``, which splits groups of copies above ``most`` bytes."""
    groups = rows.groupBy("text_hash", "size").agg(F.sum("size").alias("bytes"))
    # There are at most (bytes of the corpus) / most of them.
    large = groups.where((F.col("bytes") > most) & (F.col("bytes") > F.col("size"))).select(
        "text_hash", "size", F.ceil(F.col("bytes") / most).alias("pieces"))
    return rows.join(F.broadcast(large), ["text_hash", "size"], "left").withColumn(
        "piece", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.coalesce("pieces", F.lit(1)))).drop("pieces")


def _points(rows: DataFrame, dims: int) -> DataFrame:
    """One row per group of copies (or piece of one), with its bytes and coordinates."""
    groups = rows.groupBy("text_hash", "size", "piece").agg(
        F.sum("size").alias("bytes"), F.min("values").alias("values"))
    value = [F.col("values")[d] for d in range(dims)]
    ends = groups.agg(*[f(value[d]).alias(f"{n}{d}") for d in range(dims)
                        for n, f in (("least", F.min), ("most", F.max))])
    low = F.pmod("text_hash", F.lit(1 << HASH_BITS)) * (1 << PIECE_BITS) + F.pmod("piece", F.lit(1 << PIECE_BITS))
    scaled = [F.coalesce(F.try_divide(value[d] - F.col(f"least{d}"), F.col(f"most{d}") - F.col(f"least{d}")),
                         F.lit(0.0)) for d in range(dims)]
    place = [F.floor(s * ((1 << VALUE_BITS) - 1)) * (1 << HASH_BITS + PIECE_BITS) + low for s in scaled]
    return groups.join(F.broadcast(ends)).select("text_hash", "size", "piece", "bytes",
                                                 F.array(*place).alias("at"))


def _medians(points: DataFrame, dims: int, fine: float) -> DataFrame:
    """Per node of more than one leaf: (node, dim, cut, half).  Points above ``cut``
    in dimension ``dim`` go to the node numbered ``half`` higher.  A bin of at most
    ``fine`` bytes isn't looked into."""
    inner = points.where("leaves > 1")
    at = [F.col("at")[d] for d in range(dims)]
    width = F.array(*[F.shiftright(F.max(a), HASH_BITS + PIECE_BITS) - F.shiftright(F.min(a), HASH_BITS + PIECE_BITS)
                      for a in at])
    nodes = keep(inner.groupBy("node", "leaves").agg(
        F.sum("bytes").alias("bytes"), width.alias("width"), F.array(*map(F.min, at)).alias("least"),
        F.array(*map(F.max, at)).alias("most")).select(
            "node", F.expr("leaves div 2").alias("half"), (F.array_position("width", F.array_max("width")) - 1)
            .cast("int").alias("dim"), "least", "most", F.expr("bytes * (leaves div 2) / leaves").alias("goal"))
        .select("node", "half", "dim", "goal", F.col("least")[F.col("dim")].alias("low"),
                F.col("most")[F.col("dim")].alias("high"), F.lit(0).cast("long").alias("before"),
                F.lit(False).alias("found")), "nodes")
    bins = max(LEAST_BINS, BINS // max(1, nodes.count()))
    while not nodes.where("not found").isEmpty():
        step = F.expr(f"(high - low) div {bins} + 1")
        place = F.col("at")[F.col("dim")]
        binned = (inner.join(F.broadcast(nodes.where("not found").withColumn("step", step)), "node")
                  .where(place.between(F.col("low"), F.col("high")))
                  .groupBy("node", F.call_function("div", place - F.col("low"), F.col("step")).alias("bin"))
                  .agg(F.sum("bytes").alias("bytes"), F.min(place).alias("first"), F.max(place).alias("last")))
        in_order = Window.partitionBy("node").orderBy("bin")
        upto = binned.select("*", F.sum("bytes").over(in_order).alias("upto")).join(
            F.broadcast(nodes.where("not found").drop("found")), "node").withColumn("upto", F.col("upto") + F.col("before"))
        # The first bin that reaches the goal.
        chosen = upto.where("upto >= goal and upto - bytes < goal")
        below = F.col("upto") - F.col("bytes")
        single = (F.col("first") == F.col("last")) | (F.col("bytes") <= fine)
        nearer = F.col("upto") - F.col("goal") <= F.col("goal") - below
        nodes = keep(nodes.where("found").unionByName(chosen.select(
            "node", "half", "dim", "goal", F.col("first").alias("low"),
            F.when(single & ~nearer, F.col("first") - 1).otherwise(F.col("last")).alias("high"),
            below.alias("before"), single.alias("found"))), "nodes")
    return nodes.select("node", "dim", F.col("high").alias("cut"), "half")


def kd_leaves(points: DataFrame, dims: int, shards: int, fine: float) -> DataFrame:
    """``points`` with ``node``, the number of their leaf from 0 to ``shards`` - 1."""
    # A node has the number of its first leaf.
    points = points.withColumns({"node": F.lit(0), "leaves": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards))):
        cuts = _medians(points, dims, fine)
        upper = F.coalesce(F.col("at")[F.col("dim")] > F.col("cut"), F.lit(False))
        half = F.coalesce(F.col("half"), F.lit(0)).cast("int")
        # At most one row per shard.
        points = points.join(F.broadcast(cuts), "node", "left").select(
            *[c for c in points.columns if c not in ("node", "leaves")],
            F.when(upper, F.col("node") + half).otherwise(F.col("node")).alias("node"),
            F.when(upper | (half == 0), F.col("leaves") - half).otherwise(half).alias("leaves"))
    return points


def _sharded(docs: DataFrame, shards: int | None, target_bytes: int, dimensions: Sequence[str],
             text: str) -> DataFrame:
    rows = keep(text_rows(docs, dimensions, text), "text-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    target = max(1.0, total / shards)
    rows = _pieces(rows, PIECE * target)
    dims = len(dimensions) + 1
    points = keep(_points(rows, dims), "points")
    leaves = kd_leaves(points, dims, shards, PIECE * target / 16)
    return rows.join(leaves.select("text_hash", "size", "piece", F.col("node").alias("shard")),
                     ["text_hash", "size", "piece"])


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30,
                    dimensions: Sequence[str] = DIMENSIONS, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, size (bytes of the text and ROW_BYTES),
    text_crc32, shard, and slot, its place in the shard in order of doc_id from 0.
    Without ``shards``, there are as many as have about ``target_bytes``."""
    placed = _sharded(docs, shards, target_bytes, dimensions, text).select("doc_id", "size", "text_crc32", "shard")
    return assign_row_ids(placed, [F.col("doc_id"), F.col("text_crc32")], "slot", within=["shard"], first=0)


def write_shards(docs: DataFrame, path: str, target_bytes: int = 1 << 30,
                 dimensions: Sequence[str] = DIMENSIONS, text: str = "text") -> None:
    """Write ``docs`` to the new folder ``path``, one Parquet folder per shard.
    A column of ``docs`` named shard is replaced."""
    placed = _sharded(docs, None, target_bytes, dimensions, text).select(
        F.struct("doc_id", "text_hash").alias("_row"), "shard").distinct()
    row = F.struct("doc_id", F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"))
    both = docs.withColumn("_row", row).alias("d").join(placed.alias("p"), F.expr("d._row <=> p._row"))
    (both.select("p.shard", *[F.col(f"d.`{c}`") for c in docs.columns if c != "shard"])
     .repartition("shard").sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    rows = shard_documents(read(spark, root, "documents"), shards=40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                       "slot", F.lit(None).cast("int").alias("grown_shard"))
