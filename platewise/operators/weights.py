"""Compacting repeated rows into weighted rows and expanding them again.

Joins with non-broadcast tables, and windows per guest, run on the compacted
rows: one row per distinct combination with its multiplicity.  A guest
holding a third of all purchases then holds at most (days x products)
compacted rows, so no task receives a third of the data.  Where a report must
return every purchase, the weights are expanded at the very end, in bounded
chunks spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "_n"
# Rows generated per chunk when expanding weights.
CHUNK = 1024


def compact(df: DataFrame, cols: Sequence[str], weight: str = WEIGHT) -> DataFrame:
    """Distinct ``cols`` with the number of rows of each as ``weight``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(weight))


def expand(df: DataFrame, weight: str = WEIGHT, spread: Sequence[str] = ()) -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight column.

    Rows are first split into chunks of at most ``CHUNK`` copies; when
    ``spread`` names columns, the chunks are hash-partitioned on them plus the
    chunk number before the copies are generated, so one heavy row is
    expanded by many tasks.  Memory per generated array stays bounded.
    """
    w = F.col(weight)
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                       F.call_function("div", w - 1, F.lit(CHUNK)))))
    if spread:
        chunked = chunked.repartition(*[F.col(c) for c in spread], F.col("_chunk"))
    size = F.least(F.lit(CHUNK).cast("bigint"), w - F.col("_chunk") * CHUNK)
    return (chunked
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
            .drop("_chunk", "_copy", weight))
