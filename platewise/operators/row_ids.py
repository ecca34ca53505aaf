"""Gap-free numbers in a total order, without a window over the whole table.

One range sort puts the rows in order over all tasks.  Each row keeps its
place within its range, and each range gets an offset: the number of rows in
the ranges before it.  Only those counts, one row per range, are brought
together.  The sorted rows are stored before they are counted, because Spark
draws new range bounds whenever it repeats such a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.sources.store import keep_rows


def assign_row_ids(df: DataFrame, order: Sequence[Column], id_col: str = "record_id",
                   within: Sequence[str] = (), first: int = 1) -> DataFrame:
    """Add ``id_col``, which numbers the rows from ``first`` in ``order``.

    With ``within``, every distinct combination of those columns (NULL is a
    value like others) has its own numbers.  A large one is spread over many
    tasks like the rest.  Rows equal in every key get distinct numbers in an
    arbitrary order.
    """
    groups = [F.col(c).asc_nulls_first() for c in within]
    keys = [*groups, *order]
    # The task's number in the high bits, the row's place in it in the low 33.
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()))
    placed = keep_rows(placed, "numbered")
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(*within, part.alias("_part")).agg(
        F.count("*").alias("_rows"), F.min("_at").alias("_start"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # What to take from a row's place to get its number.
    shifts = counts.select(
        *[F.col(c).alias(f"_g{k}") for k, c in enumerate(within)], F.col("_part"),
        (F.col("_start") - F.coalesce(F.sum("_rows").over(before), F.lit(0)) - first).alias("_shift"))
    same = part == F.col("_part")
    for k, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_g{k}"))
    # Without groups there is one row per range, which any task can hold.
    joined = placed.join(shifts if within else F.broadcast(shifts), same)
    return joined.select(*[F.col(f"`{c}`") for c in df.columns],
                         (F.col("_at") - F.col("_shift")).alias(id_col))
