"""Choosing one row per key by a lexicographic ordering of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns rank highest.

    Columns are compared left to right, NULL lowest, text by code point, as
    a struct; identical rows collapse.  This is a partial-then-final
    aggregate, so repeated rows are combined before the shuffle.
    Returns ``keys`` followed by the ``order`` columns.
    """
    packed = F.struct(*[F.col(c) for c in order]).alias("_best")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
              .select(*keys, *[F.col("_best")[c].alias(c) for c in order]))
