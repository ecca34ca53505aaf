"""Append-only tables of per-batch results, safe under batch replays.

Each micro-batch appends rows tagged with its batch id, partitioned by it.
Spark re-runs a failed batch with the same id and input, so a batch may
appear twice; ``read_deduplicated`` keeps one copy per (batch, key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("append").partitionBy(BATCH).parquet(path))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All logged rows (``schema`` plus the batch id); empty before any batch."""
    full = f"{schema}, {BATCH} bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def read_deduplicated(spark: SparkSession, path: str, schema: str,
                      keys: Sequence[str]) -> DataFrame:
    """Logged rows with replayed copies removed: one row per (batch, keys)."""
    return read_log(spark, path, schema).dropDuplicates([BATCH, *keys])
