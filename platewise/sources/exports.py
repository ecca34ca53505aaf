"""Appending exported files to a typed table, each export exactly once.

The rows of an export go to a folder of their own, and one row in the table's
load record then names that folder.  Only recorded folders are read, so an export
that was stopped half-way doesn't show, and loading it again completes it.  Giving
a recorded export again adds nothing.  Earlier rows are never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.tables import ddl, typed

_RECORD = "export string, folder string, loaded_at timestamp"


def _loaded(spark: SparkSession, path: str) -> dict[str, str]:
    """Folder by export, the first one where two runs loaded the same at once."""
    spark.createDataFrame([], _RECORD).write.mode("ignore").parquet(f"{path}/loads/none")
    rows = spark.read.schema(_RECORD).parquet(f"{path}/loads/*").groupBy("export").agg(
        F.min(F.struct("loaded_at", "folder"))["folder"].alias("folder"))
    return {r["export"]: r["folder"] for r in rows.collect()}


def append_exports(spark: SparkSession, path: str, table: str, exports: Mapping[str, DataFrame]) -> None:
    """Append the exports that aren't loaded yet to the table kept at ``path``.

    ``table`` names the declared columns.  A value goes to the column of the same
    name, whatever its position, and takes that column's type; text that can't be
    converted becomes NULL.
    """
    done = _loaded(spark, path)

    def load(name: str) -> None:
        # Every write has a folder of its own: writers of one folder disturb each other.
        folder = uuid.uuid4().hex
        typed(exports[name], table).write.parquet(f"{path}/rows/{folder}")
        spark.range(1).select(F.lit(name).alias("export"), F.lit(folder).alias("folder"),
                              F.current_timestamp().alias("loaded_at")).write.parquet(f"{path}/loads/{folder}")

    with ThreadPool(4) as pool:  # loads are small jobs that don't wait for each other
        pool.map(load, [name for name in exports if name not in done])


def appended_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All rows of the exports loaded so far."""
    folders = [f"{path}/rows/{folder}" for folder in _loaded(spark, path).values()]
    return spark.read.schema(ddl(table)).parquet(*folders) if folders else spark.createDataFrame([], ddl(table))
