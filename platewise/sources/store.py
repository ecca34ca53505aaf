"""Keeping job results as catalog tables that reruns replace atomically.

A table is written to a fresh version folder under the shared storage root,
then the catalog entry is pointed at it.  Readers see either the previous or
the new version, never a half-written one; a run stopped part-way leaves an
unused folder and the next run simply writes another version.  Nothing
is appended, so any number of reruns gives the same tables.  Earlier versions stay
on disk, as readers may still use them; remove them when no job runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.session import storage_root


def _q(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")


def save_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Write ``df`` as table ``database.name``, replacing any earlier version.

    Returns the table read back from the catalog.
    """
    spark = df.sparkSession
    version = f"v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
    path = f"{storage_root(spark)}/tables/{database}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    ensure_database(spark, database)
    qualified = f"{_q(database)}.{_q(name)}"
    if (spark.catalog.tableExists(qualified)
            and spark.table(qualified).schema.simpleString() == df.schema.simpleString()):
        # One change of the catalog: readers always find the table, old or new.
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    else:  # a new table, or other columns
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet",
                                  schema=df.schema)
    return spark.table(qualified)


def keep_rows(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it from there.

    Later steps start from the stored rows, so they repeat no work, and losing
    an executor costs none of them.
    """
    path = f"{storage_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_table(spark: SparkSession, database: str, name: str) -> None:
    """Remove the catalog entry; the version folders stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(database)}.{_q(name)}")


def read_saved(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{_q(database)}.{_q(name)}")
