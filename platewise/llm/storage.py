"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.session import storage_root
from platewise.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, with its stored columns."""
    return spark.read.parquet(table_path(root, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a result of this run, in the folder that all executors share."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it from there.

    Later steps then start from the stored rows: they repeat no work, and
    losing an executor costs none of them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
