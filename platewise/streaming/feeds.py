"""Reading raw tables as streams, and where stream state lives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from platewise.session import source_tag, state_path
from platewise.sources.tables import ddl, typed


def feed(spark: SparkSession, root: str, name: str,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw table ``name`` under ``root``, with its declared types.

    The feed is every file whose name starts with ``<name>.parquet`` (a single
    file, a folder of part files, or files added later); files are taken in
    arrival order, ``max_files_per_trigger`` at a time when given.
    """
    reader = spark.readStream.schema(ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed(reader.parquet(f"{root.rstrip('/')}/{name}.parquet*"), name)


# Layout version of stream state; a change to any batch-log format bumps it,
# so new code never resumes from state it cannot read.
STATE_VERSION = "v2"


def stream_dir(spark: SparkSession, root: str, job: str) -> str:
    """Durable folder of one streaming job over one source folder."""
    return state_path(spark, "streams", STATE_VERSION, source_tag(root), job)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source
    allows, record progress in ``checkpoint`` and stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
