"""Start a streaming query, drain what is available, and read its sink back.

Every job keeps its progress (source offsets, state and sink commits) in a
checkpoint folder, so a stopped job started again on the same folder
continues where it left off and writes nothing twice:

* ``append`` output goes to a Parquet file sink, whose commit log makes it
  exactly-once;
* ``update`` output goes through ``foreachBatch`` into an update log, which
  keeps one row per key and replaces what a replayed batch wrote before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from farelane.sources.sinks import write_batch
from farelane.streaming.update_log import UpdateLog


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(output=f"{folder}/output", checkpoint=f"{folder}/checkpoint")


def drain_append(
    stream: DataFrame,
    paths: StreamPaths,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
) -> None:
    """Process all available input in append mode into a Parquet file sink."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def drain_batches(
    stream: DataFrame,
    paths: StreamPaths,
    output_mode: str,
    handle: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process all available input through ``foreachBatch``.

    By default each batch's rows land in ``output/batch_id=N``; ``handle``
    replaces that with the caller's own idempotent writes.
    """
    fn = handle or (lambda df, batch_id: write_batch(df, paths.output, batch_id))
    (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def drain_updates(stream: DataFrame, paths: StreamPaths, keys: Sequence[str]) -> DataFrame:
    """Process all available input in update mode into a table with one row per key, and return that table."""
    log = UpdateLog(stream.sparkSession, paths.output, keys)
    drain_batches(stream, paths, "update", log.write)
    return log.current()


def window_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The windows that a stream still holds open, as its checkpoint records them."""
    operators = spark.read.format("state-metadata").load(paths.checkpoint).where("operatorName ilike '%statestoresave%'")
    return spark.read.format("statestore").option("operatorId", operators.first().operatorId).load(paths.checkpoint)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet folder, or an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_append(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything an append-mode stream has written so far."""
    return spark.read.parquet(paths.output)
