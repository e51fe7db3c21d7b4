"""Message-log sources: Kafka topics (with the connector on the classpath) and
landed envelope tables of the same shape."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.messages import ENVELOPE


def topic_source(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting: str = "earliest",
    partitions: Sequence[int] | None = None,
    max_per_batch: int | None = None,
) -> DataFrame:
    """A topic read as a stream of envelopes ``(topic, partition, offset, timestamp, value)``.

    ``partitions`` assigns only those partitions instead of subscribing to the
    whole topic; ``max_per_batch`` caps the messages per micro-batch so a
    backlog is worked off in bounded steps. Progress lives in the query's
    checkpoint, so a restarted job resumes after the last committed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("startingOffsets", starting)
    )
    if partitions is None:
        reader = reader.option("subscribe", topic)
    else:
        reader = reader.option("assign", json.dumps({topic: list(partitions)}))
    if max_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
    return reader.load().select(*ENVELOPE)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket as a stream with one ``value`` column (for demos only)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def landed_topic(messages: DataFrame, topic: str, partitions: Sequence[int] | None = None) -> DataFrame:
    """The messages of one topic (and optionally some partitions) from a landed envelope table."""
    out = messages.where(F.col("topic") == topic)
    if partitions is not None:
        out = out.where(F.col("partition").isin(list(partitions)))
    return out.select(*ENVELOPE)
