"""Writers: topic sinks, keyed appends and per-batch idempotent folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def publish(df: DataFrame, target: str, topic: str | None = None) -> None:
    """Write ``value`` payloads to topics.

    ``target`` is either ``kafka://host:port,...`` (the Kafka connector must
    be on the classpath) or a folder, where messages land partitioned by topic
    in the same envelope shape. Without ``topic`` each row names its own topic
    in a ``topic`` column.
    """
    out = df if topic is None else df.withColumn("topic", F.lit(topic))
    if target.startswith("kafka://"):
        (
            out.select("topic", F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target[len("kafka://") :])
            .save()
        )
    else:
        out.write.mode("append").partitionBy("topic").parquet(target)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose key is not yet in the Parquet table at ``path``.

    Rows repeating a key within ``df`` are assumed identical (one is kept), and
    null keys are equal. Existing keys are removed with a left anti join, which both sides
    shuffle on the key, so the check scales with the target table. Returns
    the rows that were added.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(keys))
    if _exists(spark, path):
        existing = spark.read.parquet(path).select(*[F.col(k).alias(f"_old_{k}") for k in keys])
        known = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
        fresh = fresh.join(existing, known, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt.

    A batch replayed after a restart overwrites the same folder, also where a
    crash left part of its files there, so a
    ``foreachBatch`` sink built on it holds every batch exactly once.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def point_to(spark: SparkSession, pointer: str, path: str) -> None:
    """Make ``path`` what :func:`pointed_to` returns for ``pointer``; earlier paths stay readable."""
    row = spark.createDataFrame([(path,)], "path string").withColumn("at", F.current_timestamp())
    row.write.mode("append").parquet(pointer)


def pointed_to(spark: SparkSession, pointer: str) -> str | None:
    """The path last named for ``pointer``, if any."""
    return spark.read.parquet(pointer).agg(F.max_by("path", "at")).first()[0] if _exists(spark, pointer) else None


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch folders written by :func:`write_batch`, with a ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """Latest version of every key in an upsert log (one row per key).

    ``max_by`` is an aggregate, so it combines partially before the shuffle
    and a hot key never gathers all its versions in one place.
    """
    values = [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(version)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
