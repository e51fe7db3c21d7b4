"""A keyed table kept as a log of updates, with a snapshot from time to time.

Each batch of a stream writes the rows that changed. Reading the table takes the
latest row of every key from the last snapshot and the batches since, so neither
reads nor listings grow with the age of the stream.

The log lies in generations: a folder that begins with a snapshot, under batch -1,
and collects the batches after it. A new generation counts only once a pointer names
it, so a snapshot cut short leaves the old one in use. Snapshots are made before a
batch is written and hold earlier batches alone; the stream has finished those, and a
batch that runs again finds the table as it was before its first try.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from farelane.sources.sinks import latest_per_key, write_batch

#: Batches between two snapshots.
EVERY = 16

_SNAPSHOT = -1


class UpdateLog:
    """The table at ``path`` with one row for each of ``keys``; only one stream may write to it."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], every: int = EVERY):
        self.spark, self.path, self.keys, self.every = spark, path, list(keys), every
        # Two places for the pointer take turns, so one is whole even if writing the other is cut short.
        named = [(self._pointer(slot) or 0, slot) for slot in (0, 1)]
        #: The first batch after the snapshot in use, and where that is said.
        self.since, self.slot = max(named)

    def _pointer(self, slot: int) -> int | None:
        try:
            return self.spark.read.schema("since bigint").parquet(f"{self.path}/pointer-{slot}").agg(F.max("since")).first()[0]
        except AnalysisException:
            return None

    def _generation(self, since: int) -> str:
        return f"{self.path}/since-{since}"

    def _versions(self, schema: StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(StructType([*schema, StructField("batch_id", LongType())]))
        try:
            return reader.parquet(self._generation(self.since))
        except AnalysisException:
            return None

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """The table as it was before a batch; ``schema`` is that of its rows."""
        versions = self._versions(schema)
        if versions is None:
            return self.spark.createDataFrame([], schema)
        return latest_per_key(versions.where(F.col("batch_id") < batch_id), self.keys).select(schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add or replace the rows of a batch, after a snapshot if one is due."""
        if batch_id - self.since >= self.every:
            write_batch(self.before(batch_id, rows.schema), self._generation(batch_id), _SNAPSHOT)
            self.since, self.slot = batch_id, 1 - self.slot
            pointer = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("since"))
            pointer.write.mode("overwrite").parquet(f"{self.path}/pointer-{self.slot}")
        write_batch(rows, self._generation(self.since), batch_id)

    def current(self) -> DataFrame:
        """The whole table as it is now."""
        versions = self._versions()
        if versions is None:
            raise ValueError(f"nothing was ever written to {self.path}")
        return latest_per_key(versions, self.keys)
