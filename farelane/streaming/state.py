"""Running totals per key over a stream, carried from trigger to trigger.

Each trigger sums its rows by key and minute of event time, all of them at once, and
then carries one small row per minute along the key's order. What a key brings along
from earlier triggers is one row more, which stands before the others. So no task
needs all the rows of a busy key, however many come at a time.

The totals of all keys are kept in an update log beside the output. A trigger that
runs again after a crash finds them as they were, and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from farelane.operators.running import minute_chunk, running_sum, running_sum_with_reset
from farelane.sources.sinks import write_batch
from farelane.streaming.runner import StreamPaths, drain_batches, read_parquet_or_empty
from farelane.streaming.update_log import UpdateLog

_OLDEST = -(1 << 62)


class _Totals:
    """The running totals of one job: rows of (key, ts, value) and where they are kept."""

    def __init__(self, stream: DataFrame, paths: StreamPaths, key: str, ts: str, value: str, out: str):
        self.spark, self.paths, self.names, self.out = stream.sparkSession, paths, (key, ts, value), out
        fields = [stream.schema[c] for c in self.names]
        self.rows = StructType([StructField(f.name, f.dataType) for f in fields])
        self.carried = StructType([self.rows[key], self.rows[ts], StructField(out, DoubleType())])
        self.log = UpdateLog(self.spark, f"{paths.output}/carried", [key])

    def written(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.paths.output}/rows", StructType([*self.rows, self.carried[self.out]])).select(*self.names, self.out)

    def following(self, rows: DataFrame, carried: DataFrame, gap_seconds: float | None) -> DataFrame:
        """``rows`` with their totals, which go on from the ``carried`` ones."""
        key, ts, value = self.names
        new = rows.select(*self.names, F.col(value).cast("double").alias("_v"), F.lit(1).alias("_new"))
        old = carried.select(key, ts, F.col(self.out).alias("_v"), F.lit(0).alias("_new"))
        both = new.unionByName(old, allowMissingColumns=True)
        if gap_seconds is None:  # late rows count as well, so the carried total goes first whatever its time
            chunk = F.when(F.col("_new") == 0, _OLDEST).otherwise(minute_chunk(ts))
            summed = running_sum(both, [key], ["_new", ts, "_v"], "_v", self.out, chunk)
        else:
            summed = running_sum_with_reset(both, [key], [ts, "_new", "_v"], ts, "_v", gap_seconds, self.out, minute_chunk(ts))
        return summed.where("_new = 1").select(*self.names, self.out)

    def write(self, rows: DataFrame, batch_id: int, gap_seconds: float | None = None) -> None:
        write_batch(self.following(rows, self.log.before(batch_id, self.carried), gap_seconds), f"{self.paths.output}/rows", batch_id)
        key, ts, value = self.names
        done = self.spark.read.parquet(f"{self.paths.output}/rows/batch_id={batch_id}")
        # Of rows with equal time and value, the last one's total is furthest in the value's direction.
        last = F.struct(ts, value, F.signum(value) * F.col(self.out))
        self.log.write(done.groupBy(key).agg(F.max(ts).alias(ts), F.max_by(self.out, last).alias(self.out)), batch_id)


def running_totals(stream: DataFrame, paths: StreamPaths, key: str, ts: str, value: str, out: str = "running_total") -> DataFrame:
    """Drain ``stream``; every row with its key's new running total of ``value``.

    Rows of one trigger are added in (time, value) order, after all earlier triggers.
    """
    totals = _Totals(stream, paths, key, ts, value, out)
    drain_batches(stream.select(key, ts, value), paths, "append", totals.write)
    return totals.written()


def _last_batch(spark: SparkSession, paths: StreamPaths) -> int:
    """The number of the last batch that the stream finished, or -1."""
    done = spark.read.text(f"{paths.checkpoint}/commits").select(F.col("_metadata.file_name").cast("bigint").alias("n"))
    last = done.agg(F.max("n")).first()[0]
    return -1 if last is None else last


def expiring_running_totals(
    stream: DataFrame, paths: StreamPaths, key: str, ts: str, value: str, ttl_seconds: float, delay_seconds: float, out: str = "running_total"
) -> DataFrame:
    """Drain ``stream`` into running totals that start again when a key was quiet for over ``ttl_seconds`` of event time.

    A row waits until one that is ``delay_seconds`` younger has come, so rows up to
    that late take their place in time and the totals do not depend on how the rows
    fell into triggers; later ones are dropped. The rows still waiting when the input
    ends are added to the result, and stay for a job that goes on from here.
    """
    totals = _Totals(stream, paths, key, ts, value, out)
    spark, waiting = totals.spark, f"{paths.output}/waiting"

    def held(batch_id: int) -> DataFrame:
        return read_parquet_or_empty(spark, f"{waiting}/batch_id={batch_id}", totals.rows)

    def passed(rows: DataFrame):
        latest = rows.agg((F.unix_micros(F.max(ts)) - int(delay_seconds * 1_000_000)).alias("us")).first().us
        return F.lit(False) if latest is None else F.unix_micros(ts) <= latest

    def step(batch: DataFrame, batch_id: int) -> None:
        before = held(batch_id - 1)
        rows = before.unionByName(batch.where(~passed(before))).persist()
        done = passed(rows)
        write_batch(rows.where(~done), waiting, batch_id)
        totals.write(rows.where(done), batch_id, ttl_seconds)
        rows.unpersist()

    drain_batches(stream.select(key, ts, value), paths, "append", step)
    last = _last_batch(spark, paths)
    return totals.written().unionByName(totals.following(held(last), totals.log.before(last + 1, totals.carried), ttl_seconds))
