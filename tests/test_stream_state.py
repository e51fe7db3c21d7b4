"""What streams remember: offsets as ranges, updated tables as a snapshot and a few batches; all rows are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from farelane.plans import prices as PR
from farelane.sources.sinks import write_batch
from farelane.streaming.offsets import add_offsets, first_arrivals
from farelane.streaming.runner import StreamPaths, drain_append
from farelane.streaming.update_log import UpdateLog

ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def test_offset_ranges_equal_a_set():
    pick = random.Random(2)
    for _ in range(500):
        seen, ranges = set(), [np.array([], np.int64)] * 2
        for _ in range(pick.randint(1, 5)):
            offsets = [pick.randrange(-1, 25) for _ in range(pick.randint(0, 12))]
            new, *ranges = add_offsets(*ranges, np.array(offsets, np.int64))
            for offset, is_new in zip(offsets, new):
                assert is_new == (offset not in seen)
                seen.add(offset)
            assert {x for a, b in zip(*ranges) for x in range(a, b)} == seen
            assert all(end < start for end, start in zip(ranges[1], ranges[0][1:]))


def test_copies_are_dropped_however_late_and_leave_few_ranges(spark, tmp_path):
    source, paths = str(tmp_path / "source"), StreamPaths.under(str(tmp_path / "job"))
    messages = spark.range(100_000).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"), F.encode(F.col("id").cast("string"), "utf-8").alias("value"),
    )
    lost = spark.createDataFrame([("t", 0, None, None, b"x"), ("t", 0, None, None, b"x"), (None, None, 5, None, b"y")], ENVELOPE)
    for part in (messages.where("offset % 3 = 0 or offset > 90000"), messages.where("offset % 3 > 0"), messages.unionByName(lost)):
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(ENVELOPE).parquet(source)
        drain_append(first_arrivals(stream), paths)
    got = spark.read.parquet(paths.output)
    assert got.count() == 100_002
    assert got.where("offset is not null and topic = 't'").agg(F.count_distinct("offset"), F.sum("offset")).first() == (100_000, 4_999_950_000)
    state = spark.read.format("statestore").load(paths.checkpoint).select(F.size("value.groupState.starts").alias("n"))
    assert sorted(r.n for r in state.collect()) == [1, 1, 1, 1]  # two blocks of offsets, the missing one and the missing topic


def _batch(spark, n):
    return spark.createDataFrame([(k, float(n)) for k in {n % 7, 100 + n}], "k bigint, v double")


def test_log_reads_the_last_snapshot_and_what_followed(spark, tmp_path):
    path, want = str(tmp_path / "log"), {}
    for n in range(25):
        log = UpdateLog(spark, path, ["k"], every=6)  # as after a restart
        if n == 12:  # a snapshot cut short before this one left rows behind
            write_batch(_batch(spark, 999), f"{path}/since-12", -1)
        log.write(_batch(spark, n), n)
        if n in (6, 13):  # a batch that runs again finds the table without its own rows
            assert {r.k: r.v for r in UpdateLog(spark, path, ["k"], every=6).before(n, _batch(spark, n).schema).collect()} == want
            log.write(_batch(spark, n), n)
        want |= {n % 7: float(n), 100 + n: float(n)}
    now = UpdateLog(spark, path, ["k"], every=6).current()
    assert {r.k: r.v for r in now.collect()} == want
    assert {f.split("/")[-2] for f in now.inputFiles()} == {"batch_id=-1", "batch_id=24"}


def test_sessions_go_on_after_a_restart(spark, tmp_path):
    """Sessions that are open when the input ends are returned, and grow when more of them arrives."""
    pick = random.Random(4)
    rows, at = [], 0
    for _ in range(240):
        at += pick.choice([1, 1, 2, 9])
        rows.append((at, pick.choice("ab"), float(pick.randint(1, 9))))
    source, paths = str(tmp_path / "source"), StreamPaths.under(str(tmp_path / "job"))
    for wave in range(0, 240, 80):
        part = spark.createDataFrame(rows[wave : wave + 80], "s bigint, name string, price double")
        part.select(F.timestamp_seconds("s").alias("ts"), "name", "price").coalesce(1).write.mode("append").parquet(source)
        ticks = spark.read.parquet(source)
        got = PR.windows_from_stream(spark, spark.readStream.schema(ticks.schema).parquet(source), paths, "session")
        want = PR.window_sums(ticks, PR.window_spec("session", "5 seconds"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
