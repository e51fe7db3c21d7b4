"""Event-time window sums on streams, emitted once per window.

Windowed aggregations run in append mode: a window is written once, after
the watermark passes its end, and its state is then dropped. A bounded
replay never moves the watermark past its last events, so when the
available input ends :func:`open_windows` reads the windows still open from
the stream's state; the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.streaming.runner import StreamPaths, drain_append, read_parquet_or_empty, window_state


def window_spec(kind: str, ts: str, size: str, slide: str | None = None) -> Column:
    """The window column of a tumbling, sliding (size, then slide) or session window."""
    if kind == "tumbling":
        return F.window(ts, size)
    if kind == "sliding":
        return F.window(ts, size, slide)
    if kind == "session":
        return F.session_window(ts, size)
    raise ValueError(f"unknown window kind {kind!r}")


def window_sums(rows: DataFrame, keys: Sequence[str], value: str, window: Column) -> DataFrame:
    """Sum (as double) and count of ``value`` per key and window, with window start and end."""
    return (
        rows.groupBy(*keys, window.alias("w"))
        .agg(F.sum(F.col(value).cast("double")).alias("total"), F.count(F.lit(1)).alias("ticks"))
        .select(*keys, F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"), "total", "ticks")
    )


def open_windows(spark: SparkSession, paths: StreamPaths, keys: Sequence[str], kind: str) -> DataFrame:
    """The sums of the windows that :func:`window_sums` left open in the stream's state.

    The state is only read: a job that goes on from the checkpoint adds to it and
    writes these windows itself.
    """
    window = F.col("value.session_window" if kind == "session" else "key.window")
    return window_state(spark, paths).select(
        *[F.col(f"key.{k}").alias(k) for k in keys], window["start"].alias("w_start"), window["end"].alias("w_end"),
        F.col("value.sum").alias("total"), F.col("value.count").alias("ticks"),
    )


def windows_from_stream(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    keys: Sequence[str],
    ts: str,
    value: str,
    delay: str,
    kind: str = "tumbling",
    size: str = "5 seconds",
    slide: str | None = None,
    copies: Sequence[str] = (),
    having: Column | None = None,
) -> DataFrame:
    """Every window of a run: those the stream emitted plus those still open at its end.

    Started again on the same ``paths``, the stream resumes from its checkpoint
    (source position, watermark and window state).

    Rows equal in ``copies`` and time count once; they are remembered only until
    the watermark passes them. Windows that fail ``having`` are never written.
    """
    watermarked = stream.withWatermark(ts, delay)
    if copies:
        watermarked = watermarked.dropDuplicates([*copies, ts])
    having = F.lit(True) if having is None else having
    if kind == "session":  # sessions merge before the shuffle, so a busy key sends few rows
        spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", True)
    drain_append(window_sums(watermarked, keys, value, window_spec(kind, ts, size, slide)).where(having), paths)
    columns = [*keys, "w_start", "w_end", "total", "ticks"]
    still_open = open_windows(spark, paths, keys, kind).where(having).select(columns)
    emitted = read_parquet_or_empty(spark, paths.output, still_open.schema)
    return emitted.select(columns).unionByName(still_open)
