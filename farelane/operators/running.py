"""Running sums per key that stay balanced when one key holds most rows.

A plain ``sum().over(partitionBy(key).orderBy(...))`` sends every row of a
key to one task. Here each key's rows are cut into ordered chunks (for
example by minute of the event time): running sums are computed inside each
``(key, chunk)`` partition, and a small table of per-chunk totals supplies
each chunk's starting offset. Whole rows are shuffled once, on
``(key, chunk)``; the other shuffles move one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def minute_chunk(ts: str) -> Column:
    """Chunk id: the minute of ``ts`` (monotone in time, so order is kept)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(60_000_000)).cast("long")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    chunk: Column,
) -> DataFrame:
    """Each row gets the sum of ``value`` over its key's rows up to and including itself.

    ``chunk`` must not decrease along ``order`` within a key.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    rows = df.withColumn(_CHUNK, chunk)
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_in_chunk", F.sum(v).over(within))
    totals = rows.groupBy(*keys, _CHUNK).agg(F.sum(v).alias("_chunk_sum"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0.0)))
    # The rows are already partitioned and sorted by (key, chunk) for the
    # window, so a merge join moves only the per-chunk table; it grows with
    # keys x chunks, so it is never broadcast on an estimate.
    return (
        rows.join(offsets.select(*keys, _CHUNK, "_offset").hint("merge"), [*keys, _CHUNK], "inner")
        .withColumn(out, F.col("_offset") + F.col("_in_chunk"))
        .drop(_CHUNK, "_in_chunk", "_offset")
    )


def running_sum_with_reset(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    value: str,
    gap_seconds: float,
    out: str,
    chunk: Column,
) -> DataFrame:
    """Running sum that restarts at a row more than ``gap_seconds`` after the key's previous row.

    Rows between two restarts form a spell, which is summed by itself, so totals
    stay as exact as the spell is short. One small row per chunk says what its
    first spell carries over from the chunks before.
    """
    keys = list(keys)
    part, gap_us = [*keys, _CHUNK], int(round(gap_seconds * 1_000_000))
    us, v = F.unix_micros(F.col(ts)), F.col(value).cast("double")
    upto = (Window.unboundedPreceding, Window.currentRow)

    in_chunk = Window.partitionBy(*part).orderBy(*order)
    rows = df.withColumn(_CHUNK, chunk)
    rows = rows.withColumn("_restart", F.when(us - F.lag(us).over(in_chunk) > gap_us, 1).otherwise(0))
    rows = rows.withColumn("_spell", F.sum("_restart").over(in_chunk.rowsBetween(*upto)))
    in_spell = Window.partitionBy(*part, "_spell").orderBy(*order).rowsBetween(*upto)
    summed = rows.withColumn("_in_spell", F.sum(v).over(in_spell))

    spells = rows.groupBy(*part, "_spell").agg(F.sum(v).alias("_sum"), F.min(us).alias("_first"), F.max(us).alias("_last"))
    chunks = spells.groupBy(*part).agg(
        F.max("_spell").alias("_restarts"), F.max_by("_sum", "_spell").alias("_tail"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_chunk) <= gap_us, F.lit(False))
    chunks = chunks.select(
        *part,
        F.when(goes_on, F.lag("_tail").over(by_chunk)).otherwise(0.0).alias("_carried"),
        F.when(goes_on & (F.lag("_restarts").over(by_chunk) == 0), 0).otherwise(1).alias("_fresh"),
    ).withColumn("_run", F.sum("_fresh").over(by_chunk.rowsBetween(*upto)))
    in_run = Window.partitionBy(*keys, "_run").orderBy(_CHUNK).rowsBetween(*upto)
    chunks = chunks.select(*part, F.sum("_carried").over(in_run).alias("_open"))

    total = F.col("_in_spell") + F.when(F.col("_spell") == 0, F.col("_open")).otherwise(0.0)
    return summed.join(chunks.hint("merge"), part).withColumn(out, total).drop(_CHUNK, "_restart", "_spell", "_in_spell", "_open")
