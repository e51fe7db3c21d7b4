"""Timed prices per name: event-time windows, running totals and keyed state.

The window jobs use :mod:`farelane.streaming.windows` (each window emitted
once in append mode; windows still open when a bounded replay ends are
read from the stream's state) and the keyed totals :mod:`farelane.streaming.state`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.running import minute_chunk, running_sum, running_sum_with_reset
from farelane.session import new_work_dir
from farelane.sources.tables import read_table, stream_table
from farelane.streaming import state, windows
from farelane.streaming.runner import StreamPaths

DELAY = "3 seconds"
DELAY_SECONDS = 3
#: Files that a job with running totals takes in at once.
FILES_PER_TRIGGER = 8
WINDOW_COLUMNS = ["name", "w_start", "w_end", "total", "ticks"]


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with both a name and a price."""
    return ticks.where(F.col("name").isNotNull() & F.col("price").isNotNull())


def window_sums(ticks: DataFrame, window: Column) -> DataFrame:
    """Sum (as double) and count of prices per name and event-time window."""
    return windows.window_sums(ticks, ["name"], "price", window)


def window_spec(kind: str, size: str, slide: str | None = None) -> Column:
    """The window column of a tumbling, sliding or session window on ``ts``."""
    return windows.window_spec(kind, "ts", size, slide)


def price_windows(
    spark: SparkSession,
    root: str,
    kind: str,
    size: str,
    slide: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream the ticks through a windowed sum and return every window of the run."""
    folder = folder or new_work_dir(spark, f"price_{kind}")
    return windows_from_stream(
        spark,
        stream_table(spark, root, "price_ticks"),
        StreamPaths.under(folder),
        kind,
        size,
        slide,
    )


def windows_from_stream(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    kind: str = "tumbling",
    size: str = "5 seconds",
    slide: str | None = None,
) -> DataFrame:
    """Price windows of a tick stream with a 3 s watermark, resumable from ``paths``."""
    return windows.windows_from_stream(
        spark, valid_ticks(stream), paths, ["name"], "ts", "price", DELAY, kind, size, slide
    )


def tumbling_price_sums(spark: SparkSession, root: str, size: str = "5 seconds", folder: str | None = None) -> DataFrame:
    """Price sums per name in fixed event-time windows, with a 3 s watermark."""
    return price_windows(spark, root, "tumbling", size, folder=folder)


def sliding_price_sums(
    spark: SparkSession, root: str, size: str = "5 seconds", slide: str = "2 seconds", folder: str | None = None
) -> DataFrame:
    """Price sums per name in overlapping event-time windows (size, then slide)."""
    return price_windows(spark, root, "sliding", size, slide, folder=folder)


def session_price_sums(spark: SparkSession, root: str, gap: str = "5 seconds", folder: str | None = None) -> DataFrame:
    """Price sums per name per burst of activity separated by more than ``gap``."""
    return price_windows(spark, root, "session", gap, folder=folder)


def running_price_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each tick with its name's running total, by time then price (balanced for hot names)."""
    ticks = valid_ticks(read_table(spark, root, "price_ticks")).select("name", "ts", "price")
    out = running_sum(ticks, ["name"], ["ts", "price"], "price", "running_total", minute_chunk("ts"))
    return out.select("name", "ts", "price", "running_total")


def expiring_running_totals(spark: SparkSession, root: str, ttl_seconds: float = 1.0) -> DataFrame:
    """Running totals that restart after more than ``ttl_seconds`` without a tick (balanced for hot names)."""
    ticks = valid_ticks(read_table(spark, root, "price_ticks")).select("name", "ts", "price")
    out = running_sum_with_reset(
        ticks, ["name"], ["ts", "price"], "ts", "price", ttl_seconds, "running_total", minute_chunk("ts")
    )
    return out.select("name", "ts", "price", "running_total")


def stream_running_price_totals(
    spark: SparkSession, root: str, folder: str | None = None, max_files: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Per-name running totals carried across triggers and restarts."""
    paths = StreamPaths.under(folder or new_work_dir(spark, "stream_running_totals"))
    ticks = valid_ticks(stream_table(spark, root, "price_ticks", max_files))
    return state.running_totals(ticks, paths, "name", "ts", "price")


def stream_expiring_running_totals(
    spark: SparkSession, root: str, ttl_seconds: float = 1.0, folder: str | None = None, max_files: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Streaming totals per name that start again after ``ttl_seconds`` of event time without a tick.

    Ticks up to 3 s late are added in their place in time, whichever trigger brings them.
    """
    paths = StreamPaths.under(folder or new_work_dir(spark, "stream_expiring_totals"))
    ticks = valid_ticks(stream_table(spark, root, "price_ticks", max_files))
    return state.expiring_running_totals(ticks, paths, "name", "ts", "price", ttl_seconds, DELAY_SECONDS)


# ------------------------------------------------------------- oracle SQL

_TICKS = "(SELECT * FROM price_ticks WHERE name IS NOT NULL AND price IS NOT NULL)"

TUMBLING_PRICE_SUMS_SQL = f"""
SELECT name, w_start, w_start + INTERVAL 5 SECOND AS w_end, sum(CAST(price AS DOUBLE)) AS total,
       count(*) AS ticks
FROM (SELECT name, price, time_bucket(INTERVAL 5 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w_start
      FROM {_TICKS})
GROUP BY name, w_start
"""

SLIDING_PRICE_SUMS_SQL = f"""
WITH t AS (
  SELECT name, price, epoch_us(ts) AS us FROM {_TICKS}
), starts AS (
  SELECT name, price, unnest(range(
           (us // 2000000 - 2) * 2000000, (us // 2000000 + 1) * 2000000, 2000000)) AS s, us
  FROM t
)
SELECT name, make_timestamptz(s) AS w_start, make_timestamptz(s + 5000000) AS w_end,
       sum(CAST(price AS DOUBLE)) AS total, count(*) AS ticks
FROM starts WHERE us >= s AND us < s + 5000000
GROUP BY name, s
"""

SESSION_PRICE_SUMS_SQL = f"""
WITH t AS (
  SELECT name, ts, price,
         CASE WHEN lag(ts) OVER (PARTITION BY name ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY name ORDER BY ts) > INTERVAL 5 SECOND
              THEN 1 ELSE 0 END AS new_session
  FROM {_TICKS}
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t
)
SELECT name, min(ts) AS w_start, max(ts) + INTERVAL 5 SECOND AS w_end,
       sum(CAST(price AS DOUBLE)) AS total, count(*) AS ticks
FROM s GROUP BY name, sid
"""

RUNNING_PRICE_TOTALS_SQL = f"""
SELECT name, ts, price,
       sum(CAST(price AS DOUBLE)) OVER (PARTITION BY name ORDER BY ts, price ROWS UNBOUNDED PRECEDING)
       AS running_total
FROM {_TICKS}
"""

EXPIRING_RUNNING_TOTALS_SQL = f"""
WITH t AS (
  SELECT name, ts, price,
         CASE WHEN lag(ts) OVER (PARTITION BY name ORDER BY ts, price) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY name ORDER BY ts, price) > INTERVAL 1 SECOND
              THEN 1 ELSE 0 END AS restart
  FROM {_TICKS}
), s AS (
  SELECT *, sum(restart) OVER (PARTITION BY name ORDER BY ts, price ROWS UNBOUNDED PRECEDING) AS seg FROM t
)
SELECT name, ts, price,
       sum(CAST(price AS DOUBLE)) OVER (PARTITION BY name, seg ORDER BY ts, price ROWS UNBOUNDED PRECEDING)
       AS running_total
FROM s
"""
