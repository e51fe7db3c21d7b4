"""Trip messages and trip streams: ingest with quarantine, alerts, flags,
stream-static zone lookup, running revenue and first-seen codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import new_work_dir
from farelane.sources.messages import ARRAY_TOPIC, TRIP_FIELD_NAMES, decode_trip_messages, encode_trip_messages
from farelane.sources.sinks import write_batch
from farelane.sources.tables import read_table, stream_table
from farelane.streaming.offsets import first_arrivals
from farelane.streaming.runner import StreamPaths, drain_append, drain_batches, drain_updates, read_append

MESSAGE_KEY = ["topic", "partition", "offset"]


def ingest_batches(trips_path: str, quarantine_path: str):
    """foreachBatch handler writing decoded trips and quarantined envelopes.

    Both outputs are keyed by batch id and a replayed batch replaces them,
    so a restarted job adds each message exactly once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = decode_trip_messages(batch)
        write_batch(good, trips_path, batch_id)
        write_batch(bad, quarantine_path, batch_id)
        batch.unpersist()

    return handle


def ingest_trip_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Drain a trip-message stream into ``folder``/trips and ``folder``/quarantine.

    Started again on the same folder, the job resumes from its checkpoint:
    source progress and the offsets seen are restored and a replayed
    batch replaces its earlier output.
    """
    spark = messages.sparkSession
    paths = StreamPaths.under(folder)
    drain_batches(first_arrivals(messages), paths, "append", ingest_batches(f"{folder}/trips", f"{folder}/quarantine"))
    return spark.read.parquet(f"{folder}/trips").select(*MESSAGE_KEY, *TRIP_FIELD_NAMES)


def trip_feed_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Decode both trip topics into a trip table, quarantining bad messages; goes on from an earlier run's ``folder``."""
    return ingest_trip_messages(stream_table(spark, root, "trip_feed"), folder or new_work_dir(spark, "trip_feed_ingest"))


def _array_trips(spark: SparkSession, root: str) -> DataFrame:
    feed = stream_table(spark, root, "trip_feed").where(F.col("topic") == ARRAY_TOPIC)
    good, _ = decode_trip_messages(first_arrivals(feed))
    return good


def high_fare_alerts(spark: SparkSession, root: str, limit: float = 10.0, folder: str | None = None) -> DataFrame:
    """Continuous alerts for array messages with a fare strictly above ``limit``."""
    paths = StreamPaths.under(folder or new_work_dir(spark, "high_fare_alerts"))
    alerts = _array_trips(spark, root).where(F.col("fare_amount") > limit)
    drain_append(alerts.select("partition", "offset", "payment_type", "fare_amount"), paths)
    return read_append(spark, paths)


def long_trip_flags(spark: SparkSession, root: str, limit: float = 5.0, folder: str | None = None) -> DataFrame:
    """Every array message with a flag for a distance at or above ``limit``."""
    paths = StreamPaths.under(folder or new_work_dir(spark, "long_trip_flags"))
    flagged = _array_trips(spark, root).select(
        "partition", "offset", "trip_distance", (F.col("trip_distance") >= limit).alias("is_long")
    )
    drain_append(flagged, paths)
    return read_append(spark, paths)


def trip_stream_zone_lookup(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming trips left-joined to the fixed zone lookup (a stream-static join)."""
    paths = StreamPaths.under(folder or new_work_dir(spark, "trip_stream_zone_lookup"))
    zones = read_table(spark, root, "zones").select("LocationID", F.col("Zone").alias("pickup_zone"))
    trips = stream_table(spark, root, "trips").select("tpep_pickup_datetime", "PULocationID", "total_amount")
    joined = trips.join(zones, trips.PULocationID == zones.LocationID, "left").drop("LocationID")
    drain_append(joined, paths)
    return read_append(spark, paths).select("tpep_pickup_datetime", "PULocationID", "total_amount", "pickup_zone")


def zone_revenue_updates(trips: DataFrame, folder: str) -> DataFrame:
    """Drain a trip stream into running revenue per pickup location (update mode)."""
    paths = StreamPaths.under(folder)
    totals = trips.groupBy("PULocationID").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips")
    )
    return drain_updates(totals, paths, ["PULocationID"]).select("PULocationID", "revenue", "trips")


def stream_zone_revenue(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running revenue and trip count per pickup location, emitted as updates."""
    return zone_revenue_updates(stream_table(spark, root, "trips"), folder or new_work_dir(spark, "stream_zone_revenue"))


def first_seen_codes(trips: DataFrame, folder: str) -> DataFrame:
    """Drain a trip stream, emitting each (VendorID, payment_type) pair once."""
    paths = StreamPaths.under(folder)
    drain_append(trips.select("VendorID", "payment_type").dropDuplicates(), paths)
    return read_append(trips.sparkSession, paths)


def stream_distinct_trip_codes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each (VendorID, payment_type) pair once, the first time it appears."""
    return first_seen_codes(stream_table(spark, root, "trips"), folder or new_work_dir(spark, "stream_distinct_trip_codes"))


def trip_message_encoding(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Trip rows as message payloads (CSV lines or JSON arrays of strings)."""
    return encode_trip_messages(read_table(spark, root, "trips"), fmt)


# ------------------------------------------------------------- oracle SQL

_FEED_FIELDS = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", regexp_replace(decode(value), '\\n$', '') AS t
  FROM trip_feed
), parts AS (
  SELECT topic, "partition", "offset",
    CASE WHEN topic = 'taxi-trips' THEN string_split(t, ',')
         WHEN topic <> 'trips' THEN NULL
         WHEN NOT json_valid(t) THEN NULL
         WHEN json_type(t) <> 'ARRAY' THEN NULL
         ELSE CAST(json(t) AS VARCHAR[]) END AS f
  FROM msgs
), ok AS (
  SELECT * FROM parts WHERE len(f) = 18 AND f[1] <> 'VendorID'
)
"""


def _feed_col(i: int, name: str, sql_type: str) -> str:
    v = f"nullif(f[{i}], '')"
    if sql_type == "TIMESTAMP":
        return f"timezone('UTC', try_strptime({v}, '%Y-%m-%d %H:%M:%S')) AS {name}"
    if sql_type == "VARCHAR":
        return f"{v} AS {name}"
    return f"TRY_CAST({v} AS {sql_type}) AS {name}"


_FEED_TYPES = [
    "INTEGER", "TIMESTAMP", "TIMESTAMP", "INTEGER", "DOUBLE", "INTEGER", "VARCHAR", "INTEGER",
    "INTEGER", "INTEGER", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE", "DOUBLE",
]

TRIP_FEED_INGEST_SQL = _FEED_FIELDS + "SELECT topic, \"partition\", \"offset\", " + ", ".join(
    _feed_col(i + 1, n, t) for i, (n, t) in enumerate(zip(TRIP_FIELD_NAMES, _FEED_TYPES))
) + " FROM ok"

HIGH_FARE_ALERTS_SQL = f"""
SELECT "partition", "offset", payment_type, fare_amount
FROM ({TRIP_FEED_INGEST_SQL}) WHERE topic = 'trips' AND fare_amount > 10
"""

LONG_TRIP_FLAGS_SQL = f"""
SELECT "partition", "offset", trip_distance, trip_distance >= 5 AS is_long
FROM ({TRIP_FEED_INGEST_SQL}) WHERE topic = 'trips'
"""

TRIP_STREAM_ZONE_LOOKUP_SQL = """
SELECT t.tpep_pickup_datetime, t.PULocationID, t.total_amount, z.Zone AS pickup_zone
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
"""

STREAM_ZONE_REVENUE_SQL = """
SELECT PULocationID, sum(total_amount) AS revenue, count(*) AS trips FROM trips GROUP BY 1
"""

STREAM_DISTINCT_TRIP_CODES_SQL = """
SELECT DISTINCT VendorID, payment_type FROM trips
"""
