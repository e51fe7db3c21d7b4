"""Trip messages and trip streams against DuckDB statements."""

from __future__ import annotations

import pytest

from farelane.plans import trip_feed as TF
from farelane.sources.messages import decode_trip_messages
from tests.oracle import assert_same

CASES = [
    (TF.trip_feed_ingest, TF.TRIP_FEED_INGEST_SQL),
    (TF.high_fare_alerts, TF.HIGH_FARE_ALERTS_SQL),
    (TF.long_trip_flags, TF.LONG_TRIP_FLAGS_SQL),
    (TF.trip_stream_zone_lookup, TF.TRIP_STREAM_ZONE_LOOKUP_SQL),
    (TF.stream_zone_revenue, TF.STREAM_ZONE_REVENUE_SQL),
    (TF.stream_distinct_trip_codes, TF.STREAM_DISTINCT_TRIP_CODES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("fmt", ["csv", "array"])
def test_encoding_round_trips(spark, odd, fmt):
    trips = spark.read.parquet(f"{odd}/trips.parquet")
    encoded = TF.encode_trip_messages(trips, fmt)
    topic = "taxi-trips" if fmt == "csv" else "trips"
    env = encoded.selectExpr(
        f"'{topic}' AS topic", "0 AS partition", "monotonically_increasing_id() AS offset",
        "CAST(NULL AS timestamp) AS timestamp", "CAST(value AS binary) AS value",
    )
    good, bad = decode_trip_messages(env)
    assert bad.count() == 0
    back = good.drop("topic", "partition", "offset")
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
