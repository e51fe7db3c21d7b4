"""Trip analytics against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.plans import trips as T
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (T.weekday_median_daily_trips, T.WEEKDAY_MEDIAN_DAILY_TRIPS_SQL),
    (T.daily_trip_counts, T.DAILY_TRIP_COUNTS_SQL),
    (T.monthly_trip_counts, T.MONTHLY_TRIP_COUNTS_SQL),
    (T.trip_zone_enrichment, T.TRIP_ZONE_ENRICHMENT_SQL),
    (T.trip_cleaning, T.TRIP_CLEANING_SQL),
    (T.trip_data_profile, T.TRIP_DATA_PROFILE_SQL),
    (T.fare_stats_by_payment, T.FARE_STATS_BY_PAYMENT_SQL),
    (T.price_per_passenger, T.PRICE_PER_PASSENGER_SQL),
    (T.borough_flow_revenue, T.BOROUGH_FLOW_REVENUE_SQL),
    (T.busiest_pickup_zones, T.BUSIEST_PICKUP_ZONES_SQL),
    (T.zone_hourly_trip_counts, T.ZONE_HOURLY_TRIP_COUNTS_SQL),
    (T.trip_filtered_join, T.TRIP_FILTERED_JOIN_SQL),
    (T.distinct_trip_codes, T.DISTINCT_TRIP_CODES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def test_weekday_median_has_seven_rows(spark, sf01):
    rows = T.weekday_median_daily_trips(spark, sf01).collect()
    assert [r.dow_order for r in rows] == list(range(7))
    assert rows[0].day_of_week == "Sunday"


def test_cleaning_never_adds_rows_when_narrowed(spark, odd):
    wide = T.trip_cleaning(spark, odd).count()
    narrow = T.trip_cleaning(spark, odd, start="2021-02-01", end="2021-07-01").count()
    assert narrow <= wide


def test_price_per_passenger_minimum(spark, odd):
    rows = T.price_per_passenger(spark, odd, minimum=10).collect()
    assert rows and all(r.price_per_passenger >= 10 for r in rows)


def test_first_trips_preview_order(spark, odd):
    df = T.first_trips_preview(spark, odd, n=20)
    got = [(r["rank"], r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.PULocationID) for r in df.collect()]
    assert [g[0] for g in got] == list(range(1, 21))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)
    cols, rows = duckdb_rows(
        odd,
        "SELECT min(tpep_pickup_datetime) FROM trips",
    )
    assert got[0][1] == rows[0][0].replace(tzinfo=None) or got[0][1].isoformat()[:19] == rows[0][0].isoformat()[:19]


def test_trip_sample_is_repeatable_and_near_fraction(spark, sf01):
    a = T.trip_sample(spark, sf01, seed=7)
    b = T.trip_sample(spark, sf01, seed=7)
    n = spark.read.parquet(f"{sf01}/trips.parquet").count()
    ca = a.count()
    assert ca == b.count()
    assert abs(ca - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    assert T.trip_sample(spark, sf01, with_replacement=True, seed=7).count() > 0


def test_zone_quantiles_within_rank_error(spark, sf001):
    approx = {r.PULocationID: r for r in T.zone_fare_quantiles_approx(spark, sf001).collect()}
    cleaned = T.trip_cleaning(spark, sf001).select("PULocationID", "fare_amount")
    fares = cleaned.groupBy("PULocationID").agg(F.sort_array(F.collect_list("fare_amount")).alias("f"))
    import math

    for r in fares.collect():
        f = r.f
        n = len(f)
        a = approx[r.PULocationID]
        assert a.trips == n
        for q, v in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(f) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and min(abs(k - exact) for k in ranks) <= tol
