"""Added domain queries against DuckDB statements."""

from __future__ import annotations

import pytest

from farelane.plans import payments as P
from farelane.plans import posts as PO
from farelane.plans import ratings as R
from farelane.plans import trips as T
from tests.oracle import assert_same

CASES = [
    (T.zone_pair_top_routes, T.ZONE_PAIR_TOP_ROUTES_SQL),
    (P.payment_daily_method_mix, P.PAYMENT_DAILY_METHOD_MIX_SQL),
    (R.rating_by_genre_month, R.RATING_BY_GENRE_MONTH_SQL),
    (T.tip_rate_by_payment_borough, T.TIP_RATE_BY_PAYMENT_BOROUGH_SQL),
    (PO.post_arrival_lateness, PO.POST_ARRIVAL_LATENESS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def test_trip_duration_by_zone_quantiles(spark, sf001):
    import math

    from pyspark.sql import functions as F

    got = {(r.PULocationID, r.pickup_hour): r for r in T.trip_duration_by_zone(spark, sf001).collect()}
    minutes = (F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")) / F.lit(60e6)
    rows = (
        T.trip_cleaning(spark, sf001)
        .where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
        .groupBy("PULocationID", F.hour("tpep_pickup_datetime").alias("h"))
        .agg(F.sort_array(F.collect_list(minutes)).alias("m"))
        .collect()
    )
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.PULocationID, r.h)]
        n = len(r.m)
        assert g.trips == n and abs(g.mean_minutes - sum(r.m) / n) < 1e-6
        for q, v in ((0.5, g.p50_minutes), (0.9, g.p90_minutes)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(r.m) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)
