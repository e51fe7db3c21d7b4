"""Plan properties that matter at scale: filters and column pruning reach the
Parquet scan, the fixed lookup is broadcast, and native jobs run no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from farelane.plans import payments as P
from farelane.plans import posts as PO
from farelane.plans import stocks as S
from farelane.plans import trips as T


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


CLEANED = [
    T.weekday_median_daily_trips,
    T.daily_trip_counts,
    T.fare_stats_by_payment,
    T.borough_flow_revenue,
    T.zone_hourly_trip_counts,
    T.zone_fare_quantiles_approx,
]


@pytest.mark.parametrize("fn", CLEANED, ids=[f.__name__ for f in CLEANED])
def test_cleaning_bounds_reach_the_scan(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    for pushed in ("LessThan(total_amount,5000.0)", "LessThan(trip_distance,100.0)", "LessThan(passenger_count,4)",
                   "GreaterThanOrEqual(tpep_pickup_datetime"):
        assert pushed in text, pushed


def test_projection_reads_only_needed_columns(spark, sf001):
    text = plan_text(T.zone_hourly_trip_counts(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "fare_amount" not in schema and "VendorID" not in schema


def enriched_before_storing(spark, root):
    return T.enrich_trips(spark.read.parquet(f"{root}/trips.parquet"), spark.read.parquet(f"{root}/zones.parquet"))


@pytest.mark.parametrize("fn", [enriched_before_storing, T.borough_flow_revenue, T.trip_filtered_join])
def test_zone_lookup_is_broadcast(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


NATIVE = [
    T.weekday_median_daily_trips,
    T.trip_data_profile,
    S.ticker_number,
    P.payment_message_decode,
    P.fraud_reasons,
    P.payment_amount_korean,
    P.payment_amount_json_increment,
    PO.posts_matching_rules,
    PO.posts_local_time,
]


@pytest.mark.parametrize("fn", NATIVE, ids=[f.__name__ for f in NATIVE])
def test_native_jobs_run_no_python(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
