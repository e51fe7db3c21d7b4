"""Payment velocity, asset versions, the fare model's refresh and the demand forecast."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from farelane.plans import assets as AS
from farelane.plans import fares as FA
from farelane.plans import payments as P
from farelane.plans import trips as T
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
@pytest.mark.parametrize(
    "job,sql",
    [(P.payment_velocity_alerts, P.PAYMENT_VELOCITY_ALERTS_SQL), (AS.asset_version_history, AS.ASSET_VERSION_HISTORY_SQL)],
    ids=["payment_velocity_alerts", "asset_version_history"],
)
def test_matches_sql(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def _payments(spark, path, rows, part):
    # Made up for the test: (payer, Seoul time of day) pairs.
    made = [
        ("payer-payments", 0, part * 1000 + i, datetime(2021, 7, 1, tzinfo=timezone.utc), payer,
         bytearray(json.dumps({"date": "2021-07-01", "time": time, "method": "TOSS", "to": "mom", "amount": i}).encode()))
        for i, (payer, time) in enumerate(rows)
    ]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, payer_id bigint, value binary"
    df = spark.createDataFrame(made, schema).coalesce(1)
    df.unionAll(df.limit(2)).coalesce(1).write.mode("append").parquet(path)  # two are sent again


def test_velocity_alerts_restart(spark, tmp_path):
    root, folder = str(tmp_path), str(tmp_path / "job")
    busy = lambda hour, n: [(1, f"{hour}:05:{s:02}") for s in range(n)]
    _payments(spark, f"{root}/payer_payments.parquet", busy("10", 6) + [(2, "10:05:00")] * 5, 0)
    first = P.payment_velocity_alerts(spark, root, folder=folder).collect()
    assert len(first) == 10 and {(r.payer_id, r.payments) for r in first} == {(1, 6)}
    _payments(spark, f"{root}/payer_payments.parquet", busy("12", 7), 1)
    for _ in range(2):  # the second start finds nothing new
        got = P.payment_velocity_alerts(spark, root, folder=folder).collect()
        assert sorted(r.payments for r in got) == [6] * 10 + [7] * 10
        assert len({(r.payer_id, r.w_start) for r in got}) == 20


def test_velocity_alerts_carry_no_amounts(spark, tmp_path):
    root, folder = str(tmp_path), str(tmp_path / "job")
    _payments(spark, f"{root}/payer_payments.parquet", [(None, "10:05:00")] * 6 + [(1, f"10:05:{s:02}") for s in range(6)], 0)
    _payments(spark, f"{root}/payer_payments.parquet", [(2, "12:05:00")], 1)
    assert {(r.payer_id, r.payments) for r in P.payment_velocity_alerts(spark, root, folder=folder).collect()} == {(1, 6)}
    written = spark.read.parquet(f"{folder}/output").collect()
    assert len(written) == 10 and all(r.total == r.ticks == 6 for r in written)


def test_asset_versions_return_and_nulls(spark):
    # Made-up replies: a name changes, comes back, is lost, and becomes empty text.
    names = ["a", "a", "b", "a", None, None, ""]
    rows = [
        (i, datetime(2022, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=40 * i), 200,
         json.dumps({"assets": [{"token_id": "7", "name": name, "image_url": None}, {"token_id": None}]}))
        for i, name in enumerate(names)
    ]
    rows.append((9, rows[0][1], 500, rows[2][3]))
    df = spark.createDataFrame(rows, "request_id bigint, fetched_at timestamp, status int, body string")
    got = AS.asset_versions(df).orderBy("version").collect()
    assert [(r.version, r.name, r.observations) for r in got] == [(1, "a", 2), (2, "b", 1), (3, "a", 1), (4, None, 2), (5, "", 1)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]


def test_refresh_serves_the_better_model(spark, sf01):
    rows = {r.model: r for r in FA.fare_model_refresh(spark, sf01).collect()}
    assert rows["refreshed"].train_rows > rows["current"].train_rows
    assert rows["current"].test_rows == rows["refreshed"].test_rows > 0
    best = min(rows.values(), key=lambda r: r.rmse)
    assert [r.model for r in rows.values() if r.promoted] == [best.model]
    model = FA.promoted_fare_model(spark, sf01)
    quote = spark.createDataFrame([(1, 161, 161, 2.0, 9, "Monday")], ", ".join(
        ["passenger_count int", "pickup_location_id int", "dropoff_location_id int", "trip_distance double", "pickup_time int", "day_of_week string"]
    ))
    assert model.transform(quote).first().prediction > 0


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf01):
    trips = T.clean_trips(spark.read.parquet(f"{sf01}/trips.parquet"))
    start = "2021-07-25"
    got = T.hourly_demand_forecast(trips, start).persist()
    places = trips.where(F.col("tpep_pickup_datetime") < start).select("PULocationID").distinct().count()
    assert got.count() == places * 168 == got.select("PULocationID", "hour").distinct().count()
    hour = F.date_trunc("hour", "tpep_pickup_datetime")
    count = lambda shift, name: trips.groupBy("PULocationID", (hour + F.expr(f"interval {shift} days")).alias("hour")).agg(F.count("*").alias(name))
    both = got.join(count(0, "real"), ["PULocationID", "hour"], "left").join(count(7, "before"), ["PULocationID", "hour"], "left").fillna(0)
    assert both.where("real <> actual").count() == 0
    mine, naive = both.agg(F.avg(F.expr("pow(predicted - actual, 2)")), F.avg(F.expr("pow(before - actual, 2)"))).first()
    assert mine < naive
    past = T.hourly_demand_forecast(trips.where(F.col("tpep_pickup_datetime") < start), start)
    assert past.select("PULocationID", "hour", "predicted").exceptAll(got.select("PULocationID", "hour", "predicted")).count() == 0
    assert past.where("actual <> 0").count() == 0
