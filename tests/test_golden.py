"""Small hand-checked inputs for windows, running totals, functions and sinks."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelane.functions import local_time_text, ratio, square, weekday_name, weekday_order
from farelane.operators.relational import order_by_list, rows_with_top_value
from farelane.operators.running import running_sum
from farelane.plans import prices as PR
from farelane.sources.files import read_csv_inferred, write_parquet
from farelane.sources.sinks import append_new_keys, publish
from farelane.streaming.runner import StreamPaths

T0 = datetime(2021, 1, 1, 0, 0, 0)


def _ticks(spark, rows):
    # Made-up ticks: (second, name, price).
    return spark.createDataFrame(
        [(T0.replace(second=s), n, p) for s, n, p in rows], "ts timestamp, name string, price float"
    )


# Made up: a border second, an early row that comes late, and names that differ by case.
WINDOW_TICKS = [
    (2, "kiwi", 4.0), (9, "plum", 1.5), (5, "kiwi", 2.5), (4, "plum", 8.0), (0, "kiwi", 1.0), (5, "Kiwi", 3.0), (12, "kiwi", 6.0),
]
TUMBLING = {
    ("kiwi", 0, 5): 5.0, ("kiwi", 5, 10): 2.5, ("kiwi", 10, 15): 6.0,
    ("plum", 0, 5): 8.0, ("plum", 5, 10): 1.5, ("Kiwi", 5, 10): 3.0,
}


def _as_seconds(rows):
    return {(r.name, r.w_start.second if r.w_start >= T0 else r.w_start.second - 60, r.w_end.second): round(r.total, 1) for r in rows}


def test_tumbling_windows(spark):
    got = _as_seconds(PR.window_sums(_ticks(spark, WINDOW_TICKS), PR.window_spec("tumbling", "5 seconds")).collect())
    assert got == TUMBLING


def test_sliding_windows(spark):
    spec = PR.window_spec("sliding", "5 seconds", "2 seconds")
    got = _as_seconds(PR.window_sums(_ticks(spark, WINDOW_TICKS), spec).collect())
    assert got == {
        ("kiwi", -4, 1): 1.0, ("kiwi", -2, 3): 5.0, ("kiwi", 0, 5): 5.0, ("kiwi", 2, 7): 6.5, ("kiwi", 4, 9): 2.5,
        ("kiwi", 8, 13): 6.0, ("kiwi", 10, 15): 6.0, ("kiwi", 12, 17): 6.0,
        ("plum", 0, 5): 8.0, ("plum", 2, 7): 8.0, ("plum", 4, 9): 8.0, ("plum", 6, 11): 1.5, ("plum", 8, 13): 1.5,
        ("Kiwi", 2, 7): 3.0, ("Kiwi", 4, 9): 3.0,
    }


def test_sessions_merge_exactly_one_gap_apart(spark):
    # Made-up ticks: kiwi's first two lie exactly one gap apart, its third a second more.
    rows = [(1, "kiwi", 2.0), (6, "kiwi", 3.0), (12, "kiwi", 4.0), (0, "plum", 1.0), (4, "plum", 1.0), (9, "plum", 1.0)]
    got = PR.window_sums(_ticks(spark, rows), PR.window_spec("session", "5 seconds")).collect()
    assert {(r.name, r.w_start.second, r.w_end.second, r.ticks): round(r.total, 1) for r in got} == {
        ("kiwi", 1, 11, 2): 5.0, ("kiwi", 12, 17, 1): 4.0, ("plum", 0, 14, 3): 3.0,
    }


def test_streamed_windows_close_the_last_ones(spark, tmp_path):
    ticks = _ticks(spark, WINDOW_TICKS)
    source = str(tmp_path / "source")
    ticks.coalesce(1).write.parquet(source)
    stream = spark.readStream.schema(ticks.schema).parquet(source)
    out = PR.windows_from_stream(spark, stream, StreamPaths.under(str(tmp_path / "job")))
    assert _as_seconds(out.collect()) == TUMBLING


def test_running_totals_keyed(spark):
    # Made-up keyed amounts in arrival order, one second apart.
    amounts = [("kiwi", 2.0), ("plum", 0.5), ("plum", 4.0), ("kiwi", -1.0), ("kiwi", 7.5), ("plum", 0.5)]
    df = spark.createDataFrame(
        [(T0.replace(second=i), n, p) for i, (n, p) in enumerate(amounts)], "ts timestamp, name string, price double"
    )
    out = running_sum(df, ["name"], ["ts"], "price", "total", F.lit(0))
    got = {}
    for r in out.orderBy("ts").collect():
        got.setdefault(r.name, []).append(round(r.total, 1))
    assert got == {"kiwi": [2.0, 1.0, 8.5], "plum": [0.5, 4.5, 5.0]}


def test_scalar_functions(spark):
    df = spark.createDataFrame([(date(2021, 11, 7), 7, 0, 21)], "d date, a int, b int, n int")
    r = df.select(
        weekday_name("d").alias("name"), weekday_order("d").alias("order"), F.dayofweek("d").alias("number"),
        ratio("a", "b").alias("div0"), square("n").alias("sq"),
    ).first()
    assert (r.name, r.order, r.number, r.div0, r.sq) == ("Sunday", 0, 1, None, 441)
    ts = spark.createDataFrame([(datetime(2022, 5, 24, 7, 17, 59),)], "t timestamp")
    assert ts.select(local_time_text("t", "Asia/Seoul", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0] == "2022-05-24 16:17:59.000000"


def test_order_by_list_and_ties(spark):
    days = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    df = spark.createDataFrame([(d,) for d in reversed(days)], "d string")
    assert [r.d for r in df.orderBy(order_by_list("d", days)).collect()] == days
    counts = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "word string, count long")
    assert sorted(r.word for r in rows_with_top_value(counts, "count").collect()) == ["a", "b"]


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    path = str(tmp_path / "p")
    write_parquet(df, path)
    with pytest.raises(Exception):
        write_parquet(df, path)
    write_parquet(df, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 2
    keyed = str(tmp_path / "keyed")
    assert append_new_keys(df, keyed, ["k"]).count() == 2
    more = spark.createDataFrame([(2, "changed"), (3, "z")], "k int, v string")
    append_new_keys(more, keyed, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(keyed).collect()) == [(1, "x"), (2, "y"), (3, "z")]
    topics = str(tmp_path / "topics")
    publish(spark.createDataFrame([("a", "1"), ("b", "2")], "topic string, value string"), topics)
    assert {r.topic for r in spark.read.parquet(topics).collect()} == {"a", "b"}
    csv = str(tmp_path / "csv")
    df.write.option("header", True).csv(csv)
    assert read_csv_inferred(spark, csv).schema["k"].dataType.simpleString() == "int"


def test_global_rank_across_partitions(spark):
    from farelane.operators.relational import global_rank

    # Values with repeats, spread over several partitions in scrambled order.
    df = spark.range(5000).select(((F.col("id") * 7919) % 1000).alias("v"), F.col("id")).repartition(7)
    ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.v, r.id) for r in by_rank] == sorted((r.v, r.id) for r in ranked)


def _trip_rows(spark, rows):
    # Trips made up for the test: (pickup, total, distance, passengers).
    from farelane.sources.files import TRIPS_SCHEMA

    full = []
    for ts, total, dist, pax in rows:
        full.append((1, ts, ts, pax, dist, 1, "N", 1, 2, 1, total, 0.0, 0.0, 0.0, 0.0, 0.0, total, 0.0))
    return spark.createDataFrame(full, TRIPS_SCHEMA)


def test_cleaning_profile_bounds(spark):
    from farelane.operators.cleaning import clean_trips

    d = datetime(2021, 3, 1, 12, 0, 0)
    rows = [
        (d, 0.0, 1.0, 1),          # total 0 is out of (0, 5000)
        (d, 4999.0, 99.9, 3),      # inside analysis
        (d, 5000.0, 1.0, 1),       # total 5000 is out
        (d, 10.0, 100.0, 1),       # distance 100 is out of < 100
        (d, 10.0, 1.0, 4),         # 4 passengers: out of < 4, in (0, 4]
        (d, 10.0, 1.0, 0),         # 0 passengers: in < 4, out of (0, 4]
        (d, 10.0, 1.0, None),      # null passengers drop wherever tested
        (datetime(2021, 8, 1), 10.0, 1.0, 1),   # end of range is excluded
        (datetime(2020, 12, 31, 23, 59, 59), 10.0, 1.0, 1),
    ]
    df = _trip_rows(spark, rows)

    def kept(profile):
        rows = [(r.total_amount, r.trip_distance, r.passenger_count) for r in clean_trips(df, profile).collect()]
        return sorted(rows, key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2]))

    assert kept("analysis") == [(10.0, 1.0, 0), (4999.0, 99.9, 3)]
    assert kept("occupied") == [(10.0, 1.0, 4), (4999.0, 99.9, 3)]
    assert (10.0, 1.0, None) in kept("serving")
    assert len(kept("serving")) == 6  # every row with total < 20 and distance < 100, any date or passengers


def test_weekday_median_averages_middle_pair(spark):
    from farelane.plans.trips import daily_counts, weekday_medians

    # Four Sundays with 1, 2, 4 and 10 trips: the median is (2 + 4) / 2.
    sundays = [datetime(2021, 3, 7), datetime(2021, 3, 14), datetime(2021, 3, 21), datetime(2021, 3, 28)]
    rows = [(day, 10.0, 1.0, 1) for day, n in zip(sundays, [1, 2, 4, 10]) for _ in range(n)]
    out = weekday_medians(daily_counts(_trip_rows(spark, rows))).collect()
    assert [(r.dow_order, r.day_of_week, r.median_trips, r.days) for r in out] == [(0, "Sunday", 3.0, 4)]


@pytest.mark.parametrize("kind,size,slide", [("sliding", "5 seconds", "2 seconds"), ("session", "5 seconds", None)])
def test_streamed_windows_equal_batch_windows(spark, tmp_path, kind, size, slide):
    ticks = _ticks(spark, WINDOW_TICKS)
    source = str(tmp_path / "source")
    ticks.coalesce(1).write.parquet(source)
    stream = spark.readStream.schema(ticks.schema).parquet(source)
    out = PR.windows_from_stream(
        spark, stream, StreamPaths.under(str(tmp_path / "job")), kind, size, slide
    )
    batch = PR.window_sums(ticks, PR.window_spec(kind, size, slide))
    key = lambda r: (r.name, r.w_start, r.w_end, r.ticks, round(r.total, 3))
    assert sorted(map(key, out.collect())) == sorted(map(key, batch.collect()))


def test_landed_topic_and_header_csv_round_trip(spark, odd, tmp_path):
    from farelane.sources.files import read_trip_csv, write_trip_csv
    from farelane.sources.topics import landed_topic

    feed = spark.read.parquet(f"{odd}/trip_feed.parquet")
    only = landed_topic(feed, "trips", partitions=[0, 2]).collect()
    assert only and all(r.topic == "trips" and r.partition in (0, 2) for r in only)
    trips = spark.read.parquet(f"{odd}/trips.parquet")
    path = str(tmp_path / "csv")
    write_trip_csv(trips, path, header=True, files=3)
    back = read_trip_csv(spark, path, header=True)
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_single_value_statistics_have_null_deviation(spark):
    from farelane.operators.relational import column_profile

    d = datetime(2021, 3, 1, 12, 0, 0)
    df = _trip_rows(spark, [(d, 10.0, 1.0, None), (d, 12.0, 2.0, 1)])
    rows = {r.column_name: r for r in column_profile(df, ["total_amount", "passenger_count"]).collect()}
    assert rows["passenger_count"].non_null_count == 1 and rows["passenger_count"].stddev is None
    assert rows["total_amount"].non_null_count == 2 and rows["total_amount"].stddev == pytest.approx(2 ** 0.5)
    assert rows["total_amount"].min_value == 10.0 and rows["total_amount"].max_value == 12.0
