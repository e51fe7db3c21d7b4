"""Streams over tables kept as folders, started again with and without new input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.plans import fares, posts, prices, trip_feed
from farelane.sources.sinks import write_batch
from farelane.sources.tables import table_version


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The input tables as folders of several part files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("trip_feed", "trips", "zones", "posts", "price_ticks"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


JOBS = [
    trip_feed.high_fare_alerts, trip_feed.long_trip_flags, trip_feed.trip_stream_zone_lookup, posts.post_topic_relay,
    prices.stream_running_price_totals, prices.stream_expiring_running_totals,
    prices.tumbling_price_sums, prices.sliding_price_sums, prices.session_price_sums,
    fares.fare_stream_scoring,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_a_second_start_without_new_input_changes_nothing(spark, folders, tmp_path, job):
    first = sorted(map(str, job(spark, folders, folder=str(tmp_path)).collect()))
    assert first
    assert sorted(map(str, job(spark, folders, folder=str(tmp_path)).collect())) == first


@pytest.mark.parametrize("job", [trip_feed.trip_feed_ingest, trip_feed.stream_zone_revenue, posts.window_distinct_posts])
def test_folders_hold_the_same_rows_as_files(spark, folders, sf001, job):
    assert job(spark, folders).count() == job(spark, sf001).count() > 0


def test_a_replayed_batch_makes_up_for_a_half_written_one(spark, tmp_path):
    path, rows = str(tmp_path / "out"), spark.range(10)
    rows.where("id < 3").write.parquet(f"{path}/batch_id=0")  # what a crash left
    write_batch(rows, path, 0)
    assert spark.read.parquet(path).count() == 10


def test_changed_trips_get_new_splits_and_models(spark, sf001, tmp_path):
    trips, root = spark.read.parquet(f"{sf001}/trips.parquet"), str(tmp_path)
    trips.write.parquet(f"{root}/trips.parquet")
    before, version = fares.fare_distance_regression(spark, root).collect(), table_version(spark, root, "trips")
    assert table_version(spark, root, "trips") == version
    held = fares.fare_feature_preparation(spark, root)
    dearer = trips.withColumn("total_amount", F.col("total_amount") + 1)
    dearer.write.mode("append").parquet(f"{root}/trips.parquet")
    after = fares.fare_distance_regression(spark, root).collect()
    assert sum(r["rows"] for r in after) > sum(r["rows"] for r in before)
    assert held.count() == sum(r["rows"] for r in before)  # an earlier result stays readable


def test_metrics_of_equal_labels(spark):
    scored = spark.createDataFrame([(5.0, 4.0)], "total_amount double, prediction double")
    row = fares.split_metrics(scored, "test").first()
    assert (row["rows"], row.rmse, row.r2) == (1, 1.0, None)
