"""Fare preparation, encoding, regressions, tuning, training and serving."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from farelane.plans import fares as FA
from farelane.sources.messages import decode_trip_messages
from tests.oracle import duckdb_rows

MODEL_ROWS_SQL = """
SELECT count(*), regr_slope(total_amount, trip_distance)
FROM trips
WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
  AND passenger_count < 4
  AND timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2021-01-01'
  AND timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2021-08-01'
"""


def test_preparation_split(spark, sf01):
    a = FA.fare_feature_preparation(spark, sf01)
    n, _ = duckdb_rows(sf01, MODEL_ROWS_SQL)[1][0]
    rows = a.groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    assert counts["train"] + counts["test"] == n
    assert n >= 10_000 and abs(counts["test"] / n - 0.2) <= 0.01
    b = FA.model_rows(spark.read.parquet(f"{sf01}/trips.parquet"))
    assert a.exceptAll(b.select(*a.columns)).count() == 0
    assert a.columns == [*FA.FEATURE_COLUMNS, "split"]


def test_distance_regression(spark, sf01):
    out = {r.split: r for r in FA.fare_distance_regression(spark, sf01).collect()}
    n, slope = duckdb_rows(sf01, MODEL_ROWS_SQL)[1][0]
    assert out["train"].rows + out["test"].rows == n
    assert abs(out["train"].slope - slope) <= 0.05 * abs(slope)
    assert out["train"].slope == out["test"].slope
    distances = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (58.0,)], "trip_distance double")
    quotes = FA.fare_quotes(FA.distance_model(spark, sf01), distances).collect()
    p = [q.prediction for q in quotes]
    assert p[1] == p[2]
    assert abs((p[3] - p[0]) / 57.0 - out["train"].slope) < 1e-6


def test_feature_encoding_brute_force(spark, sf001):
    enc = FA.fare_feature_encoding(spark, sf001).toPandas()
    rows = enc[FA.FEATURE_COLUMNS]
    blocks = []
    for c in FA.CATEGORICAL:
        text = rows[c].astype(str)
        counts = text.value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        blocks.append({v: i for i, v in enumerate(order)})
    sds = [rows[c].astype(float).std(ddof=1) for c in FA.NUMERIC]
    for _, r in enc.head(50).iterrows():
        want = []
        for c, index in zip(FA.CATEGORICAL, blocks):
            block = [0.0] * len(index)
            block[index[str(r[c])]] = 1.0
            want += block
        want += [float(r[c]) / sd if sd else 0.0 for c, sd in zip(FA.NUMERIC, sds)]
        assert r["features"] == pytest.approx(want)


def test_full_model_close_to_distance_model(spark, sf1):
    full = {r.split: r for r in FA.fare_full_model(spark, sf1).collect()}
    dist = {r.split: r for r in FA.fare_distance_regression(spark, sf1).collect()}
    assert full["train"].rows + full["test"].rows >= 100_000
    assert full["test"].rmse <= 1.02 * dist["test"].rmse
    hour_cat = {r.split: r for r in FA.fare_full_model(spark, sf1, hour_as="category").collect()}
    assert hour_cat["test"].rows == full["test"].rows


def test_tuning_and_training(spark, sf001):
    p = FA.fare_hyperparameter_tuning(spark, sf001).first()
    assert p.alpha in FA.ALPHA_GRID and p.reg_param in FA.REG_GRID and p.cv_rmse > 0
    scored = FA.fare_model_training(spark, sf001)
    assert scored.columns == [*FA.FEATURE_COLUMNS, "prediction"]
    ws = FA.fare_workspace(spark, sf001)
    again = PipelineModel.load(ws.model).transform(FA.prepared_splits(spark, sf001)[1])
    a = sorted(r.prediction for r in scored.collect())
    b = sorted(r.prediction for r in again.collect())
    assert a == pytest.approx(b)


def test_serving_model_and_stream_scoring(spark, sf01):
    row = FA.fare_serving_model(spark, sf01).first()
    rows = FA.serving_rows(spark.read.parquet(f"{sf01}/trips.parquet"))
    # Least squares on all rows, from the normal equations: the best possible fit.
    import numpy as np

    pdf = rows.toPandas().dropna()
    X = np.column_stack([np.ones(len(pdf)), pdf.pickup_hour, pdf.trip_distance])
    beta, *_ = np.linalg.lstsq(X, pdf.total_amount.to_numpy(), rcond=None)
    best = float(np.mean((X @ beta - pdf.total_amount.to_numpy()) ** 2))
    ours = float(np.mean((X @ np.array([row.intercept, row.coef_hour, row.coef_distance]) - pdf.total_amount.to_numpy()) ** 2))
    assert ours <= 1.02 * best
    streamed = FA.fare_stream_scoring(spark, sf01)
    feed = spark.read.parquet(f"{sf01}/trip_feed.parquet").where(F.col("topic") == "taxi-trips")
    trips, _ = decode_trip_messages(feed.dropDuplicates(["topic", "partition", "offset"]))
    batch = FA.score_trips(FA.serving_model(spark, sf01), trips)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_training_workflow_summary(spark, sf001):
    row = FA.fare_training_workflow(spark, sf001).first()
    n, _ = duckdb_rows(sf001, MODEL_ROWS_SQL)[1][0]
    assert row.train_rows + row.test_rows == n
    assert row.alpha in FA.ALPHA_GRID and row.reg_param in FA.REG_GRID
    assert row.test_rmse > 0 and PipelineModel.load(row.model_path) is not None
