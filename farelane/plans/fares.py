"""Fare prediction: prepare and split model rows, encode features, fit, tune,
train and save the fare model, and serve a small model on a trip stream.

The preparation, tuning and training jobs hand over through stored tables
(train/test Parquet folders, a one-row parameter table, a saved pipeline)
below the checkpoint root, so they can run as separate scheduled steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions import weekday_name
from farelane.operators.cleaning import clean_trips, pickup_in_range
from farelane.plans.classifiers import hash_split
from farelane.plans.trip_feed import trip_feed_ingest
from farelane.session import checkpoint_root, new_work_dir
from farelane.sources.messages import CSV_TOPIC, TRIP_FIELD_NAMES, decode_trip_messages
from farelane.sources.sinks import point_to, pointed_to
from farelane.sources.tables import read_table, stream_table, table_version
from farelane.streaming.offsets import first_arrivals
from farelane.streaming.runner import StreamPaths, drain_append, read_append

LABEL = "total_amount"
FEATURE_COLUMNS = [
    "passenger_count",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "pickup_time",
    "day_of_week",
    "total_amount",
]
CATEGORICAL = ["pickup_location_id", "dropoff_location_id", "day_of_week"]
NUMERIC = ["passenger_count", "trip_distance", "pickup_time"]
TEST_PERCENT = 20

# Elastic-net grid searched by the tuning job.
ALPHA_GRID = [0.1, 0.2, 0.3]
REG_GRID = [0.01, 0.02, 0.03]
TUNING_SAMPLE = 0.1
TUNING_FOLDS = 5
TUNING_SEED = 42
ITERATIONS = 30

# ----------------------------------------------------------------- features


def model_rows(trips: DataFrame) -> DataFrame:
    """Trips kept by the model profile, with the seven fare columns and a repeatable split."""
    cleaned = clean_trips(trips, "model")
    return cleaned.select(
        "passenger_count",
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        "trip_distance",
        F.hour("tpep_pickup_datetime").alias("pickup_time"),
        weekday_name("tpep_pickup_datetime").alias("day_of_week"),
        "total_amount",
        F.when(hash_split(list(trips.columns), TEST_PERCENT), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def feature_stages(categorical: list[str], numeric: list[str]) -> list:
    """Index categories by falling frequency (ties by text), one-hot them, and
    divide the numbers by their sample deviation without centring.

    The indexer gives unseen categories one extra index n; it is the last
    category of the one-hot step, which drops it, so n seen labels give n
    slots and an unseen one gives all zeros.
    """
    idx = [f"{c}__idx" for c in categorical]
    hot = [f"{c}__hot" for c in categorical]
    return [
        StringIndexer(
            inputCols=categorical, outputCols=idx, stringOrderType="frequencyDesc", handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=numeric, outputCol="numeric__raw", handleInvalid="keep"),
        StandardScaler(inputCol="numeric__raw", outputCol="numeric__scaled", withMean=False, withStd=True),
        VectorAssembler(inputCols=[*hot, "numeric__scaled"], outputCol="features"),
    ]


def feature_columns(hour_as: str = "number") -> tuple[list[str], list[str]]:
    """Categorical and numeric fare features; the hour is a number or one more one-hot block."""
    if hour_as == "number":
        return list(CATEGORICAL), list(NUMERIC)
    if hour_as == "category":
        return [*CATEGORICAL, "pickup_time"], [c for c in NUMERIC if c != "pickup_time"]
    raise ValueError("hour_as must be 'number' or 'category'")


def fare_pipeline(
    hour_as: str = "number", reg: float = 0.0, alpha: float = 0.0, iterations: int = 100
) -> Pipeline:
    """Fare features followed by linear regression (elastic net when reg and alpha are set)."""
    categorical, numeric = feature_columns(hour_as)
    lr = LinearRegression(
        featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=alpha, maxIter=iterations
    )
    return Pipeline(stages=[*feature_stages(categorical, numeric), lr])


def split_metrics(scored: DataFrame, split: str, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """rows, rmse and r2 of predictions on one split, in one pass; r2 is null if all labels are equal."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.count(F.lit(1)) * F.var_pop(label))).alias("r2"),
    )


# ------------------------------------------------------------- workspace


@dataclass(frozen=True)
class FareWorkspace:
    """Stored hand-offs between the fare jobs for one input folder."""

    root: str

    @property
    def splits(self) -> str:
        """Points to the folder that holds the present train and test rows."""
        return f"{self.root}/splits"

    @property
    def params(self) -> str:
        return f"{self.root}/params"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def promoted(self) -> str:
        """Points to the folder of the full model that serves at present."""
        return f"{self.root}/promoted"

    @property
    def distance_model(self) -> str:
        return f"{self.root}/distance_model"

    @property
    def serving_model(self) -> str:
        return f"{self.root}/serving_model"


def fare_workspace(spark: SparkSession, root: str) -> FareWorkspace:
    """The hand-off folders for the fare jobs of one state of the trips, below the checkpoint root."""
    return FareWorkspace(f"{checkpoint_root(spark)}/fares-{table_version(spark, root, 'trips')}")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


# ------------------------------------------------------------------- queries


def fare_feature_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with their split; train and test are written as two Parquet folders.

    Every run writes folders of its own and then makes them the present ones, so
    results that still read the earlier ones stay whole.
    """
    rows = model_rows(read_table(spark, root, "trips"))
    folder = new_work_dir(spark, "fare_rows")
    rows.write.partitionBy("split").parquet(folder)
    point_to(spark, fare_workspace(spark, root).splits, folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def prepared_splits(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored train and test rows, prepared first if the trips have none yet."""
    folder = pointed_to(spark, fare_workspace(spark, root).splits)
    if folder:
        rows = spark.read.schema(model_rows(read_table(spark, root, "trips")).schema).parquet(folder)
    else:
        rows = fare_feature_preparation(spark, root)
    return tuple(rows.where(F.col("split") == name).select(*FEATURE_COLUMNS) for name in ("train", "test"))


def fare_distance_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of total_amount on trip_distance, fitted on train; metrics for both splits."""
    ws, (train, test) = fare_workspace(spark, root), prepared_splits(spark, root)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["trip_distance"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal", regParam=0.0),
        ]
    ).fit(train)
    model.write().overwrite().save(ws.distance_model)
    lr = model.stages[-1]
    metrics = split_metrics(model.transform(train), "train").unionByName(
        split_metrics(model.transform(test), "test")
    )
    return metrics.select(
        "split",
        "rows",
        F.lit(float(lr.coefficients[0])).alias("slope"),
        F.lit(float(lr.intercept)).alias("intercept"),
        "rmse",
        "r2",
    )


def fare_quotes(model: PipelineModel, distances: DataFrame) -> DataFrame:
    """Predicted fares for what-if distances (one row each, repeats kept)."""
    return model.transform(distances.select(F.col("trip_distance").cast("double"))).select(
        "trip_distance", "prediction"
    )


def distance_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved distance-only model, fitted first if no earlier run saved one."""
    ws = fare_workspace(spark, root)
    try:
        return PipelineModel.load(ws.distance_model)
    except Exception:
        fare_distance_regression(spark, root).collect()
        return PipelineModel.load(ws.distance_model)


def fare_feature_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The fare features fitted on all model rows, as a plain double array."""
    rows = model_rows(read_table(spark, root, "trips")).drop("split")
    categorical, numeric = feature_columns("number")
    model = Pipeline(stages=feature_stages(categorical, numeric)).fit(rows)
    return model.transform(rows).select(*FEATURE_COLUMNS, vector_to_array("features").alias("features"))


def fare_full_model(spark: SparkSession, root: str, hour_as: str = "number") -> DataFrame:
    """Unregularised least squares on the full features, fitted on train; metrics per split."""
    train, test = prepared_splits(spark, root)
    model = fare_pipeline(hour_as).fit(train)
    return split_metrics(model.transform(train), "train").unionByName(
        split_metrics(model.transform(test), "test")
    ).select("split", "rows", "rmse", "r2")


def tune(train: DataFrame, parallelism: int = 4) -> tuple[float, float, float]:
    """Best (alpha, reg_param) by 5-fold cross-validated RMSE on a 10% sample of train.

    The feature steps do not depend on the grid, so each fold fits them once.
    """
    fold = F.floor(F.rand(TUNING_SEED) * TUNING_FOLDS)
    sample = train.sample(False, TUNING_SAMPLE, TUNING_SEED).withColumn("_fold", fold).persist()
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=ITERATIONS)
    grid = ParamGridBuilder().addGrid(lr.elasticNetParam, ALPHA_GRID).addGrid(lr.regParam, REG_GRID).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol=LABEL)
    scores = [0.0] * len(grid)
    for k in range(TUNING_FOLDS):
        features = Pipeline(stages=feature_stages(*feature_columns())).fit(sample.where(F.col("_fold") != k))
        rows = features.transform(sample).select("_fold", "features", LABEL).persist()
        fitted_on, held_out = rows.where(F.col("_fold") != k), rows.where(F.col("_fold") == k)
        with ThreadPool(parallelism) as pool:
            found = pool.map(lambda params: evaluator.evaluate(lr.fit(fitted_on, params).transform(held_out)), grid)
        scores = [total + score / TUNING_FOLDS for total, score in zip(scores, found)]
        rows.unpersist()
    sample.unpersist()
    best = min(range(len(grid)), key=scores.__getitem__)
    return float(grid[best][lr.elasticNetParam]), float(grid[best][lr.regParam]), float(scores[best])


def fare_hyperparameter_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validate the grid and store the winner as a one-row table."""
    ws, (train, _) = fare_workspace(spark, root), prepared_splits(spark, root)
    alpha, reg, score = tune(train)
    params = spark.createDataFrame([(alpha, reg, score)], "alpha double, reg_param double, cv_rmse double")
    params.write.mode("overwrite").parquet(ws.params)
    return spark.read.parquet(ws.params)


def fare_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Refit on all train rows with the stored parameters, save, reload and score the test rows."""
    ws, (train, test) = fare_workspace(spark, root), prepared_splits(spark, root)
    if not _exists(spark, ws.params):
        fare_hyperparameter_tuning(spark, root)
    p = spark.read.parquet(ws.params).first()
    model = fare_pipeline(reg=p.reg_param, alpha=p.alpha, iterations=ITERATIONS).fit(train)
    model.write().overwrite().save(ws.model)
    reloaded = PipelineModel.load(ws.model)
    return reloaded.transform(test).select(*FEATURE_COLUMNS, "prediction")


def fare_training_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Preparation, tuning and training in order; one summary row of what was produced."""
    ws = fare_workspace(spark, root)
    prepared = fare_feature_preparation(spark, root)
    counts = prepared.groupBy().pivot("split", ["train", "test"]).count().first()
    params = fare_hyperparameter_tuning(spark, root).first()
    scored = fare_model_training(spark, root)
    err = F.col(LABEL) - F.col("prediction")
    test_rmse = scored.agg(F.sqrt(F.avg(err * err))).first()[0]
    return spark.createDataFrame(
        [(counts["train"] or 0, counts["test"] or 0, params.alpha, params.reg_param, params.cv_rmse, test_rmse, ws.model)],
        "train_rows long, test_rows long, alpha double, reg_param double, cv_rmse double,"
        " test_rmse double, model_path string",
    )


# ----------------------------------------------------------------- refresh


def compare_on_newest(
    history: DataFrame, live: DataFrame, live_from: str, test_from: str
) -> tuple[DataFrame, PipelineModel]:
    """Two rows, current and refreshed, with their error on the newest trips; and the better model.

    The current model knows ``history`` before ``live_from``; the refreshed one also
    ``live`` trips up to ``test_from``. Both are tried on the live trips after that.
    """
    always, never = "0001-01-01", "9999-12-31"
    old = model_rows(history.where(pickup_in_range(always, live_from))).select(*FEATURE_COLUMNS)
    new = model_rows(live.where(pickup_in_range(live_from, test_from))).select(*FEATURE_COLUMNS)
    test = model_rows(live.where(pickup_in_range(test_from, never))).select(*FEATURE_COLUMNS)
    rows, models = [], {}
    for name, train in (("current", old), ("refreshed", old.unionByName(new))):
        models[name] = fare_pipeline().fit(train)
        score = split_metrics(models[name].transform(test), name).first()
        rows.append((name, train.count(), score["rows"], score["rmse"]))
    errors = {name: rmse for name, _, _, rmse in rows}
    better = errors["refreshed"] is not None and errors["refreshed"] < errors["current"]
    best = "refreshed" if better else "current"
    result = history.sparkSession.createDataFrame(
        [(*row, row[0] == best) for row in rows],
        "model string, train_rows bigint, test_rows bigint, rmse double, promoted boolean",
    )
    return result, models[best]


def fare_model_refresh(
    spark: SparkSession, root: str, live_from: str = "2021-07-01", test_from: str = "2021-07-25"
) -> DataFrame:
    """Retrain the full model with live trips and serve it only if it predicts the newest ones better.

    The better model is saved with its encoders; :func:`promoted_fare_model` loads it.
    """
    live = trip_feed_ingest(spark, root).select(*TRIP_FIELD_NAMES)
    result, best = compare_on_newest(read_table(spark, root, "trips"), live, live_from, test_from)
    folder = new_work_dir(spark, "fare_model")
    best.write().save(folder)
    point_to(spark, fare_workspace(spark, root).promoted, folder)
    return result


def promoted_fare_model(spark: SparkSession, root: str) -> PipelineModel:
    """The full model that serves at present, refreshed first if there is none."""
    pointer = fare_workspace(spark, root).promoted
    if not pointed_to(spark, pointer):
        fare_model_refresh(spark, root)
    return PipelineModel.load(pointed_to(spark, pointer))


# ------------------------------------------------------------ serving model

SERVING_FEATURES = ["pickup_hour", "trip_distance"]


def serving_rows(trips: DataFrame) -> DataFrame:
    """Cheap trips for the serving model: pickup hour, distance, label and a repeatable held-out flag."""
    cleaned = clean_trips(trips, "serving")
    return cleaned.select(
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        "trip_distance",
        "total_amount",
        hash_split(list(trips.columns), TEST_PERCENT).alias("_test"),
    )


def serving_pipeline() -> Pipeline:
    """Least squares of the fare on pickup hour and distance."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=SERVING_FEATURES, outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal", regParam=0.0),
        ]
    )


def fare_serving_model(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on pickup hour and distance over cheap trips; held-out MSE; saved for serving."""
    ws = fare_workspace(spark, root)
    rows = serving_rows(read_table(spark, root, "trips"))
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    model = serving_pipeline().fit(train)
    model.write().overwrite().save(ws.serving_model)
    lr = model.stages[-1]
    err = F.col(LABEL) - F.col("prediction")
    mse = model.transform(test).agg(F.avg(err * err).alias("test_mse"), F.count(F.lit(1)).alias("test_rows"))
    return mse.select(
        F.lit(float(lr.intercept)).alias("intercept"),
        F.lit(float(lr.coefficients[0])).alias("coef_hour"),
        F.lit(float(lr.coefficients[1])).alias("coef_distance"),
        F.lit(train.count()).cast("long").alias("train_rows"),
        "test_rows",
        "test_mse",
    )


def serving_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved serving model, fitted first if no earlier run saved one."""
    ws = fare_workspace(spark, root)
    try:
        return PipelineModel.load(ws.serving_model)
    except Exception:
        fare_serving_model(spark, root).collect()
        return PipelineModel.load(ws.serving_model)


def score_trips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Expected price of decoded trips; null when hour or distance is missing."""
    features = trips.select(
        "partition",
        "offset",
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        "trip_distance",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
    )
    scored = model.transform(features)
    known: Column = F.col("pickup_hour").isNotNull() & F.col("trip_distance").isNotNull()
    return scored.select(
        "partition",
        "offset",
        "pickup_ts",
        "trip_distance",
        "pickup_hour",
        F.when(known, F.col("prediction")).alias("expected_price"),
    )


def fare_stream_scoring(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score live CSV trip messages with the saved serving model (loaded once per run)."""
    model = serving_model(spark, root)
    paths = StreamPaths.under(folder or new_work_dir(spark, "fare_scoring"))
    feed = stream_table(spark, root, "trip_feed").where(F.col("topic") == CSV_TOPIC)
    trips, _ = decode_trip_messages(first_arrivals(feed))
    drain_append(score_trips(model, trips), paths)
    return read_append(spark, paths)
