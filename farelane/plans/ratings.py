"""Movie ratings: summary statistics and an explicit-feedback factorisation
with per-user, per-movie and chosen-user recommendations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.relational import global_rank
from farelane.plans.classifiers import hash_split
from farelane.session import checkpoint_root
from farelane.sources.tables import read_table, table_version

ALS_ITERATIONS = 5
ALS_REG = 0.1
ALS_RANK = 10
ALS_SEED = 24

# Id columns, and the columns of the ints by which the factorisation knows them.
INT_COLS = {"userId": "user_int", "movieId": "movie_int"}


@dataclass(frozen=True)
class RatingModel:
    """A fitted factorisation, which takes ints only, and the way from ids to ints and back.

    ``numbers`` has a table of ids and their ints for each column with ids
    too large for an int; the ids of other columns are their own ints.
    """

    factors: ALSModel
    numbers: dict[str, DataFrame]


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeatable 80/20 split of rating rows by a hash of each row."""
    test = hash_split(["userId", "movieId", "rating", "timestamp"])
    return ratings.where(~test), ratings.where(test)


def rating_estimator(rank: int = ALS_RANK) -> ALS:
    """Explicit-feedback ALS: 5 iterations, regularisation 0.1; unseen users and items are dropped."""
    return ALS(
        rank=rank,
        maxIter=ALS_ITERATIONS,
        regParam=ALS_REG,
        userCol=INT_COLS["userId"],
        itemCol=INT_COLS["movieId"],
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=ALS_SEED,
    )


def _model_dir(spark: SparkSession, root: str) -> str:
    return f"{checkpoint_root(spark)}/models/ratings-als-{table_version(spark, root, 'ratings')}"


def columns_beyond_int(rows: DataFrame) -> list[str]:
    """The id columns that hold a value too large or too small for an int."""
    found = rows.agg(*[F.count_if(~F.col(c).between(-(1 << 31), (1 << 31) - 1)).alias(c) for c in INT_COLS]).first()
    return [c for c in INT_COLS if found[c]]


def with_ints(rows: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """Rows with the int of each id column that they have; rows with an id that has no int drop out."""
    for c in [c for c in INT_COLS if c in rows.columns]:
        if c in numbers:
            rows = rows.join(numbers[c], c)
        else:
            rows = rows.withColumn(INT_COLS[c], F.col(c).try_cast("int")).where(F.col(INT_COLS[c]).isNotNull())
    return rows


def with_ids(rows: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """Rows of ints with the user and movie ids that these stand for."""
    for c, n in INT_COLS.items():
        rows = rows.join(numbers[c], n) if c in numbers else rows.withColumn(c, F.col(n).cast("long"))
    return rows


def _finished_fits(spark: SparkSession, path: str) -> list[str]:
    """Folders of the completely saved fits, oldest layout (the model at ``path`` itself) last."""
    try:
        marks = spark.read.schema("folder string").option("recursiveFileLookup", True).parquet(f"{path}-finished")
        return [*sorted(r.folder for r in marks.collect()), path]
    except AnalysisException:  # no fit has finished yet
        return [path]


def _load_fit(spark: SparkSession, folder: str, numbered: list[str]) -> RatingModel:
    saved = ALSModel.load(folder)
    # A saved model keeps the column names of its fit, which may have been others.
    factors = saved.copy({saved.userCol: INT_COLS["userId"], saved.itemCol: INT_COLS["movieId"]})
    return RatingModel(factors, {c: spark.read.parquet(f"{folder}-numbers/{c}") for c in numbered})


def _fit_and_save(spark: SparkSession, path: str, train: DataFrame, numbered: list[str]) -> RatingModel:
    """Fit in a folder of its own, and mark it as finished once all of it is saved."""
    fit = uuid.uuid4().hex
    folder = f"{path}-fits/{fit}"
    for c in numbered:
        ranked = global_rank(train.select(c).distinct(), [F.col(c)], INT_COLS[c])
        ranked.write.parquet(f"{folder}-numbers/{c}")
    numbers = {c: spark.read.parquet(f"{folder}-numbers/{c}") for c in numbered}
    factors = rating_estimator().fit(with_ints(train, numbers))
    factors.save(folder)
    spark.range(1).select(F.lit(folder).alias("folder")).write.parquet(f"{path}-finished/{fit}")
    return RatingModel(factors, numbers)


def fitted_rating_model(spark: SparkSession, root: str) -> tuple[RatingModel, DataFrame, DataFrame]:
    """The factorisation fitted on the training split, saved once and reused.

    Returns (model, train rows, test rows). The saved model lives below the
    checkpoint root, keyed by the input, so the recommendation queries share
    one fit. Queries that start together before any fit has finished make one
    each; no fit touches the files of another. Ids too large for an int are
    numbered, and their numbers are saved beside the model.
    """
    ratings = read_table(spark, root, "ratings").select("userId", "movieId", "rating", "timestamp")
    train, test = split_ratings(ratings)
    path = _model_dir(spark, root)
    numbered = columns_beyond_int(train)
    for folder in _finished_fits(spark, path):
        try:
            return _load_fit(spark, folder, numbered), train, test
        except Exception:  # not there, or no longer whole
            continue
    return _fit_and_save(spark, path, train, numbered), train, test


def rmse(df: DataFrame) -> float:
    """Root mean squared error of ``prediction`` against ``rating``."""
    return RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(df)


def _ranked_recs(model: RatingModel, recs: DataFrame, owner: str, item: str) -> DataFrame:
    """One row per owner and recommended item, with its rank and score."""
    ranked = recs.select(INT_COLS[owner], F.posexplode("recommendations").alias("pos", "r")).select(
        INT_COLS[owner],
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.rating").cast("double").alias("score"),
        F.col(f"r.{INT_COLS[item]}"),
    )
    return with_ids(ranked, model.numbers).select(owner, "rank", "score", item)


# ------------------------------------------------------------------- queries


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count, mean, sample deviation, minimum and maximum of all ratings."""
    return read_table(spark, root, "ratings").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating").alias("mean"),
        F.stddev_samp("rating").alias("stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def rating_by_genre_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and count per genre and calendar month (UTC) of the rating.

    Genres come from the catalogue's "A|B" lists; ratings of movies missing
    from the catalogue are left out.
    """
    genres = read_table(spark, root, "movies").select("movieId", F.explode(F.split("genres", r"\|")).alias("genre"))
    ratings = read_table(spark, root, "ratings").select(
        "movieId", "rating", F.date_trunc("month", F.timestamp_seconds("timestamp")).alias("month")
    )
    return (
        ratings.join(genres, "movieId", "inner")
        .groupBy("genre", "month")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


def movie_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the fitted model (unseen users and movies dropped).

    The test RMSE is written next to the saved model as a one-row table.
    """
    model, _, test = fitted_rating_model(spark, root)
    predictions = model.factors.transform(with_ints(test, model.numbers)).select(
        F.col("userId").cast("long"), F.col("movieId").cast("long"), "rating",
        F.col("prediction").cast("double"),
    )
    spark.createDataFrame([(rmse(predictions),)], "test_rmse double").write.mode("overwrite").parquet(
        _model_dir(spark, root) + "-metrics"
    )
    return predictions


def top_movies_per_user(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best-scored training movies of every training user (rated movies included)."""
    model, _, _ = fitted_rating_model(spark, root)
    return _ranked_recs(model, model.factors.recommendForAllUsers(k), "userId", "movieId")


def top_users_per_movie(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k training users with the highest predicted rating for every training movie."""
    model, _, _ = fitted_rating_model(spark, root)
    return _ranked_recs(model, model.factors.recommendForAllItems(k), "movieId", "userId")


def most_active_users(ratings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` users with most ratings (ties by smaller id): a default audience."""
    counts = ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("userId").asc()).limit(n).select("userId")


def recommendations_for_chosen_users(
    spark: SparkSession, root: str, users: Sequence[int] | None = None, k: int = 5
) -> DataFrame:
    """Best k movies for the given users (default: the most active ones); unknown users give no rows."""
    model, train, _ = fitted_rating_model(spark, root)
    if users is None:
        chosen = most_active_users(train)
    else:
        chosen = spark.createDataFrame([(int(u),) for u in set(users)], "userId bigint")
    chosen = with_ints(chosen, model.numbers).select(INT_COLS["userId"]).distinct()
    return _ranked_recs(model, model.factors.recommendForUserSubset(chosen, k), "userId", "movieId")


def recommendations_with_titles(
    spark: SparkSession, root: str, users: Sequence[int] | None = None, k: int = 5
) -> DataFrame:
    """Each chosen user's own list with movie titles and genres, best first."""
    recs = recommendations_for_chosen_users(spark, root, users, k)
    movies = read_table(spark, root, "movies").select("movieId", "title", "genres")
    return (
        recs.join(movies, "movieId", "left")
        .select("userId", "rank", "score", "movieId", "title", "genres")
        .orderBy("userId", "rank")
    )


# ------------------------------------------------------------- oracle SQL

RATING_BY_GENRE_MONTH_SQL = """
WITH g AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT g.genre, timezone('UTC', date_trunc('month', timezone('UTC', to_timestamp(r.timestamp)))) AS month,
       count(*) AS ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN g ON r.movieId = g.movieId
GROUP BY 1, 2
"""

RATING_SUMMARY_SQL = """
SELECT count(*) AS rows, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings
"""
