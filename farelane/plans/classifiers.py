"""Binary classifiers: snippet relevance from text, and card-versus-cash trips."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.plans.texts import HASH_SLOTS
from farelane.session import new_work_dir
from farelane.sources.tables import read_table

CARD, CASH = 1, 2
CARD_FEATURES = ["trip_distance", "fare_amount", "tip_amount"]


def hash_split(cols: list[Column | str], test_percent: int = 20) -> Column:
    """True for held-out rows: a repeatable split from a hash of the row's values."""
    return F.pmod(F.xxhash64(*cols), F.lit(100)) < test_percent


def text_classifier(reg: float = 0.001, iterations: int = 30) -> Pipeline:
    """Lower-cased words, hashed term counts and logistic regression."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="words"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_SLOTS),
            LogisticRegression(maxIter=iterations, regParam=reg, labelCol="label", featuresCol="features"),
        ]
    )


def class_one_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector, as a plain double."""
    return vector_to_array(F.col(col))[1]


def snippet_relevance_classifier(
    spark: SparkSession, root: str, reg: float = 0.001, model_path: str | None = None
) -> DataFrame:
    """Train on labelled snippets, save and reload the model, score the unlabelled ones."""
    snippets = read_table(spark, root, "snippets").select("doc_id", "text", "label")
    labelled = snippets.where(F.col("label").isNotNull())
    unlabelled = snippets.where(F.col("label").isNull())
    model = text_classifier(reg).fit(labelled)
    path = model_path or new_work_dir(spark, "snippet_classifier")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(unlabelled).select(
        "doc_id", "prediction", class_one_probability().alias("probability")
    )


def card_payment_classifier(spark: SparkSession, root: str, reg: float = 0.01) -> DataFrame:
    """Card (1.0) versus cash (0.0) from distance, fare and tip, scored on a held-out 20%.

    The L2 penalty applies to the raw coefficients (no standardisation):
    refunds and absurd amounts inflate the columns' deviations, and on
    standardised features the penalty would flatten the tip signal.
    """
    trips = read_table(spark, root, "trips")
    rows = trips.where(F.col("payment_type").isin(CARD, CASH)).dropna(subset=CARD_FEATURES).select(
        *CARD_FEATURES,
        F.when(F.col("payment_type") == CARD, 1.0).otherwise(0.0).alias("label"),
        hash_split(list(trips.columns)).alias("_test"),
    )
    assembler = VectorAssembler(inputCols=CARD_FEATURES, outputCol="features")
    lr = LogisticRegression(
        maxIter=30, regParam=reg, standardization=False, labelCol="label", featuresCol="features"
    )
    model = Pipeline(stages=[assembler, lr]).fit(rows.where(~F.col("_test")))
    scored = model.transform(rows.where(F.col("_test")))
    return scored.select(*CARD_FEATURES, "label", "prediction", class_one_probability().alias("probability"))
