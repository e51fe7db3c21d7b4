"""Small DataFrame helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows per Arrow batch: whole texts can be long, so a batch holds few of them.
BATCH_ROWS = 500

_POSITION_BITS = 33


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches, so that long ones fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` of a table, under these names, whatever else it holds."""
    small_batches(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def numbered(df: DataFrame, order: list[Column | str], name: str = "row_index") -> DataFrame:
    """Number all rows 0, 1, 2 ... by ``order`` without gathering them in one task.

    A range sort deals the rows out; a checkpoint fixes each row's partition and
    place; one count per partition gives the offsets.
    """
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", _POSITION_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    index = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per partition of the sort, so its size is bounded by their number.
    return placed.join(F.broadcast(offsets), part == F.col("_part")).withColumn(name, index).drop("_place", "_part", "_offset")
