"""Trip CSV files: typed, lenient and streaming scans, and CSV/Parquet writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from farelane.session import use_utc
from farelane.sources.messages import TRIP_FIELDS, TRIP_TIME_FORMAT

# The declared, positional trips schema (18 columns).
TRIPS_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in TRIP_FIELDS])


def _csv_reader(spark: SparkSession, header: bool, mode: str = "PERMISSIVE"):
    use_utc(spark)
    return (
        spark.read.schema(TRIPS_SCHEMA)
        .option("header", header)
        .option("timestampFormat", TRIP_TIME_FORMAT)
        .option("mode", mode)
        .option("enforceSchema", True)
    )


def read_trip_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Trip CSV files read by position with the declared schema (no inference pass)."""
    return _csv_reader(spark, header).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header and inferred types (costs one extra pass over the files)."""
    use_utc(spark)
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_trip_csv_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Trip CSV read without skipping a header: unparsable fields become null.

    A header line therefore becomes a row whose numeric and time columns are
    null and whose text column keeps the header's text.
    """
    return _csv_reader(spark, header=False, mode="PERMISSIVE").csv(path)


def stream_trip_csv(spark: SparkSession, folder: str, header: bool = True, max_files: int | None = None) -> DataFrame:
    """Trip CSV files arriving in ``folder`` (and below), read as a file stream."""
    use_utc(spark)
    reader = (
        spark.readStream.schema(TRIPS_SCHEMA)
        .option("header", header)
        .option("timestampFormat", TRIP_TIME_FORMAT)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(folder)


def write_trip_csv(trips: DataFrame, path: str, header: bool = False, files: int | None = None) -> None:
    """Trip rows as CSV (times ``yyyy-MM-dd HH:mm:ss``, null as an empty field).

    ``files`` fixes the number of output files; by default each partition
    writes its own, so no single task writes everything.
    """
    out = trips.repartition(files) if files else trips
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("timestampFormat", TRIP_TIME_FORMAT)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "error", codec: str = "snappy", partition_by=()) -> None:
    """Parquet output; ``mode`` is overwrite, append or error (fail if present)."""
    writer = df.write.mode(mode).option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
