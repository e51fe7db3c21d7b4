"""Input tables: one Parquet file per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import use_utc


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table (column pruning and filters reach the scan)."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table, a Parquet file or a folder of them, as a file stream.

    A stream takes a file only by a pattern, so the name is written as one.
    """
    use_utc(spark)
    reader = spark.readStream.schema(spark.read.parquet(table_path(root, name)).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(root, f"{{{name}}}"))


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A name for the present content of a table, from its files' paths, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    listed = files.load(table_path(root, name)).select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    count, mixed = listed.agg(F.count("h"), F.bit_xor("h")).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"
