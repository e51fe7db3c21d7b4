"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint. Structured bit masks give one hash table
each; for a radius r there are 2^(r+1) - 1 of them, and any two fingerprints at
most r bits apart agree on all bits of at least one mask. No pair within the
radius is missed, whatever the data.

Null and empty texts have fingerprint zero and are linked like any other. Equal
fingerprints count once, however many rows share them. A null id never names a
class unless all ids of the class are null. An empty table gives an empty result.
Other columns are ignored by ``near_duplicate_classes`` and kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.llm.frames import text_rows
from farelane.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is 1 if over half the shingles' hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array(list(map(_hash, shingles)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(text: str, size: int) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, size) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(of, "bigint").asNondeterministic()(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which any two words at most ``radius`` bits apart agree on at least one.

    Bit i carries a vector of radius + 1 bits; mask v keeps the bits whose vector
    has an odd product with v. Some v is orthogonal to the vectors of any
    ``radius`` bits, so its mask leaves all of those out.
    """
    vectors = range(1, 1 << (radius + 1))
    carried = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(carried) if (m & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``fp`` within ``radius`` bits, for radius 1 or 2.

    Values that share a table entry with another one are compared by way of the
    words at most one bit from them, flipping only the bits that the shared masks
    leave open: two values are within two bits if and only if they share such a
    word. A word has at most 65 values around it, so groups stay small and a large
    bucket never costs a comparison of all its pairs.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    tables = [
        F.struct(F.lit(k).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"), F.lit(_signed(~m & (1 << BITS) - 1)).alias("open"))
        for k, m in enumerate(covering_masks(radius))
    ]
    entries = fingerprints.select("fp", F.explode(F.array(*tables)).alias("e")).select("fp", "e.*")
    shared = entries.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo <> hi").select("t", "key")
    near = entries.join(shared, ["t", "key"]).groupBy("fp").agg(F.bit_or("open").alias("open"))
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    flips = F.filter(flips, lambda x: F.col("open").bitwiseAND(x) == x)
    if radius == 1:  # a shared word must be one of the two values itself
        around = near.select("fp", F.explode(flips).alias("flip")).select(F.col("fp").alias("b"), F.col("fp").bitwiseXOR(F.col("flip")).alias("a"))
        return around.join(fingerprints.select(F.col("fp").alias("a")), "a").where("a < b")
    around = near.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("word"))
    groups = around.groupBy("word").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return groups.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b").distinct()


def _text_keys(id_col: Column, text_col: Column) -> list[Column]:
    """Two hashes that name a row by its id and text, also where either is null."""
    return [F.xxhash64(id_col, text_col).alias("key"), F.hash(text_col, id_col).alias("key2")]


def _classes(docs: DataFrame, radius: int, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    rows = text_rows(docs, id_col, text_col).select(
        "doc_id", *_text_keys(F.col("doc_id"), F.col("text")), _fingerprints("text", shingle_words).alias("fp")
    )
    rows = rows.checkpoint()
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(fingerprint_links(first.select("fp"), radius)).withColumnRenamed("node", "fp")
    roots = first.join(found, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("root")).checkpoint()
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # This join deals both sides out anew, so Spark can split a fingerprint that very many rows share.
    named = roots.select("fp", "root").join(least, "root")
    return rows.join(named, "fp")


def near_duplicate_classes(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, ``fp`` and ``component_id``, the smallest id that links reach."""
    return _classes(docs, radius, shingle_words, id_col, text_col).select("doc_id", "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each class, with all its columns: one that has the class's smallest id."""
    keys = ["key", "key2"]
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *keys)).alias("best")
    chosen = _classes(docs, radius, shingle_words, id_col, text_col).groupBy("root").agg(best).select("best.key", "best.key2")
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *_text_keys(docs[id_col], docs[text_col]))
    once = Window.partitionBy(*keys).orderBy(*keys)  # of rows that repeat exactly
    return held.join(chosen, keys, "left_semi").withColumn("n", F.row_number().over(once)).where("n = 1").select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest document id of its class."""
    classes = near_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
