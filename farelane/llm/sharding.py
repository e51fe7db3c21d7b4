"""Shards of equal size that keep linked documents together: balanced label propagation.

Documents with equal texts are linked. The copies of a text start out spread over
the shards; copies of one text in one shard move as a block. In every round each
block looks where most of its copies are and asks to move there; a shard takes in
blocks only up to its quota. Documents without copies fill what is free, so that
row counts end at most one apart.

Null texts are empty and linked to other empty ones. Repeated rows are copies.
Tables may have fewer rows than shards, or none; other columns are ignored.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import numbered, text_rows
from farelane.sources.tables import read_table

SHARDS = 24
ROUNDS = 12
#: Blocks that want to enter a shard are let in by band of their hash, as many bands as fit.
BANDS = 512
#: The copies of a text make up to this many blocks in each shard at first, so that no block is large.
HOMES = 32
#: A shard takes blocks in while this share of its quota is free.
MIN_ROOM = 1 / 64
#: Bytes that a document takes beside its text.
OVERHEAD = 8

_GROUP = ["text_hash", "text_crc32", "size"]


def _round(blocks: DataFrame, quota: list[int]) -> tuple[DataFrame, int]:
    """Moves blocks (group, home, n, shard) towards their copies; also how many documents moved."""
    held = {r["shard"]: r["n"] for r in blocks.groupBy("shard").agg(F.sum("n").alias("n")).collect()}  # one row per shard
    free = [max(0, q - held.get(s, 0)) for s, q in enumerate(quota)]
    here = blocks.groupBy(*_GROUP, "shard").agg(F.sum("n").alias("copies"))
    room = F.array(*[F.lit(f > q * MIN_ROOM) for f, q in zip(free, quota)])
    # The best homes are the fullest ones that still have room, as many as the group needs by its size.
    place = F.struct("copies", (-F.col("shard")).alias("s"))
    homes = here.groupBy(*_GROUP).agg(  # a group has a row per shard at most
        F.sort_array(F.collect_list(F.when(F.get(room, F.col("shard")), place)), False).alias("homes"),
        F.ceil(F.sum("copies") / max(1, quota[0])).cast("int").alias("needed"),
    )
    wish = blocks.join(here, [*_GROUP, "shard"]).join(homes, _GROUP)
    choice = F.pmod(F.xxhash64("home"), F.greatest(F.lit(1), F.least("needed", F.size("homes")))).cast("int")
    wish = wish.withColumn("best", F.get("homes", choice))
    # A group that fits into one shard can't gather in a full one, so its blocks leave it.
    leaves = ~F.get(room, F.col("shard")) & (F.col("needed") == 1) & F.col("best").isNotNull()
    ahead = (place < F.col("best")) | leaves
    band = F.pmod(F.xxhash64(*_GROUP, "home"), F.lit(BANDS)).cast("int")
    wish = wish.select(*_GROUP, "home", "n", "shard", F.when(ahead, -F.col("best.s")).alias("target"), band.alias("band"))
    asked = wish.where("target is not null").groupBy("target", "band").agg(F.sum("n").alias("n")).collect()  # SHARDS x BANDS rows
    demand = {(r["target"], r["band"]): r["n"] for r in asked}
    open_bands, moved = [], 0
    for s in range(len(quota)):
        sums = list(accumulate(demand.get((s, b), 0) for b in range(BANDS)))
        open_bands.append(sum(x <= free[s] for x in sums))
        moved += max([x for x in sums if x <= free[s]], default=0)
    enters = F.col("band") < F.get(F.array(*[F.lit(b) for b in open_bands]), F.col("target"))
    return wish.select(*_GROUP, "home", "n", F.when(enters, F.col("target")).otherwise(F.col("shard")).alias("shard")).checkpoint(), moved


def _pick(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), index)


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and ``slot``, its gapless place there."""
    text = F.coalesce("text", F.lit(""))
    rows = text_rows(docs, id_col, text_col).select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    home = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(shards * HOMES)).cast("int")
    rows = rows.withColumn("home", home).checkpoint()
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    blocks = rows.groupBy(*_GROUP, "home").agg(F.count(F.lit(1)).alias("n"))
    copies = blocks.groupBy(*_GROUP).agg(F.sum("n").alias("copies")).where("copies > 1").select(*_GROUP)
    blocks = blocks.join(copies, _GROUP).withColumn("shard", F.col("home") % shards).checkpoint()
    for _ in range(ROUNDS):
        blocks, moved = _round(blocks, quota)
        if not moved:
            break

    # Documents without copies have no shard yet and come last. So does, in effect, what exceeds a quota.
    wanted = rows.join(blocks.select(*_GROUP, "home", "shard"), [*_GROUP, "home"], "left")
    wanted = wanted.select("doc_id", "size", "text_crc32", "text_hash", F.coalesce("shard", F.lit(shards)).alias("want"))
    lined = numbered(wanted, ["want", "text_hash", "doc_id"])
    found = {r["want"]: r["n"] for r in lined.groupBy("want").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per shard
    n = [found.get(s, 0) for s in range(shards + 1)]
    first = [0, *accumulate(n)][:-1]
    stay = [min(a, q) for a, q in zip(n, quota)] + [0]
    spilled = [0, *accumulate(a - b for a, b in zip(n, stay))][:-1]
    gaps = [0, *accumulate(q - s for q, s in zip(quota, stay))]

    place = F.col("row_index") - _pick(first, F.col("want"))
    lined = lined.withColumn("place", place).withColumn("over", F.col("place") - _pick(stay, F.col("want")))
    spill = F.col("over") + _pick(spilled, F.col("want"))
    # The gap that takes a spilled row is the last one that starts at or before its number.
    into = F.size(F.filter(F.array(*[F.lit(g).cast("bigint") for g in gaps[1:]]), lambda g: g <= F.col("spill")))
    lined = lined.withColumn("spill", spill).withColumn("into", into)
    stays = F.col("over") < 0
    return lined.select(
        "doc_id", "size", "text_crc32",
        F.when(stays, F.col("want")).otherwise(F.col("into")).cast("int").alias("shard"),
        F.when(stays, F.col("place")).otherwise(F.col("spill") - _pick(gaps, F.col("into")) + _pick(stay, F.col("into"))).alias("slot"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deals all documents into shards whose row counts are at most one apart."""
    return shard_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
