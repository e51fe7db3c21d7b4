"""Digital-asset listing ingest: flatten landed replies and load new tokens by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.session import new_work_dir
from farelane.sources.sinks import append_new_keys, point_to
from farelane.sources.tables import read_table

ASSET_BODY = "struct<assets array<struct<token_id string, name string, image_url string>>>"
TARGET_COLUMNS = ["token_id", "name", "image_url", "request_id"]
REQUIRED = ["token_id", "name", "image_url"]


def asset_candidates(responses: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per asset element of replies with status 200 and a parsable assets array."""
    parsed = responses.where(F.col("status") == 200).withColumn("_b", F.from_json("body", ASSET_BODY))
    exploded = parsed.where(F.col("_b.assets").isNotNull()).select(
        "request_id", "fetched_at", F.posexplode("_b.assets").alias("pos", "a")
    )
    if first_only:
        exploded = exploded.where(F.col("pos") == 0)
    return exploded.select(
        "request_id",
        "fetched_at",
        "pos",
        F.col("a.token_id").alias("token_id"),
        F.col("a.name").alias("name"),
        F.col("a.image_url").alias("image_url"),
    )


def complete(candidates: DataFrame) -> DataFrame:
    """Candidates carrying every required field (token id, name and image URL; an empty URL counts)."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return candidates.where(cond)


def incomplete(candidates: DataFrame) -> DataFrame:
    """Candidates missing a required field; they go to the rejects table."""
    cond = F.lit(False)
    for c in REQUIRED:
        cond = cond | F.col(c).isNull()
    return candidates.where(cond)


def first_per_token(candidates: DataFrame) -> DataFrame:
    """The earliest candidate per token id (fetch time, then request id, then position).

    ``min_by`` is an aggregate, so a token repeated in many replies is
    combined partially before the shuffle.
    """
    best = candidates.groupBy("token_id").agg(
        F.min_by(
            F.struct("name", "image_url", "request_id"),
            F.struct("fetched_at", "request_id", "pos"),
        ).alias("c")
    )
    return best.select("token_id", "c.name", "c.image_url", "c.request_id")


def load_assets(responses: DataFrame, target: str, rejects: str, first_only: bool = False) -> DataFrame:
    """Add new, complete tokens to the keyed table at ``target``; return the rows added.

    Rejected candidates (a required field missing) are added to ``rejects`` once.
    Existing keys are never replaced, so a rerun over the same replies adds nothing.
    """
    candidates = asset_candidates(responses, first_only)
    append_new_keys(incomplete(candidates), rejects, candidates.columns)
    return append_new_keys(first_per_token(complete(candidates)), target, ["token_id"])


def asset_ingest(spark: SparkSession, root: str, first_only: bool = False) -> DataFrame:
    """Load the replies into a fresh keyed table and export it as header-less CSV."""
    folder = new_work_dir(spark, "asset_ingest")
    load_assets(read_table(spark, root, "asset_responses"), f"{folder}/assets", f"{folder}/rejects", first_only)
    loaded = spark.read.parquet(f"{folder}/assets").select(*TARGET_COLUMNS)
    loaded.write.mode("overwrite").option("header", False).csv(f"{folder}/export")
    return loaded


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Joins neighbours that show the same name and image; ``seen`` orders them, ``observations`` add up."""
    order = Window.partitionBy(*keys).orderBy("seen", "shown")
    before = F.lag("shown").over(order)
    changed = before.isNull() | ~before.eqNullSafe(F.col("shown"))
    run = F.sum(changed.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    marked = rows.withColumn("_run", run)
    return marked.groupBy(*keys, "_run").agg(
        F.min("seen").alias("seen"), F.first("shown").alias("shown"), F.sum("observations").alias("observations")
    ).drop("_run")


def asset_versions(responses: DataFrame) -> DataFrame:
    """Every version of each token's name and image, numbered, with its time of validity.

    Observations are first joined within each hour, so a token listed in very many
    replies is spread over tasks and only its changes meet in one.
    """
    observed = asset_candidates(responses).where(F.col("token_id").isNotNull()).select(
        "token_id",
        F.date_trunc("hour", "fetched_at").alias("hour"),
        F.struct("fetched_at", "request_id", "pos").alias("seen"),
        F.struct("name", "image_url").alias("shown"),
        F.lit(1).cast("bigint").alias("observations"),
    )
    runs = _runs(_runs(observed, ["token_id", "hour"]), ["token_id"])
    order = Window.partitionBy("token_id").orderBy("seen")
    return runs.select(
        "token_id",
        F.row_number().over(order).alias("version"),
        "shown.name",
        "shown.image_url",
        F.col("seen.fetched_at").alias("valid_from"),
        F.lead("seen.fetched_at").over(order).alias("valid_to"),
        "observations",
    )


def asset_version_history(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Write the version history of all assets and make it the present one of ``history``.

    The table follows from the replies alone, so a rerun over the same replies gives
    it again, and readers of the earlier one are not disturbed.
    """
    folder = new_work_dir(spark, "asset_versions")
    asset_versions(read_table(spark, root, "asset_responses")).write.parquet(folder)
    point_to(spark, history or new_work_dir(spark, "asset_history"), folder)
    return spark.read.parquet(folder)


# ------------------------------------------------------------- oracle SQL

_ASSET_ELEMENTS = """
WITH r AS (
  SELECT request_id, fetched_at,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
              WHEN json_type(body, '$.assets') = 'ARRAY' THEN CAST(json_extract(body, '$.assets') AS JSON[])
         END AS arr
  FROM asset_responses WHERE status = 200
), e AS (
  SELECT request_id, fetched_at, unnest(range(len(arr))) AS pos, arr FROM r WHERE arr IS NOT NULL
), c AS (
  SELECT request_id, fetched_at, pos,
         arr[pos + 1] ->> 'token_id' AS token_id,
         arr[pos + 1] ->> 'name' AS name,
         arr[pos + 1] ->> 'image_url' AS image_url
  FROM e
)
"""

ASSET_INGEST_SQL = _ASSET_ELEMENTS + """
, ok AS (
  SELECT *, row_number() OVER (PARTITION BY token_id ORDER BY fetched_at, request_id, pos) AS rn
  FROM c WHERE token_id IS NOT NULL AND name IS NOT NULL AND image_url IS NOT NULL
)
SELECT token_id, name, image_url, request_id FROM ok WHERE rn = 1
"""

ASSET_VERSION_HISTORY_SQL = _ASSET_ELEMENTS + """
, o AS (
  SELECT *, row_number() OVER w AS n,
         row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
           OR image_url IS DISTINCT FROM lag(image_url) OVER w AS changed
  FROM c WHERE token_id IS NOT NULL
  WINDOW w AS (PARTITION BY token_id ORDER BY fetched_at, request_id, pos)
), v AS (
  SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY token_id ORDER BY n) AS INT) AS version FROM o
), g AS (
  SELECT token_id, version, any_value(name) AS name, any_value(image_url) AS image_url,
         min(fetched_at) AS valid_from, count(*) AS observations
  FROM v GROUP BY token_id, version
)
SELECT token_id, version, name, image_url, valid_from,
       lead(valid_from) OVER (PARTITION BY token_id ORDER BY version) AS valid_to, observations
FROM g
"""
