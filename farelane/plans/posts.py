"""Social-network post feeds: unwrap, filter by language and rules, local times,
relays, windowed de-duplication and trending words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions import local_time_text, words_whitespace
from farelane.operators.relational import ranked_top_k_per_group
from farelane.operators.running import running_sum
from farelane.session import new_work_dir
from farelane.sources.messages import decode_post_messages
from farelane.sources.sinks import publish
from farelane.sources.tables import read_table, stream_table
from farelane.streaming.runner import (
    StreamPaths,
    drain_append,
    drain_updates,
    read_append,
)

CLEAN_POSTS_TOPIC = "clean-posts"
RELAY_TOPIC = "tweets-relay"
TRENDING_LANG = "ko"
WINDOW = "10 seconds"
DELAY = "5 seconds"


@dataclass(frozen=True)
class PostRule:
    """A caller's filter rule; ``None`` leaves a test out."""

    tag: str
    keyword: str | None = None
    needs_image: bool | None = None
    exclude_reposts: bool = False


# Rules used when the caller gives none.
DEFAULT_RULES = (
    PostRule("retweet_keyword", keyword="RT"),
    PostRule("original_with_image", needs_image=True, exclude_reposts=True),
    PostRule("text_only", needs_image=False),
)

# ----------------------------------------------------------------- operators


def posts_of(messages: DataFrame) -> DataFrame:
    """Decodable posts of a message table or stream."""
    return decode_post_messages(messages)


def in_language(posts: DataFrame, lang: str) -> DataFrame:
    """Posts whose language tag equals ``lang``; posts without a tag are dropped."""
    return posts.where(F.col("data.lang") == lang)


def rule_condition(rule: PostRule) -> Column:
    """Column test of one rule: keyword as a whole word (any case), image presence, no repost."""
    cond = F.lit(True)
    if rule.keyword is not None:
        kw = rule.keyword.lower()
        cond = cond & F.exists(words_whitespace(F.col("data.text")), lambda w: F.lower(w) == kw)
    if rule.needs_image is not None:
        has_image = F.coalesce(F.size(F.col("data.attachments.media_keys")) > 0, F.lit(False))
        cond = cond & (has_image if rule.needs_image else ~has_image)
    if rule.exclude_reposts:
        reposted = F.coalesce(
            F.exists(F.col("data.referenced_tweets"), lambda r: r["type"] == "retweeted"), F.lit(False)
        )
        cond = cond & ~reposted
    return cond


def tag_by_rules(posts: DataFrame, rules: Sequence[PostRule]) -> DataFrame:
    """One row per (post, satisfied rule); each post is tested against every rule in one pass."""
    tags = F.array_compact(F.array(*[F.when(rule_condition(r), F.lit(r.tag)) for r in rules]))
    return posts.withColumn("tag", F.explode(tags))


def with_window(posts: DataFrame, size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Add the event-time window (tumbling, or sliding with ``slide``) of each post as ``w``."""
    w = F.window("created_ts", size, slide) if slide else F.window("created_ts", size)
    return posts.withColumn("w", w)


def distinct_texts_per_window(posts: DataFrame) -> DataFrame:
    """One row per (window, exact text) with the number of copies that arrived."""
    return posts.groupBy(
        F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"), F.col("data.text").alias("text")
    ).agg(F.count(F.lit(1)).alias("copies"))


def window_word_counts(distinct_texts: DataFrame) -> DataFrame:
    """Word occurrences per window over its de-duplicated texts."""
    return (
        distinct_texts.select("w_start", "w_end", F.explode(words_whitespace("text")).alias("word"))
        .groupBy("w_start", "w_end", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k highest counts per window, ties by word, ranked 1..k."""
    ranked = ranked_top_k_per_group(
        counts, ["w_start"], [F.col("count").desc(), F.col("word").asc()], k
    )
    return ranked.select("w_start", "w_end", "rank", "word", "count")


# ------------------------------------------------------------------- queries


def posts_in_language(spark: SparkSession, root: str, lang: str = "ko") -> DataFrame:
    """Posts in one language; the kept posts are forwarded as clean JSON messages."""
    kept = in_language(posts_of(read_table(spark, root, "posts")), lang).select(
        "offset", F.col("data.text").alias("text"), "created_ts", F.col("data.created_at").alias("created_at")
    )
    clean = kept.select(
        F.to_json(F.struct("text", F.regexp_replace("created_at", "Z$", "").alias("created_at"))).alias("value")
    )
    publish(clean, new_work_dir(spark, "clean_posts"), topic=CLEAN_POSTS_TOPIC)
    return kept.select("offset", "text", "created_ts")


def posts_matching_rules(
    spark: SparkSession, root: str, rules: Sequence[PostRule] = DEFAULT_RULES
) -> DataFrame:
    """Posts tagged by every caller rule they satisfy (one row per post and rule)."""
    posts = posts_of(read_table(spark, root, "posts"))
    return tag_by_rules(posts, rules).select("offset", "tag", F.col("data.text").alias("text"))


def posts_local_time(spark: SparkSession, root: str, zone: str = "Asia/Seoul") -> DataFrame:
    """Each post's creation time as local date and time text in ``zone``."""
    posts = posts_of(read_table(spark, root, "posts"))
    return posts.select(
        "offset",
        "created_ts",
        local_time_text("created_ts", zone, "yyyy-MM-dd").alias("local_date"),
        local_time_text("created_ts", zone, "HH:mm:ss").alias("local_time"),
        local_time_text("created_ts", zone, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("local_datetime"),
    )


def post_arrival_lateness(spark: SparkSession, root: str, delay_seconds: int = 5) -> DataFrame:
    """How late posts land after their creation time, per language tag.

    Counts posts, those landing more than ``delay_seconds`` after creation
    (candidates to miss a watermark of that delay), and the mean and largest
    lateness in seconds: the figures for choosing a watermark delay.
    """
    posts = posts_of(read_table(spark, root, "posts"))
    late = (F.unix_micros("timestamp") - F.unix_micros("created_ts")) / F.lit(1e6)
    return posts.groupBy(F.col("data.lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(late > delay_seconds).alias("late_posts"),
        F.avg(late).alias("mean_lateness_s"),
        F.max(late).alias("max_lateness_s"),
    )


def relay_payloads(messages: DataFrame, mode: str = "verbatim") -> DataFrame:
    """Payloads for the relay: the input bytes, or a typed re-encoding of decodable posts."""
    if mode == "verbatim":
        return messages.select("offset", "value")
    if mode == "typed":
        posts = posts_of(messages)
        typed = F.to_json(
            F.struct(
                F.col("data.text").alias("text"),
                F.regexp_replace("data.created_at", "Z$", "").alias("created_at"),
            )
        )
        return posts.select("offset", typed.cast("binary").alias("value"))
    raise ValueError("mode must be 'verbatim' or 'typed'")


def post_topic_relay(
    spark: SparkSession, root: str, mode: str = "verbatim", target_topic: str = RELAY_TOPIC, folder: str | None = None
) -> DataFrame:
    """Copy post messages to another topic as a resumable stream.

    Messages land under ``target_topic`` in the envelope shape (one folder
    per topic). The stream's checkpoint records the source position, so a
    restarted relay continues after the last committed batch without loss
    or repeats.
    """
    paths = StreamPaths.under(folder or new_work_dir(spark, f"post_relay_{mode}"))
    stream = relay_payloads(stream_table(spark, root, "posts"), mode).withColumn("topic", F.lit(target_topic))
    drain_append(stream, paths, partition_by=["topic"])
    return read_append(spark, paths).where(F.col("topic") == target_topic).select("offset", "value")


def _ko_post_stream(spark: SparkSession, root: str) -> DataFrame:
    posts = in_language(posts_of(stream_table(spark, root, "posts")), TRENDING_LANG)
    return posts.withWatermark("created_ts", DELAY)


def _distinct_text_table(
    spark: SparkSession, root: str, slide: str | None, job: str, folder: str | None = None
) -> DataFrame:
    """Stream ko posts into a (window, text) -> copies table kept current by updates.

    Given the ``folder`` of an earlier run, the stream resumes from its
    checkpoint and keeps adding to the same table.
    """
    paths = StreamPaths.under(folder or new_work_dir(spark, job))
    counts = distinct_texts_per_window(with_window(_ko_post_stream(spark, root), WINDOW, slide))
    return drain_updates(counts, paths, ["w_start", "text"]).select("w_start", "w_end", "text", "copies")


def window_distinct_posts(
    spark: SparkSession, root: str, slide: str | None = None, folder: str | None = None
) -> DataFrame:
    """Distinct ko post texts per 10 s window with their copy counts, kept by a stream."""
    return _distinct_text_table(spark, root, slide, "window_distinct_posts", folder)


def trending_words_per_window(spark: SparkSession, root: str, k: int = 5, folder: str | None = None) -> DataFrame:
    """Top words of each 10 s window, counted over the window's distinct texts."""
    distinct = _distinct_text_table(spark, root, None, "trending_per_window", folder)
    return top_words(window_word_counts(distinct), k)


# --------------------------------------------------- cumulative trending words
#
# Counts only grow, so the top k since the start, stated at window W, lies
# among the words updated in W (with their new totals) and the top k stated
# at the window before. Merging "top k of a union" is associative, so the
# standings are computed hierarchically: each window contributes its k best
# updated words; windows are grouped into daily blocks; a fold over the
# blocks' summaries (k rows per day of event time) gives each block's
# starting standing, and every block then folds its own windows in parallel.
#
# Few words can reach the top at all. When k words had n occurrences or more
# before a block began, a word with fewer than n at the block's end was never
# among the top k in it. Words are therefore counted per block first, and per
# window only in the blocks where they contend.

BLOCK_SECONDS = 86_400


def _merge_top(rows: list[tuple[str, int]], k: int) -> list[tuple[str, int]]:
    best: dict[str, int] = {}
    for word, count in rows:
        if count > best.get(word, -1):
            best[word] = count
    return sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def _block(block_seconds: int) -> Column:
    return F.floor(F.unix_seconds("w_start") / F.lit(block_seconds)).cast("long")


def contending_words(distinct_texts: DataFrame, k: int = 5, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The words that can be among the top k since the start, for each block of time where they occur.

    ``skipped`` counts a word's occurrences in the blocks since it last contended,
    and ``previous`` is the last block before this one that has any words.
    """
    start = _block(block_seconds) * block_seconds
    whole_blocks = distinct_texts.withColumns(
        {"w_start": F.timestamp_seconds(start), "w_end": F.timestamp_seconds(start + block_seconds)}
    )
    of_word = Window.partitionBy("word").orderBy("block")
    totals = (
        window_word_counts(whole_blocks)
        .select(_block(block_seconds).alias("block"), "word", "count")
        .withColumn("total", F.sum("count").over(of_word))
    )
    best = ranked_top_k_per_group(totals, ["block"], [F.col("total").desc(), F.col("word").asc()], k)
    # From here on one row per block. The bar is the highest k-th best total of the blocks before,
    # but a block's best word always contends, so that every block has a word to state its standings from.
    tops = best.groupBy("block").agg(
        F.max("total").alias("first"), F.max(F.when(F.col("rank") == k, F.col("total"))).alias("kth")
    )
    by_block = Window.orderBy("block")
    before = F.max("kth").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    bars = tops.select(
        "block", F.lag("block").over(by_block).alias("previous"), F.when(before.isNotNull(), F.least(before, "first")).alias("bar")
    )
    contends = F.coalesce(F.col("total") >= F.col("bar"), F.lit(True))
    skipped = F.coalesce(F.sum(F.when(~contends, F.col("count"))).over(of_word), F.lit(0))
    return (
        totals.join(F.broadcast(bars), "block")
        .select("block", "word", "previous", contends.alias("contends"), skipped.alias("skipped"))
        .where("contends")
        .select("block", "word", "previous", (F.col("skipped") - F.lag("skipped", 1, 0).over(of_word)).alias("skipped"))
    )


def contending_word_counts(
    distinct_texts: DataFrame, contenders: DataFrame, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Word occurrences per window in the blocks where a word contends.

    What was skipped before such a block comes as one row at the end of the block
    previous to it, so that running totals are those of all occurrences.
    """
    counts = window_word_counts(distinct_texts).withColumn("block", _block(block_seconds))
    kept = counts.join(contenders, ["block", "word"], "left_semi").select("w_start", "w_end", "word", "count")
    end = F.timestamp_micros((F.col("previous") + 1) * block_seconds * 1_000_000 - 1)
    skipped = contenders.where("skipped > 0").select(
        end.alias("w_start"), end.alias("w_end"), "word", F.col("skipped").alias("count")
    )
    return kept.unionByName(skipped)


def cumulative_word_totals(window_counts: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Each word's total over this and all earlier windows, for the windows where it occurs."""
    return running_sum(window_counts, ["word"], ["w_start"], "count", "total", _block(block_seconds)).withColumn(
        "total", F.col("total").cast("long")
    )


def cumulative_top_words(
    window_counts: DataFrame, windows: DataFrame, k: int = 5, block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Top k words since the start, stated for every window (see the section comment above)."""
    totals = cumulative_word_totals(window_counts, block_seconds)
    updated_top = ranked_top_k_per_group(
        totals, ["w_start"], [F.col("total").desc(), F.col("word").asc()], k
    ).select("w_start", "word", "total")
    block = _block(block_seconds).alias("block")
    cands = updated_top.select(block, "w_start", "word", "total")

    block_summary = cands.groupBy("block").applyInPandas(
        lambda pdf: _summarise_block(pdf, k), "block long, word string, total long"
    )
    starts = block_summary.groupBy(F.lit(0).alias("_all")).applyInPandas(
        lambda pdf: _block_starts(pdf, k), "block long, word string, total long"
    )
    no_ts = F.lit(None).cast("timestamp")
    feed = (
        cands.select("block", "w_start", no_ts.alias("w_end"), "word", "total", F.lit(1).alias("kind"))
        .unionByName(
            starts.select("block", no_ts.alias("w_start"), no_ts.alias("w_end"), "word", "total", F.lit(0).alias("kind"))
        )
        .unionByName(
            windows.select(block, "w_start", "w_end")
            .distinct()
            .select(
                "block", "w_start", "w_end",
                F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("total"),
                F.lit(2).alias("kind"),
            )
        )
    )
    return feed.groupBy("block").applyInPandas(
        lambda pdf: _fold_block(pdf, k), "w_start timestamp, w_end timestamp, rank int, word string, count long"
    )


def _summarise_block(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """The block's k best candidates (the block's contribution to later standings)."""
    top = _merge_top(list(zip(pdf["word"], pdf["total"])), k)
    return pd.DataFrame({"block": [pdf["block"].iloc[0]] * len(top), "word": [w for w, _ in top], "total": [c for _, c in top]})


def _block_starts(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Standing at the start of every block: the merge of all earlier blocks' summaries."""
    out_b, out_w, out_c = [], [], []
    standing: list[tuple[str, int]] = []
    for b, grp in pdf.sort_values("block").groupby("block", sort=True):
        for w, c in standing:
            out_b.append(b)
            out_w.append(w)
            out_c.append(c)
        standing = _merge_top(standing + list(zip(grp["word"], grp["total"])), k)
    return pd.DataFrame({"block": out_b, "word": out_w, "total": out_c})


def _fold_block(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Fold the block's windows in time order, starting from the block's incoming standing."""
    kind = pdf["kind"].to_numpy()
    start = pdf[kind == 0]
    standing = _merge_top(list(zip(start["word"], start["total"])), k)
    by_window: dict = {}
    cands = pdf[kind == 1]
    for w, word, total in zip(cands["w_start"], cands["word"], cands["total"]):
        by_window.setdefault(w, []).append((word, total))
    wins = pdf[kind == 2].sort_values("w_start")
    out_s, out_e, out_r, out_w, out_c = [], [], [], [], []
    for w_start, w_end in zip(wins["w_start"], wins["w_end"]):
        fresh = by_window.get(w_start)
        if fresh:
            standing = _merge_top(standing + fresh, k)
        for rank, (word, count) in enumerate(standing, 1):
            out_s.append(w_start)
            out_e.append(w_end)
            out_r.append(rank)
            out_w.append(word)
            out_c.append(count)
    return pd.DataFrame({"w_start": out_s, "w_end": out_e, "rank": out_r, "word": out_w, "count": out_c})


def trending_words_cumulative(spark: SparkSession, root: str, k: int = 5, folder: str | None = None) -> DataFrame:
    """Top words since the job began, stated at the end of each 10 s window.

    The de-duplicated (window, text) table behind the totals lives in the
    stream's folder; resumed on the same ``folder``, totals continue from it.
    """
    distinct = _distinct_text_table(spark, root, None, "trending_cumulative", folder).checkpoint()
    # Spark knows the size of what it reads from files, and filters words before it counts them if the contenders are few.
    contenders = new_work_dir(spark, "trending_contenders")
    contending_words(distinct, k).write.parquet(contenders)
    counts = contending_word_counts(distinct, spark.read.parquet(contenders)).checkpoint()
    return cumulative_top_words(counts, distinct, k)


def stream_word_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All-time counts of single-space tokens over the post stream.

    A trigger writes only the words it changed, and the whole table can be read
    after each. The counts live in the checkpoint, so a restart does not count a
    message twice.
    """
    return word_counts_restated(stream_table(spark, root, "posts"), folder or new_work_dir(spark, "stream_word_count"))


def word_counts_restated(messages: DataFrame, folder: str) -> DataFrame:
    """Drain a post-message stream into all-time token counts (kept as updates), resumable from ``folder``."""
    spark = messages.sparkSession
    paths = StreamPaths.under(folder)
    posts = posts_of(messages)
    counts = (
        posts.select(F.explode(F.split(F.col("data.text"), " ", -1)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return drain_updates(counts, paths, ["word"]).select("word", "count")


# ------------------------------------------------------------- oracle SQL

_DECODED_POSTS = """
WITH raw AS (
  SELECT "offset", decode(value) AS v FROM posts
), j AS (
  SELECT "offset", CASE WHEN json_valid(v) THEN v ELSE '{}' END AS v FROM raw
), d AS (
  SELECT "offset",
         v ->> '$.data.text' AS text,
         v ->> '$.data.created_at' AS created_at,
         v ->> '$.data.lang' AS lang,
         json_type(v, '$.data') AS data_type,
         json_type(v, '$.data.text') AS text_type,
         json_type(v, '$.data.created_at') AS created_type
  FROM j
), posts_decoded AS (
  SELECT "offset", text, lang, created_at, TRY_CAST(created_at AS TIMESTAMPTZ) AS created_ts
  FROM d
  WHERE data_type = 'OBJECT' AND text_type = 'VARCHAR' AND created_type = 'VARCHAR'
)
"""

# Unicode white space (as Python's str.split and Java's (?U)\s see it) for DuckDB's RE2.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

_KO_WINDOWS = _DECODED_POSTS + """
, ko AS (
  SELECT time_bucket(INTERVAL 10 SECOND, created_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w_start, text
  FROM posts_decoded WHERE lang = 'ko'
), distinct_texts AS (
  SELECT DISTINCT w_start, text FROM ko
), window_words AS (
  SELECT w_start, word, count(*) AS c
  FROM (SELECT w_start, unnest(list_filter(regexp_split_to_array(text, '""" + _WS + """'), lambda x: x <> ''))
               AS word FROM distinct_texts)
  GROUP BY 1, 2
)
"""

WINDOW_DISTINCT_POSTS_SQL = _KO_WINDOWS + """
SELECT w_start, w_start + INTERVAL 10 SECOND AS w_end, text, count(*) AS copies FROM ko GROUP BY 1, 3
"""

TRENDING_WORDS_PER_WINDOW_SQL = _KO_WINDOWS + """
, ranked AS (
  SELECT w_start, word, c, row_number() OVER (PARTITION BY w_start ORDER BY c DESC, word) AS rank
  FROM window_words
)
SELECT w_start, w_start + INTERVAL 10 SECOND AS w_end, CAST(rank AS INTEGER) AS rank, word, c AS count
FROM ranked WHERE rank <= 5
"""

TRENDING_WORDS_CUMULATIVE_SQL = _KO_WINDOWS + """
, wins AS (SELECT DISTINCT w_start FROM distinct_texts)
, cum AS (
  SELECT w.w_start, x.word, sum(x.c) AS c
  FROM wins w JOIN window_words x ON x.w_start <= w.w_start GROUP BY 1, 2
), ranked AS (
  SELECT w_start, word, c, row_number() OVER (PARTITION BY w_start ORDER BY c DESC, word) AS rank FROM cum
)
SELECT w_start, w_start + INTERVAL 10 SECOND AS w_end, CAST(rank AS INTEGER) AS rank, word,
       CAST(c AS BIGINT) AS count
FROM ranked WHERE rank <= 5
"""

POSTS_MATCHING_RULES_SQL = """
WITH raw AS (
  SELECT "offset", decode(value) AS v FROM posts
), j AS (
  SELECT "offset", CASE WHEN json_valid(v) THEN v ELSE '{}' END AS v FROM raw
), d AS (
  SELECT "offset", v ->> '$.data.text' AS text,
         coalesce(json_array_length(v, '$.data.attachments.media_keys'), 0) > 0 AS has_image,
         coalesce(list_contains(json_extract_string(v, '$.data.referenced_tweets[*].type'), 'retweeted'), false)
           AS reposted
  FROM j
  WHERE json_type(v, '$.data') = 'OBJECT' AND json_type(v, '$.data.text') = 'VARCHAR'
    AND json_type(v, '$.data.created_at') = 'VARCHAR'
), w AS (
  SELECT *, list_transform(list_filter(regexp_split_to_array(text, '""" + _WS + """'), lambda x: x <> ''),
                           lambda x: lower(x)) AS words
  FROM d
)
SELECT "offset", 'retweet_keyword' AS tag, text FROM w WHERE list_contains(words, 'rt')
UNION ALL SELECT "offset", 'original_with_image', text FROM w WHERE has_image AND NOT reposted
UNION ALL SELECT "offset", 'text_only', text FROM w WHERE NOT has_image
"""

POST_ARRIVAL_LATENESS_SQL = """
WITH raw AS (
  SELECT "timestamp", decode(value) AS v FROM posts
), j AS (
  SELECT "timestamp", CASE WHEN json_valid(v) THEN v ELSE '{}' END AS v FROM raw
), d AS (
  SELECT "timestamp", v ->> '$.data.lang' AS lang, TRY_CAST(v ->> '$.data.created_at' AS TIMESTAMPTZ) AS created_ts
  FROM j
  WHERE json_type(v, '$.data') = 'OBJECT' AND json_type(v, '$.data.text') = 'VARCHAR'
    AND json_type(v, '$.data.created_at') = 'VARCHAR'
), l AS (
  SELECT lang, (epoch_us("timestamp") - epoch_us(created_ts)) / 1e6 AS late FROM d
)
SELECT lang, count(*) AS posts, count(*) FILTER (WHERE late > 5) AS late_posts,
       avg(late) AS mean_lateness_s, max(late) AS max_lateness_s
FROM l GROUP BY lang
"""

POSTS_IN_LANGUAGE_SQL = _DECODED_POSTS + """
SELECT "offset", text, created_ts FROM posts_decoded WHERE lang = 'ko'
"""

POSTS_LOCAL_TIME_SQL = _DECODED_POSTS + """
SELECT "offset", created_ts,
       strftime(timezone('Asia/Seoul', created_ts), '%Y-%m-%d') AS local_date,
       strftime(timezone('Asia/Seoul', created_ts), '%H:%M:%S') AS local_time,
       strftime(timezone('Asia/Seoul', created_ts), '%Y-%m-%d %H:%M:%S.%f') AS local_datetime
FROM posts_decoded
"""

STREAM_WORD_COUNT_SQL = _DECODED_POSTS + """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts_decoded)
GROUP BY word
"""

POST_TOPIC_RELAY_SQL = """
SELECT "offset", value FROM posts
"""
