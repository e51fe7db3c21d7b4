"""Word counts and hashed term features over labelled snippets."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions import words_single_space
from farelane.operators.relational import rows_with_top_value
from farelane.sources.tables import read_table

HASH_SLOTS = 262_144


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each single-space token (case kept, empty tokens counted)."""
    return (
        lines.select(F.explode(words_single_space(text)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def lower_tokens(text: Column | str) -> Column:
    """Lower-case and split at each white-space character; trailing empty pieces dropped.

    Matches Java's ``String.split``: empty pieces between adjacent white space
    stay, the run of empty pieces at the end goes, and a text without any
    white space (even an empty one) is its own single piece. Linear in the text.
    """
    c = F.col(text) if isinstance(text, str) else text
    pieces = F.split(F.lower(c), r"\s", -1)
    last = F.array_max(F.transform(pieces, lambda x, i: F.when(x != "", i + 1).otherwise(F.lit(0))))
    kept = F.when(last > 0, F.slice(pieces, F.lit(1), last)).otherwise(F.array().cast("array<string>"))
    return F.when(F.lower(c) == "", F.array(F.lit(""))).otherwise(kept)


def with_term_counts(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Adds ``indices``, the distinct hash slots of the tokens ascending, and their ``counts``; null has none."""
    known = df.withColumn("_known", F.coalesce(tokens, F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="_known", outputCol="_terms", numFeatures=HASH_SLOTS).transform(known)
    vector = F.unwrap_udt("_terms")
    return hashed.withColumns({"indices": vector["indices"], "counts": vector["values"]}).drop("_known", "_terms")


# ------------------------------------------------------------------- queries


def snippet_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every single-space token over all snippets."""
    return word_count(read_table(spark, root, "snippets"))


def top_words_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every snippet word sharing the highest count."""
    return rows_with_top_value(word_count(read_table(spark, root, "snippets")), "count")


def snippet_term_features(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased tokens of each snippet and their hashed term counts (262,144 slots)."""
    snippets = read_table(spark, root, "snippets").select("doc_id", lower_tokens("text").alias("tokens"))
    return with_term_counts(snippets).select("doc_id", "tokens", "indices", "counts")


# ------------------------------------------------------------- oracle SQL

SNIPPET_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM snippets)
GROUP BY word
"""

TOP_WORDS_WITH_TIES_SQL = """
WITH c AS (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(string_split(text, ' ')) AS word FROM snippets) GROUP BY word
)
SELECT word, count FROM c WHERE count = (SELECT max(count) FROM c)
"""
