"""Quality rules as a ledger of bits: measure once, decide and compare policies later.

Every text is measured once. Each rule that fails sets one bit of
``failed_rules``. A policy is a named, versioned set of rules; applying it, or
asking what each of its rules costs, only looks at those bits.

Null and empty texts have no words. Repeated rows and ids are judged row by row;
an empty table gives an empty ledger. Other columns of the table are ignored by
the ledger and kept by ``keep_good``.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import small_batches, text_rows
from farelane.sources.tables import read_table

WINDOW = 8

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_echo_words",
)

#: Rule name to the condition, over the measures, under which a text fails it.
#: A rule's bit is its place in this list: add new rules at the end only.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_upper_words > n_words and n_words > 3",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 12 * n_words)",
    "stammering": "5 * n_echo_words > n_words and n_words > 3",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_windows"))
STANDARD_1 = Policy("standard-1", tuple(RULES)[:6])
STANDARD = Policy("standard-2", tuple(RULES))


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in windows of ``size`` words that occur twice or more."""
    if len(words) <= size:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    n = len(ids) - size + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n] + np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    # Equal hashes only nominate windows; equal words decide.
    nominated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    windows = ids[nominated[:, None] + np.arange(size)]
    _, place, count = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
    starts = nominated[count[place.ravel()] > 1]
    covered = np.zeros(len(ids), bool)
    for k in range(size):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; words are split at ASCII white space."""
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        sum(map(eq, words, words[1:])),  # words said again at once
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(MEASURES))


def measures(text: str | Column) -> Column:
    """A struct of MEASURES. Measuring is costly: it is marked so that the optimizer never repeats it for a filter."""
    kind = "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">"
    return F.arrow_udf(_measure_batch, kind).asNondeterministic()(text)


def failed_rules() -> Column:
    """The bits of all failed rules, from columns named as in MEASURES."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("bigint")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, its measures and ``failed_rules``."""
    rows = text_rows(docs, id_col, text_col).select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")
    return rows.withColumn("failed_rules", failed_rules())


def rejected(policy: Policy, bits: str | Column = "failed_rules") -> Column:
    """Whether ``policy`` rejects a row of the ledger."""
    return (F.col(bits) if isinstance(bits, str) else bits).bitwiseAND(F.lit(policy.mask)) != 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` costs: how many texts fail it, and fail it alone.

    The ledger is first counted by bit pattern, so its size does not matter after that.
    """
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in policy.rules]))
    each = patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("fails_alone"),
    ).select(F.lit(policy.version).alias("policy"), "rule", "fails", "fails_alone")


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``policy`` does not reject."""
    small_batches(docs.sparkSession)
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), measures(docs[text_col]).alias("m"))
    return held.select("row", "m.*").where(~rejected(policy, failed_rules())).select("row.*")


def quality_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures, whether the base rules reject it, and the full policy's verdict."""
    entries = ledger(read_table(spark, sf_dir, "documents"))
    return entries.select(
        "doc_id", *MEASURES[:5],
        rejected(BASE).alias("base_failed"),
        (~rejected(STANDARD)).alias("kept"),
        "failed_rules",
        F.lit(STANDARD.version).alias("policy"),
    )
