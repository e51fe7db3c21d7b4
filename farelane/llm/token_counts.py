"""Token counts of every prefix, so that cutting a text needs no second encoding.

A text's count is built word by word: the count up to a word is the count up to
the word before plus that word's own tokens. The running counts are kept, and
answer how many tokens a prefix has, and which prefix fits a budget.

Null and empty texts have no tokens. Every row is counted by itself, repeated or
not; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import text_rows
from farelane.llm.tokens import DEFAULT_TOKENIZER, chunk_lengths, chunks, load
from farelane.sources.tables import read_table

TOKEN_LIMIT = 1024


def prefix_counts(text: str | None, tokenizer: str = DEFAULT_TOKENIZER) -> tuple[list[int], list[int]]:
    """The ends (in code points) of all whole-word prefixes, and the exact token count of each."""
    parts = chunks(text or "")
    return list(accumulate(map(len, parts))), list(accumulate(map(chunk_lengths(tokenizer).__getitem__, parts)))


def tokens_in_prefix(text: str, ends: list[int], counts: list[int], length: int, tokenizer: str = DEFAULT_TOKENIZER) -> int:
    """Tokens of ``text[:length]``; only a word that the cut divides is encoded."""
    k = int(np.searchsorted(ends, length, "right"))
    start, count = (ends[k - 1], counts[k - 1]) if k else (0, 0)
    return count + (len(load(tokenizer).encode(text[start:length], add_special_tokens=False).ids) if length > start else 0)


def fitting_prefix(ends: list[int], counts: list[int], budget: int) -> int:
    """Code points of the longest whole-word prefix with at most ``budget`` tokens."""
    k = int(np.searchsorted(counts, budget, "right"))
    return ends[k - 1] if k else 0


def count_tokens(
    docs: DataFrame, budget: int = TOKEN_LIMIT, tokenizer: str = DEFAULT_TOKENIZER,
    id_col: str = "doc_id", text_col: str = "text", keep_prefixes: bool = True,
) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, ``fit_chars`` (what fits ``budget``) and the prefix ledger.

    The ledger's ``prefix_ends`` and ``prefix_tokens`` answer later questions on
    other lengths and budgets; leave it out with ``keep_prefixes``.
    """
    ledger = ", prefix_ends: array<int>, prefix_tokens: array<int>" if keep_prefixes else ""

    def of(texts: pa.Array) -> pa.Array:
        ledgers = [prefix_counts(t, tokenizer) for t in texts.to_pylist()]
        columns = {
            "n_tokens": pa.array([c[-1] if c else 0 for _, c in ledgers], pa.int64()),
            "fit_chars": pa.array([fitting_prefix(e, c, budget) for e, c in ledgers], pa.int64()),
        }
        if keep_prefixes:
            columns["prefix_ends"] = pa.array([e for e, _ in ledgers], pa.list_(pa.int32()))
            columns["prefix_tokens"] = pa.array([c for _, c in ledgers], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    counted = F.arrow_udf(of, f"struct<n_tokens: bigint, fit_chars: bigint{ledger}>").asNondeterministic()("text")
    rows = text_rows(docs, id_col, text_col)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    return rows.select("doc_id", size, counted.alias("t")).select("doc_id", "n_bytes", "t.*")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and how much of it fits the token limit."""
    counted = count_tokens(read_table(spark, sf_dir, "documents"), keep_prefixes=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")
