"""Personal data, and the terms that give it away.

Emails, ip addresses, cards and phone numbers are found by their form. The words
around them can disclose them as well: a term discloses a protected value when
knowing the term leaves little doubt about the value. That is measured over the
whole corpus as pointwise mutual information over the value's own information,
1 if the term determines the value and 0 if it says nothing. Terms above one
threshold are generalised, above a higher one removed, wherever they stand: also
far from the value and in texts without it.

Null and empty texts hold nothing. Rows that repeat exactly get the same spans;
copies of a passage count once as evidence. An empty table gives an empty result.
Other columns are ignored by ``personal_spans`` and kept by ``redact``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import text_rows
from farelane.llm.hash_filter import hash_filter, may_hold
from farelane.llm.tokens import Memo
from farelane.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = len(KINDS)

#: Characters on either side of a protected value whose words count as its context.
CONTEXT_CHARS = 60
#: Different contexts in which a term must stand near a value to count as evidence.
MIN_CONTEXTS = 3
GENERALISE_AT, REMOVE_AT = 0.8, 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def find_personal(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all values found by form, sorted; kinds may overlap."""
    if not text:
        return []
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def context_terms(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, str, int, int, int]]:
    """(value, term, start, end, context) for the words near each value; context tells passages apart."""
    out = []
    for start, kind, end in spans:
        found = text[start:end]
        value = f"{KINDS[kind]}:{found.lower() if kind < 2 else _NOT_DIGIT.sub('', found)}"
        low, high = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
        context = xxhash.xxh64_intdigest(text[low:high]) >> 1
        for m in _TERM.finditer(text, low, high):
            cut = (m.start() == low > 0 and text[low - 1].isalnum()) or (m.end() == high < len(text) and text[high].isalnum())
            if not cut and all(m.end() <= a or b <= m.start() for a, _, b in spans):
                out.append((value, m[0].lower(), m.start(), m.end(), context))
    return out


_SPAN = "struct<start: int, kind: int, end: int>"


_FOUND = f"struct<spans: array<{_SPAN}>, near: array<struct<value: string, term: string, start: int, end: int, context: bigint>>>"


def _find_batch(texts: pa.Array) -> pa.Array:
    texts = texts.to_pylist()
    spans = [find_personal(t) for t in texts]
    near = [context_terms(t, s) if s else [] for t, s in zip(texts, spans)]
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    term = pa.struct([("value", pa.string()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.int64())])
    as_dicts = lambda rows, kind: pa.array([[dict(zip([f.name for f in kind], x)) for x in r] for r in rows], pa.list_(kind))
    return pa.StructArray.from_arrays([as_dicts(spans, span), as_dicts(near, term)], ["spans", "near"])


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, in_corpus) for every ``term`` of ``terms``, over all ``texts``; term "" has the count of all words."""
    bits = texts.sparkSession.sparkContext.broadcast(hash_filter(terms.select(F.xxhash64("term").alias("h")), "h"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(lambda w: xxhash.xxh64_intdigest(w, seed=42))
        for batch in batches:
            found, total = Counter(), 0
            for text in batch.column(0).to_pylist():
                words = _TERM.findall(text.lower()) if text else []
                total += len(words)
                each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                found.update(words[k] for k in np.flatnonzero(may_hold(bits.value, each)))
            found[""] = total
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    return texts.mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("in_corpus"))


def disclosing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """(value, term, disclosure) of all terms that disclose a value at GENERALISE_AT or more.

    ``near`` has a row for each word near a protected value, ``texts`` the whole corpus.
    """
    pairs = near.groupBy("value", "term").agg(F.countDistinct("context").alias("contexts"), F.count(F.lit(1)).alias("together"))
    slots = near.groupBy("value").agg(F.count(F.lit(1)).alias("near_value"))
    pairs = pairs.where(F.col("contexts") >= MIN_CONTEXTS).checkpoint()
    counts = term_counts(texts, pairs).checkpoint()
    words = counts.where("term = ''").select(F.col("in_corpus").alias("words"))  # one row
    known = pairs.join(counts, "term").join(slots, "value").crossJoin(F.broadcast(words))
    # Mutual information over the value's information: 1 - log p(value | term) / log p(value).
    given, alone = F.least(F.lit(1.0), F.col("together") / F.col("in_corpus")), F.col("near_value") / (F.col("words") + 1)
    disclosure = 1 - F.log(given) / F.log(F.least(alone, F.lit(0.5)))
    return known.select("value", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= GENERALISE_AT)


def term_places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, key2, term, start, end) of every ``term`` of ``terms`` in (key, key2, text), but for those inside protected values."""
    bits = texts.sparkSession.sparkContext.broadcast(hash_filter(terms.select(F.xxhash64("term").alias("h")), "h"))
    fields = [("key", pa.int64()), ("key2", pa.int32()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not bits.value.any():
            return
        hashes = Memo(lambda w: xxhash.xxh64_intdigest(w.lower(), seed=42))
        for batch in batches:
            out = []
            for key, key2, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = _TERM.findall(text or "")
                held = may_hold(bits.value, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                if held.any():
                    spans = find_personal(text)
                    for m in compress(_TERM.finditer(text), held):
                        if all(m.end() <= a or b <= m.start() for a, _, b in spans):
                            out.append((key, key2, m[0].lower(), m.start(), m.end()))
            columns = zip(*out) if out else [[] for _ in fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])

    found = texts.mapInArrow(places, "key bigint, key2 int, term string, start int, end int")
    return found.join(terms, "term")  # exact, after the filter


def _keys(id_col: Column, text_col: Column) -> list[Column]:
    return [F.xxhash64(id_col, text_col).alias("key"), F.hash(text_col, id_col).alias("key2")]


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, ``spans`` found by form, ``terms`` that disclose any in the corpus, and two text keys.

    A span has start, kind (a place in KINDS) and end, in code points; a term also says whether to remove it.
    """
    rows = text_rows(docs, id_col, text_col)
    keys = ["key", "key2"]
    found = rows.select("doc_id", *_keys(F.col("doc_id"), F.col("text")), F.arrow_udf(_find_batch, _FOUND).asNondeterministic()("text").alias("f"))
    found = found.select("doc_id", *keys, "f.*").checkpoint()
    near = found.select(F.explode("near").alias("n")).select("n.*")
    disclosing = disclosing_terms(near, rows.select("text")).groupBy("term").agg(F.max("disclosure").alias("disclosure")).checkpoint()
    terms = term_places(rows.select(*_keys(F.col("doc_id"), F.col("text")), "text"), disclosing)
    span = F.struct("start", F.lit(TERM).alias("kind"), "end", (F.col("disclosure") >= REMOVE_AT).alias("remove"))
    terms = terms.groupBy(*keys).agg(F.sort_array(F.collect_set(span)).alias("terms"))
    return found.drop("near").join(terms, keys, "left")


def _redacted(text: str, spans: list[dict]) -> str:
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], s["kind"])):
        if s["end"] > at:
            label = "" if s["remove"] else f"[{(*KINDS, 'term')[s['kind']].upper()}]"
            out += [text[at : max(at, s["start"])], label if s["start"] >= at else ""]
            at = s["end"]
    return "".join(out) + text[at:]


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_redacted(t, s) if t and s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data replaced by its kind and disclosing terms generalised or removed."""
    keys = ["key", "key2"]
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(False).alias("remove")))
    spans = personal_spans(docs, id_col, text_col).where((F.size("spans") > 0) | F.col("terms").isNotNull())
    spans = spans.select(*keys, F.concat(plain, F.coalesce("terms", F.array())).alias("all_spans")).dropDuplicates(keys)
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *_keys(docs[id_col], docs[text_col]))
    cleaned = F.arrow_udf(_redact_batch, "string")(F.col("row")[text_col], F.col("all_spans"))
    return held.join(spans, keys, "left").select(
        *[(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts of personal data by kind, a digest of those spans, and all spans as text."""
    found = personal_spans(read_table(spark, sf_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    terms = F.transform(F.coalesce("terms", F.array()), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    every = F.sort_array(F.concat("spans", terms))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(every).alias("spans"))
