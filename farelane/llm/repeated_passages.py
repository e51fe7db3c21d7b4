"""Remove passages that an earlier document holds already.

A passage is at least WINDOW words long and may begin anywhere. Words are removed
where a window of WINDOW words also starts in a document with a smaller id.

1. Of equal texts only the one with the smallest id is searched; the others go whole.
2. Each window names the run of ANCHOR words in it with the least hash. Windows whose
   run lies in one document alone can't recur; that sets most texts aside. Neighbouring
   windows that are left form passages.
3. The hashes of those windows say in which document and place each stands first, and
   which shards of documents hold it again later.
4. Each shard is sent the passages that its windows first stood in, compiles those
   windows into an Aho-Corasick automaton and streams its documents' passages through
   it. Only this search over the words themselves says what is removed.

A null text has no words. Rows without an id are neither first nor cleaned. Rows with
the same id are not earlier than each other. Texts shorter than a window are left as
they are, an empty table gives an empty result, and ``clean`` keeps all other columns.
Every step deals its rows out by window or document, so a passage that very many
documents share costs each shard one copy of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import small_batches, text_rows
from farelane.llm.hash_filter import hash_filter, may_hold
from farelane.llm.word_windows import Words, least_of, split_words
from farelane.sources.tables import read_table

WINDOW = 13
ANCHOR = 5

#: Bytes of text in a shard of documents, on average. An automaton takes some 1 KB for each recurring word.
SHARD_BYTES = 1 << 20

#: Filters of 2^27 bits take 16 MB; more values than that only let more rows through.
FILTER_BITS = 27


def _holding(batches: Iterator[pa.RecordBatch], rows: np.ndarray, inside: bool = True) -> Iterator[pa.RecordBatch]:
    """Only the rows whose ``key`` may be in the filter ``rows``, or else certainly isn't."""
    for batch in batches:
        yield batch.filter(pa.array(may_hold(rows, batch["key"].to_numpy().view(np.uint64)) == inside))


def _slices(batches: Iterator[pa.RecordBatch], originals: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """The words of the rows in ``originals``, the hash of each window's anchor and whether the window lies in one text."""
    for batch in _holding(batches, originals):
        for first, words in split_words(batch["text"]):
            anchors = words.runs(ANCHOR) >> np.uint64(32)  # short hashes do for a filter, and half of each is less to shuffle
            yield batch.slice(first), words, least_of(anchors, WINDOW - ANCHOR + 1), words.whole(WINDOW)


def _hashes(hashes: np.ndarray, at: np.ndarray, batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
    """The hashes ``at`` these words, with each one's document and place in it."""
    text = words.text[at]
    place = at - np.searchsorted(words.text, text)
    return pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), batch["doc_id"].take(pa.array(text)), pa.array(place)], ["h", "doc_id", "place"])


def _anchors(docs: DataFrame, originals: np.ndarray) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, least, whole in _slices(batches, originals):
            new = whole.copy()
            new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
            yield _hashes(least, np.flatnonzero(new), batch, words)

    return docs.mapInArrow(scan, "h bigint, doc_id bigint, place bigint")


def _windows(docs: DataFrame, originals: np.ndarray, anchors: np.ndarray) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, least, whole in _slices(batches, originals):
            hashes, at = words.runs(WINDOW), np.flatnonzero(whole & may_hold(anchors, least))
            at = at[np.argsort(hashes[at], kind="stable")]
            # A text that says the same over and over sends each of its windows once.
            new = np.ones(len(at), bool)
            new[1:] = (hashes[at[1:]] != hashes[at[:-1]]) | (words.text[at[1:]] != words.text[at[:-1]])
            yield _hashes(hashes, at[new], batch, words)

    return docs.mapInArrow(scan, "h bigint, doc_id bigint, place bigint")


def _passages(docs: DataFrame, originals: np.ndarray, anchors: np.ndarray) -> DataFrame:
    """The longest runs of windows that may recur: (doc_id, key, start, stop, passage).

    Its windows begin at the words ``start`` up to ``stop``, exclusive.
    """
    names = ["doc_id", "key", "start", "stop", "passage"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, least, whole in _slices(batches, originals):
            found = np.zeros(len(whole) + 2, np.int8)
            found[1:-1] = whole & may_hold(anchors, least)
            edges = np.flatnonzero(found[1:] != found[:-1])  # no run goes on in the next text, as windows across two are not whole
            begin, end = edges[::2], edges[1::2] + WINDOW - 2
            spans = zip(words.starts[begin].tolist(), words.ends[end].tolist())
            cut = pa.array([words.data[a:b].tobytes() for a, b in spans], pa.binary())
            text = words.text[begin]
            rows = pa.array(text)
            before = np.searchsorted(words.text, text)
            places = pa.array(begin - before), pa.array(edges[1::2] - before)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), batch["key"].take(rows), *places, cut], names)

    return docs.mapInArrow(scan, "doc_id bigint, key bigint, start bigint, stop bigint, passage binary")


class _Automaton:
    """Finds windows of words. A word is two symbols, so that no state has very many followers."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.found = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)

    def symbols(self, passage: bytes) -> tuple[int, ...]:
        ids = [self.numbers.setdefault(w, len(self.numbers)) for w in passage.split()]
        pairs = np.array(ids, np.int64)
        return tuple(np.stack([pairs & 255, 256 + (pairs >> 8)], 1).ravel().tolist())

    def add(self, passage: bytes, windows: list[int], doc_id: int) -> None:
        """The ``windows`` (first words) of a passage are sought from now on; ``doc_id`` is the first to hold them."""
        symbols = self.symbols(passage)
        for i in windows:
            window = symbols[2 * i : 2 * (i + WINDOW)]
            if self.found.get(window, doc_id) >= doc_id:
                self.found.add_word(window, doc_id)

    def earlier(self, passage: bytes, doc_id: int) -> list[tuple[int, int]]:
        """The word spans of ``passage`` that documents before ``doc_id`` hold."""
        spans: list[tuple[int, int]] = []
        for last, first_id in self.found.iter(self.symbols(passage)):
            if first_id < doc_id:
                end = last // 2 + 1
                start = end - WINDOW
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's sent passages come first, and then those of its own documents."""
    shard, automaton, ready = None, None, False
    for batch in batches:
        out = []
        for now, own, doc_id, key, start, passage, windows in zip(*(c.to_pylist() for c in batch.columns)):
            if now != shard:
                shard, automaton, ready = now, _Automaton(), False
            if not own:
                automaton.add(passage, windows, doc_id)
                continue
            if not ready:
                automaton.found.make_automaton()
                ready = True
            if len(automaton.found):
                out += [(doc_id, key, start + a, start + b) for a, b in automaton.earlier(passage, doc_id)]
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "key", "first", "last"])


def _sharded(doc_id: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(shards)).cast("int").alias("shard")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The word spans (doc_id, key, first, last) to remove from ``docs`` (doc_id, text, key); ``last`` is exclusive, or null for the whole text."""
    known = docs.where("doc_id is not null")
    ids = known.select("doc_id", "key", F.md5("text").alias("same"), F.octet_length("text").alias("size"))
    texts = ids.groupBy("same").agg(F.min(F.struct("doc_id", "key")).alias("least"), F.max("size").alias("size")).checkpoint()
    originals = hash_filter(texts.select("least.key"), "key", FILTER_BITS)
    shards = (texts.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES + 1
    copies = ids.join(texts, "same").where(F.col("doc_id") > F.col("least.doc_id"))

    least = [F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")]
    anchors = hash_filter(_anchors(known, originals).groupBy("h").agg(*least).where("lo < hi"), "h", FILTER_BITS)
    first = F.min("doc_id").alias("lo"), F.min_by("place", "doc_id").alias("place"), F.max("doc_id").alias("hi")
    # Dealt out once, by window: a passage that very many documents share is spread over as many tasks as it has windows.
    seen = _windows(known, originals, anchors).repartition("h").groupBy("h", _sharded("doc_id", shards)).agg(*first)
    held = F.collect_list(F.struct("shard", "hi")).alias("held")  # one for each shard at most
    firsts = seen.groupBy("h").agg(F.min("lo").alias("doc_id"), F.min_by("place", "lo").alias("at"), held)
    again = firsts.select("doc_id", "at", F.explode(F.filter("held", lambda x: x["hi"] > F.col("doc_id"))["shard"]).alias("shard"))
    wanted = again.groupBy("shard", "doc_id").agg(F.collect_list("at").alias("windows"))

    passages = _passages(known, originals, anchors)
    inside = F.transform(F.filter("windows", lambda w: (w >= F.col("start")) & (w < F.col("stop"))), lambda w: w - F.col("start"))
    sent = passages.join(wanted, "doc_id").withColumn("windows", inside).where(F.size("windows") > 0).withColumn("own", F.lit(False))
    own = passages.select("*", _sharded("doc_id", shards), F.lit(True).alias("own"), F.lit(None).cast("array<bigint>").alias("windows"))
    columns = ["shard", "own", "doc_id", "key", "start", "passage", "windows"]
    dealt = sent.select(columns).unionByName(own.select(columns)).repartition("shard").sortWithinPartitions("shard", "own")
    found = dealt.mapInArrow(_search, "doc_id bigint, key bigint, first bigint, last bigint")
    return found.unionByName(copies.select("doc_id", "key", F.lit(0).cast("bigint").alias("first"), F.lit(None).cast("bigint").alias("last")))


def kept_words(text: str | None, spans: list[dict] | None) -> tuple[int, list[bytes]]:
    """The number of words of ``text``, and those outside ``spans``."""
    words = (text or "").encode().split()
    if not spans or len(words) < WINDOW:
        return len(words), words
    keep = np.ones(len(words), bool)
    for span in spans:
        keep[span["first"] : span["last"]] = False
    return len(words), [words[i] for i in np.flatnonzero(keep)]


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, key and others) with a list of spans; only rows that have any are dealt out."""
    spans = repeated_spans(docs.select("doc_id", "text", "key")).groupBy("doc_id", "key").agg(F.collect_list(F.struct("first", "last")).alias("spans")).checkpoint()
    touched = hash_filter(spans, "key", FILTER_BITS)
    rest = docs.mapInArrow(lambda batches: _holding(batches, touched, False), docs.schema)
    joined = docs.mapInArrow(lambda batches: _holding(batches, touched), docs.schema).join(spans, ["doc_id", "key"], "left")
    return joined.unionByName(rest, allowMissingColumns=True)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows with all their columns; texts that lost a passage are their remaining words, joined by spaces."""
    small_batches(docs.sparkSession)

    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s else b" ".join(kept_words(t, s)[1]).decode() for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("doc_id"), docs[text_col].alias("text"), F.xxhash64(docs[id_col], docs[text_col]).alias("key"))
    cleaned = _with_spans(held).withColumn("text", F.arrow_udf(clean, "string")("text", "spans"))
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [kept_words(*pair) for pair in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
        counts = pa.array([n for n, _ in kept], pa.int64()), pa.array([n - len(k) for n, k in kept], pa.int64())
        digests = pa.array([hashlib.sha256(b" ".join(k)).hexdigest() for _, k in kept], pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, digests], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of words, how many of them earlier documents hold, and a digest of the rest."""
    docs = text_rows(read_table(spark, sf_dir, "documents")).withColumn("key", F.xxhash64("doc_id", "text"))
    found = _with_spans(docs).select("doc_id", "text", "spans")
    return found.mapInArrow(_count, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
