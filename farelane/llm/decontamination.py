"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers and units become typed placeholders,
other words lose case and punctuation. The benchmark says which words are names:
those with a capital, but for common ones. Any word of a document may stand in
their place, whatever its case. Windows of a template that a document shares with
a benchmark item are found by a hash join, in one pass for each length of a window
and each set of places that names take in it. A match counts
when the fillings of its slots are consistent: the same value in the item stands
for the same value throughout a copy. A document may hold several copies of an
item, each with values of its own.

Null texts and those without letters or digits hold nothing. An item shorter than
a window is one window of its own length. Rows that share a doc_id are judged as one document. Empty tables give
an empty result. Other columns are ignored, or kept by ``drop_contaminated``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import text_rows
from farelane.llm.hash_filter import hash_filter, may_hold
from farelane.llm.tokens import Memo
from farelane.sources.tables import read_table

WINDOW = 8
#: Words of a window that must not be placeholders.
LITERALS = 3
#: Matching windows in a row of positions: 6 windows of 8 words span 13 words.
MIN_WINDOWS = 6
#: Share of an item's slot values that may stand for more than one value in a copy of it.
MAX_CONFLICTS = 0.2
#: Alignments of document and item within half as many words of each other can be of one copy.
NEIGHBOURS = 16

UNITS = frozenset(
    "% mm cm m km in ft yd mi mg g kg t lb oz ml l s min h ms sec hr kmh mph w kw v a hz c f k usd eur gbp "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches gram grams "
    "kilogram kilograms pound pounds ounce ounces liter liters litre litres second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars euro euros cent cents percent degree degrees".split()
)
#: Words that are no names although they often start a sentence with a capital.
COMMON = frozenset(
    "a an the this that these those there here it its he she they we you his her their our your my and or but if so as at by for "
    "from in into of on to with after before during then when while what which who whom whose where why how is are was were am be "
    "do does did has have had can could will would shall should may might must not no each every all some any both one two three "
    "let find give name list solve compute calculate determine evaluate explain describe choose suppose assume given".split()
)
_NUMBER = re.compile(r"[^\w]*\d[\d.,:/]*(?:st|nd|rd|th|%|[kmbx])?[^\w]*", re.IGNORECASE)
_EDGES = re.compile(r"^\W+|\W+$")

_NUMERIC, _UNIT = 1, 2
_FLAGS = np.uint64(15)
_SLOTS = {kind: np.uint64(xxhash.xxh64_intdigest(kind) & ~15) for kind in ("<number>", "<unit>")}
#: Odd factors, one for each place in a window.
_PLACES = [np.uint64(xxhash.xxh64_intdigest(f"place {k}") | 1) for k in range(WINDOW)]
#: Words of documents that are looked through at once.
_AT_ONCE = 1 << 15


def _read_word(word: str) -> int:
    """A word's hash without case and punctuation; the last four bits say what it may be."""
    bare = (_EDGES.sub("", word) or word).lower()
    flags = (_NUMERIC if _NUMBER.fullmatch(word) else 0) | (_UNIT if bare in UNITS else 0)
    return xxhash.xxh64_intdigest(bare) & ~15 | flags


@lru_cache(maxsize=1)
def _words() -> Memo:
    return Memo(_read_word)


#: Words in a window, the places of names in it as bits, and whether numbers and units count as they are.
Shape = tuple[int, int, bool]


def _template(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words of some texts, the same in their templates, and which are numbers or units."""
    count = sum(map(len, texts))
    read = np.fromiter(map(_words().__getitem__, chain.from_iterable(texts)), np.uint64, count)
    flags, hashes = (read & _FLAGS).astype(np.uint8), read & ~_FLAGS
    exact = hashes ^ hashes >> np.uint64(29)
    number = (flags & _NUMERIC) > 0
    after_number = np.concatenate([[False], number[:-1]])[:count]
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    after_number[starts[starts < count]] = False
    unit = ((flags & _UNIT) > 0) & after_number & ~number
    hashes[number], hashes[unit] = _SLOTS["<number>"], _SLOTS["<unit>"]
    return exact, hashes ^ hashes >> np.uint64(29), number | unit


def _is_name(word: str) -> bool:
    bare = _EDGES.sub("", word)
    return bare[:1].isupper() and bare[1:].islower() and bare.lower() not in COMMON


@lru_cache(maxsize=4096)
def _start(shape: Shape) -> int:
    return xxhash.xxh64_intdigest("{} {} {}".format(*shape))


def _hashes_at(words: np.ndarray, shape: Shape, at: np.ndarray) -> np.ndarray:
    """The hashes of the windows that start at ``at``; any word may stand at the places of names."""
    out = np.full(len(at), _start(shape), np.uint64)
    for k in range(shape[0]):
        if not shape[1] >> k & 1:
            out += words[at + k] * _PLACES[k]
    return out


def _endings(exact: np.ndarray, template: np.ndarray, shapes: Iterable[Shape]) -> Iterator[np.ndarray]:
    """The last 16 bits of the hashes of all windows, for one shape after the other."""
    placed, whole = {}, {}
    for shape in shapes:
        size, names, as_is = shape
        n = max(0, len(exact) - size + 1)
        if as_is not in placed:
            words = (exact if as_is else template).astype(np.uint16)
            placed[as_is] = [words * p.astype(np.uint16) for p in _PLACES]
        if (size, as_is) not in whole:
            whole[size, as_is] = sum(placed[as_is][k][k : k + n] for k in range(size))
        out = whole[size, as_is] + np.uint16(_start(shape) & 0xFFFF)
        for k in range(size):
            if names >> k & 1:
                out -= placed[as_is][k][k : k + n]
        yield out


def _slot_values(words: list[str], blanks: list[int]) -> list[str]:
    return [_EDGES.sub("", words[k]).lower() for k in blanks]


def item_windows(text: str) -> list[tuple]:
    """(first word, *shape, hash, slot values) of an item's windows that have enough literal words.

    If none has, all its windows count, by their exact words.
    """
    words = text.split()
    if not any(map(str.isalnum, text)):
        return []
    exact, template, slots = _template([words])
    name = np.fromiter(map(_is_name, words), bool, len(words)) & ~slots
    size, found = min(WINDOW, len(words)), []
    for at in range(len(words) - size + 1):
        blanks = np.flatnonzero((name | slots)[at : at + size]) + at
        if size - len(blanks) >= min(LITERALS, size):
            names = sum(1 << int(k) for k in np.flatnonzero(name[at : at + size]))
            found.append((at, (size, names, False), blanks))
    found = found or [(at, (size, 0, True), []) for at in range(len(words) - size + 1)]
    hash_of = lambda at, shape: int(_hashes_at(exact if shape[2] else template, shape, np.array([at])).view(np.int64)[0])
    return [(at, *shape, hash_of(at, shape), _slot_values(words, blanks)) for at, shape, blanks in found]


_SHAPE = ["size", "names", "as_is"]


def _item_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shape = [("size", pa.int32()), ("names", pa.int32()), ("as_is", pa.bool_())]
    for batch in batches:
        rows = [(key, *w) for key, text in zip(*(c.to_pylist() for c in batch.columns)) for w in item_windows(text)]
        yield _batch(rows, [("item_id", pa.int64()), ("at", pa.int32()), *shape, ("hash", pa.int64()), ("slots", pa.list_(pa.string()))])


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _some_texts(keys: list, texts: list[str | None]) -> Iterator[tuple[list, list[str], list[list[str]]]]:
    """Keys, texts and words of a few texts at a time."""
    some, size = ([], [], []), 0
    for key, text in zip(keys, texts):
        words = (text or "").split()
        if words:
            some[0].append(key), some[1].append(text), some[2].append(words)
            size += len(words)
        if size >= _AT_ONCE:
            yield some
            some, size = ([], [], []), 0
    if size:
        yield some


def _known_endings(items: DataFrame) -> dict[Shape, np.ndarray]:
    """For each shape that items have, a few hundred at most, which last 16 bits their hashes have: 1,024 words of bits."""
    word = F.shiftright(F.col("hash").bitwiseAND(F.lit(0xFFFF)), 6).cast("int").alias("word")
    found = items.groupBy(*_SHAPE, word).agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).toPandas()
    out = {}
    for shape, rows in found.groupby(_SHAPE):
        bits = out[tuple(x.item() if hasattr(x, "item") else x for x in shape)] = np.zeros(1024, np.uint64)
        bits[rows["word"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _document_windows(rows: DataFrame, items: DataFrame) -> DataFrame:
    """The windows of (doc_id, text) that items may have as well."""
    shared = rows.sparkSession.sparkContext.broadcast((_known_endings(items), hash_filter(items, "hash")))
    fields = [("doc_id", pa.int64()), ("source", pa.int64()), ("doc_at", pa.int32()), ("hash", pa.int64()), ("doc_slots", pa.list_(pa.string()))]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, bits = shared.value
        known = {shape: np.unpackbits(b.view(np.uint8), bitorder="little").view(bool) for shape, b in endings.items()}
        for batch in batches:
            out = []
            for keys, texts, words in _some_texts(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                exact, template, slots = _template(words)
                first = np.cumsum([0, *map(len, words)])
                for (shape, ends), ending in zip(known.items(), _endings(exact, template, known)):
                    at = np.flatnonzero(ends.take(ending, mode="wrap"))
                    if not len(at):
                        continue
                    size, names, as_is = shape
                    found = _hashes_at(exact if as_is else template, shape, at)
                    held = may_hold(bits, found)
                    at, found = at[held], found[held].view(np.int64)
                    text = np.searchsorted(first, at, "right") - 1
                    inside = at + size <= first[text + 1]
                    for start, t, value in zip(at[inside].tolist(), text[inside].tolist(), found[inside].tolist()):
                        blanks = [start + k - int(first[t]) for k in range(size) if names >> k & 1 or slots[start + k] and not as_is]
                        source = xxhash.xxh64_intdigest(texts[t]) >> 1
                        out.append((keys[t], source, start - int(first[t]), value, _slot_values(words[t], blanks)))
            yield _batch(out, fields)

    return rows.mapInArrow(of, "doc_id bigint, source bigint, doc_at int, hash bigint, doc_slots array<string>")


def _occurrences() -> Column:
    """The groups of hits among which one copy of an item may be found, for each hit.

    They are one alignment of document and item; neighbouring alignments, as words may
    have been put in or left out; and the whole document.
    """
    shift = F.col("doc_at") - F.col("at")
    group = lambda kind, text, place: F.struct(F.lit(kind).alias("kind"), text.alias("text"), place.cast("int").alias("place"))
    return F.array(
        group(0, F.col("source"), shift),
        group(1, F.col("source"), F.floor(shift / NEIGHBOURS)),
        group(2, F.col("source"), F.floor(shift / NEIGHBOURS + 0.5)),
        group(3, F.lit(0).cast("bigint"), F.lit(0)),
    )


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Returns doc_id, item_id, the item's matching and total windows, its slot values
    and how many of them stand for several values, all in the item's fullest copy.
    """
    texts = text_rows(benchmark, item_id, item_text).where("text is not null")
    items = texts.mapInArrow(_item_batches, "item_id bigint, at int, size int, names int, as_is boolean, hash bigint, slots array<string>").checkpoint()
    hits = _document_windows(text_rows(docs, id_col, text_col), items).join(items, "hash")
    pair = ["doc_id", "item_id"]
    copy = [*pair, "copy"]
    hits = hits.select(*pair, "at", "slots", "doc_slots", F.explode(_occurrences()).alias("copy")).checkpoint()
    fillings = hits.select(*copy, F.explode(F.arrays_zip("slots", "doc_slots")).alias("s")).select(*copy, "s.*").distinct()
    fillings = fillings.groupBy(*copy, "slots").count().groupBy(*copy).agg(
        F.count(F.lit(1)).alias("n_slot_values"), F.count(F.when(F.col("count") > 1, 1)).alias("n_conflicts")
    )
    total = items.groupBy("item_id").agg(F.countDistinct("at").alias("item_windows"))
    matched = hits.groupBy(*copy).agg(F.countDistinct("at").alias("matched_windows")).join(total, "item_id")
    figures = ["matched_windows", "item_windows", "n_slot_values", "n_conflicts"]
    return (
        matched.where(F.col("matched_windows") >= F.least(F.lit(MIN_WINDOWS), "item_windows"))
        .join(fillings, copy, "left")
        .fillna(0, ["n_slot_values", "n_conflicts"])
        .where(F.col("n_conflicts") <= MAX_CONFLICTS * F.col("n_slot_values"))
        .groupBy(*pair)
        .agg(F.max(F.struct(*figures)).alias("best"))
        .select(*pair, *[F.col(f"best.{c}").alias(c) for c in figures])
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that hold no benchmark item."""
    bad = contaminated_documents(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("_bad_id")).distinct()
    return docs.join(bad, docs[id_col] == bad["_bad_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or with other numbers, names or units."""
    return contaminated_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
