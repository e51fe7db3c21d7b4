"""Fixed-length training sequences from documents that lie close on a space-filling curve.

A document's character 4-grams are hashed into a vector, which a fixed random
projection brings down to three dimensions. The place of that point on a Hilbert
curve is the sort key: documents next to each other on the curve are alike, and
are packed into the same or neighbouring sequences.

Null and empty texts are the end id alone. Repeated rows are packed as often as
they occur; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.frames import text_rows
from farelane.llm.tokens import DEFAULT_TOKENIZER, encode
from farelane.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0

DIMENSIONS, CURVE_BITS, BUCKETS = 3, 12, 1024
_PROJECTION = np.random.default_rng(1).standard_normal((BUCKETS, DIMENSIONS))


def project(text: str | None) -> np.ndarray:
    """The text's hashed vector of character 4-grams in few dimensions, each about -1 to 1."""
    data = np.frombuffer((text or "").encode().ljust(4), np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    counts = np.bincount(grams * np.uint32(2654435761) >> np.uint32(22), minlength=BUCKETS)
    return counts @ _PROJECTION / np.linalg.norm(counts) / 4


def hilbert_key(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place on a Hilbert curve of integer ``points`` (n, dimensions) with ``bits`` bits each."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            set_ = (x[i] >> bit & 1).astype(bool)
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _curve_keys(texts: pa.Array) -> pa.Array:
    points = np.array([project(t) for t in texts.to_pylist()]).reshape(-1, DIMENSIONS)
    size = 1 << CURVE_BITS
    return pa.array(hilbert_key(np.clip((points + 1) / 2 * size, 0, size - 1)), pa.int64())


def powers_of_two(n: int) -> list[int]:
    """Falling powers of two that add up to ``n``."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def cut_pieces(documents: Iterator[tuple], size: int) -> Iterator[tuple]:
    """Cuts (doc_id, ids) into pieces (doc_id, start, ids, doc_tokens, sequence, offset).

    Sequences are full; what is left at the end fills ever smaller sequences whose
    lengths are powers of two, so that none needs padding.
    """
    sequence, free, open_pieces = 0, size, []

    def layout(pieces: list[tuple], rooms: list[int]) -> Iterator[tuple]:
        number, offset = sequence, 0
        for key, start, ids, total in pieces:
            at = 0
            while at < len(ids):
                take = min(len(ids) - at, (rooms[number - sequence] - offset) * 4)
                yield key, start + at // 4, ids[at : at + take], total, number, offset
                at, offset = at + take, offset + take // 4
                if offset == rooms[number - sequence]:
                    number, offset = number + 1, 0

    for key, ids in documents:
        at = 0
        while at < len(ids):
            take = min(len(ids) - at, free * 4)
            open_pieces.append((key, at // 4, ids[at : at + take], len(ids) // 4))
            at, free = at + take, free - take // 4
            if not free:
                yield from layout(open_pieces, [size])
                sequence, free, open_pieces = sequence + 1, size, []
    yield from layout(open_pieces, powers_of_two(size - free))


_PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer: str = DEFAULT_TOKENIZER, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its place in a sequence.

    Every task packs one stretch of the curve, so no ids move after they are made.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base, end = TaskContext.get().partitionId() << 40, np.array([end_id], "<u4").tobytes()
        texts = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in _PIECES.split(", ")])

        for key, start, ids, total, sequence, offset in cut_pieces(((k, encode(t, tokenizer) + end) for k, t in texts), size):
            rows.append((key, start, ids, total, base + sequence, offset))
            if len(rows) == 2000:
                yield batch()
                rows = []
        if rows:
            yield batch()

    rows = text_rows(docs, id_col, text_col).withColumn("curve", F.arrow_udf(_curve_keys, "bigint").asNondeterministic()("text"))
    return rows.orderBy("curve", "doc_id", F.xxhash64("text")).select("doc_id", "text").mapInArrow(pieces, _PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packs all documents and returns every piece's place and checksum."""
    return pack_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
