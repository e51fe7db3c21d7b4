"""Token ids on disk: documents in id order, packed with Simple-8b.

A file is a Parquet table whose rows are groups of whole documents: their ids and
lengths, the packed words and the first word of every block. Spark writes and
reads it in any store, and a lost task writes its file again.

Null and empty texts hold the end id alone. Repeated ids stay side by side, null
ids come first. An empty table gives an empty file set; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.frames import text_rows
from farelane.llm.tokens import DEFAULT_TOKENIZER, encode
from farelane.llm.word_packing import pack, unpack
from farelane.session import new_work_dir
from farelane.sources.tables import read_table

END_ID = 2
#: A group of documents is closed when it holds this many ids.
GROUP_IDS = 1 << 18

SCHEMA = (
    "part int, first bigint, doc_ids array<bigint>, lengths array<int>, words binary, block_starts array<int>"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str = DEFAULT_TOKENIZER, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode all texts, each followed by ``end_id``, and write them to the new folder ``folder``."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first, ids, held = TaskContext.get().partitionId(), 0, [], []
        end = np.array([end_id], "<u4").tobytes()

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(held), "<u4").astype(np.uint64)
            words, blocks = pack(values)
            row = [part, first, ids, [len(h) // 4 for h in held], words.astype("<u8").tobytes(), blocks.tolist()]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], [c.split()[0] for c in SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(key)
                held.append(encode(text, tokenizer) + end)
                size += len(held[-1]) // 4
                if size >= GROUP_IDS:
                    yield close()
                    first, size, ids, held = first + size, 0, [], []
        if held:
            yield close()

    order = ["doc_id", F.xxhash64("text")]  # the hash parts the rows of a much repeated id
    text_rows(docs, id_col, text_col).orderBy(*order).mapInArrow(groups, SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, from the files alone: doc_id, ``start`` among all ids, n_tokens and the ids (binary)."""
    files = spark.read.schema(SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    parts = files.groupBy("part").agg(F.sum(sizes).alias("n"))  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, lengths, words in zip(*(batch.column(k).to_pylist() for k in range(4))):
                data = unpack(np.frombuffer(words, "<u8"), sum(lengths)).astype("<u4").tobytes()
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()), pa.array(starts + first), pa.array(lengths, pa.int64()),
                        pa.array([data[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = files.join(F.broadcast(parts), "part").select(F.col("first") + F.col("offset"), "doc_ids", "lengths", "words")
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' token ids to files, reads them back, and returns each document's place and checksum."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
