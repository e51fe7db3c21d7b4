import zlib
from collections import Counter, defaultdict

from farelane.llm.sharding import document_shards, shard_documents
from tests.llm.conftest import TEXTS


def check(rows, texts, shards=24):
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots.get(k, [])) for k in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_even_gapless_shards(spark, sf01, odd):
    for folder in (sf01, odd):
        texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        check(document_shards(spark, folder).collect(), texts)


def test_odd_rows_few_rows_and_none(spark, odd_docs):
    check(shard_documents(odd_docs).collect(), TEXTS)
    check(shard_documents(odd_docs, 3).collect(), TEXTS, 3)
    assert shard_documents(odd_docs.limit(0)).count() == 0


def test_copies_stay_together_and_a_large_group_fills_few_shards(spark):
    texts = [(k, f"copy {k // 4}") for k in range(800)] + [(1000 + k, "everywhere") for k in range(1600)] + [(5000 + k, f"single {k}") for k in range(2400)]
    rows = shard_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    check(rows, texts)
    homes = defaultdict(set)
    for r in rows:
        homes[r.doc_id // 4 if r.doc_id < 800 else "everywhere" if r.doc_id < 5000 else "single"].add(r.shard)
    small = [len(v) for k, v in homes.items() if isinstance(k, int)]
    assert sum(n == 1 for n in small) > 0.9 * len(small)
    assert len(homes["everywhere"]) <= 14


def test_pairs_beside_a_group_that_fills_many_shards(spark):
    texts = [(k, f"pair {k // 2}") for k in range(1200)] + [(2000 + k, "everywhere") for k in range(2400)] + [(5000 + k, f"single {k}") for k in range(3600)]
    rows = shard_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    check(rows, texts)
    homes = defaultdict(set)
    for r in rows:
        if r.doc_id < 1200:
            homes[r.doc_id // 2].add(r.shard)
    whole = sum(len(v) == 1 for v in homes.values())
    assert whole > 0.95 * len(homes), whole


def test_all_rows_equal(spark):
    texts = [(k, "same") for k in range(100)]
    check(shard_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).collect(), texts)
