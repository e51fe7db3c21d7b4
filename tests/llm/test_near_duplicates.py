import random
from collections import Counter, defaultdict

import xxhash

from farelane.llm.components import connected_components
from farelane.llm.near_duplicates import (
    covering_masks, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_classes, near_duplicate_documents,
)
from tests.llm.conftest import TEXTS


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def slow_fingerprint(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_a_plain_one():
    for _, text in TEXTS:
        assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_masks_cover_every_difference_within_the_radius():
    for radius in (1, 2):
        masks = covering_masks(radius)
        assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64) if radius == 2 or i == j)
        assert len(masks) == 2 ** (radius + 1) - 1


def test_links_connect_what_all_pairs_connect(spark):
    pick = random.Random(5)
    values = set()
    for _ in range(40):
        base = pick.getrandbits(64)
        values.add(base)
        for _ in range(12):
            for _ in range(pick.randint(1, 3)):
                base ^= 1 << pick.randrange(64)
            values.add(base)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for radius in (1, 2):
        near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= radius]
        links = [(r.a, r.b) for r in fingerprint_links(frame, radius).collect()]
        assert components(signed, links) == components(signed, near)


def test_connected_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001), (1001, 1000), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 1000: 1000, 1001: 1000}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_query_equals_all_pairs(spark, odd):
    rows = [(r.doc_id, slow_fingerprint(r.text)) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    fps = sorted({f for _, f in rows})
    root = components(fps, [(a, b) for i, a in enumerate(fps) for b in fps[i + 1 :] if (a ^ b).bit_count() <= 2])
    ids = defaultdict(list)
    for key, f in rows:
        ids[root[f]] += [key] if key is not None else []
    want = Counter((key, f"{f:016x}", min(ids[root[f]], default=None)) for key, f in rows)
    assert Counter(map(tuple, near_duplicate_documents(spark, odd).collect())) == want


def test_one_row_of_each_class_stays(spark, odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    classes = {fingerprint(t) for _, t in TEXTS}
    assert kept.count() == len(classes)
    assert {fingerprint(r.text) for r in kept.collect()} == classes
    assert {r.doc_id for r in kept.collect()} == {1, 4, 7, 9, 10, 11, None}
    assert near_duplicate_classes(odd_docs.limit(0)).count() == drop_near_duplicates(odd_docs.limit(0)).count() == 0
