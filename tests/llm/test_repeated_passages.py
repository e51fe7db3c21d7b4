"""Removal of repeated passages against a plain search; all texts are made up for these tests."""

import hashlib
import random
from collections import Counter

from farelane.llm.repeated_passages import remove_repeated, repeated_passages
from tests.llm.conftest import CLASHING, TEXTS, prose

SIZE = 13


def slow_removal(rows):
    """(doc_id, words, words removed, what is left) of every row."""
    first = {}
    for key, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - SIZE + 1 if key is not None else 0):
            window = tuple(words[i : i + SIZE])
            first[window] = min(first.get(window, key), key)
    out = []
    for key, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - SIZE + 1 if key is not None else 0):
            if first[tuple(words[i : i + SIZE])] < key:
                gone[i : i + SIZE] = [True] * SIZE
        out.append((key, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)))
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, t, *["other"] * len(CLASHING)) for i, t in rows], "doc_id bigint, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))


def test_query_equals_a_plain_search(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    want = Counter((k, n, gone, hashlib.sha256(left).hexdigest()) for k, n, gone, left in slow_removal(rows))
    assert Counter(tuple(r) for r in repeated_passages(spark, odd).collect()) == want


def test_passages_that_begin_anywhere(spark):
    """Passages of 12 to 40 words, cut from one another, joined, repeated inside a text and across equal ids."""
    pick = random.Random(7)
    words = prose(8, 400).split()
    texts = []
    for i in range(300):
        parts = []
        for _ in range(pick.randint(1, 5)):
            start = pick.randrange(360)
            parts += [" ".join(words[start : start + pick.randint(11, 40)]), prose(1000 + i, pick.randint(0, 3))]
        texts.append((pick.randint(-50, 200), pick.choice([" ", "\n", "\t "]).join(parts)))
    rows = texts + TEXTS + [(300, "a " * 40), (301, "a " * 13), (302, "a " * 12)]
    got = remove_repeated(table(spark, rows).repartition(6))
    assert got.columns == ["doc_id", "text", *CLASHING]
    before = Counter((k, text if not gone else left.decode()) for (_, text), (k, _, gone, left) in zip(rows, slow_removal(rows)))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == before


def test_empty_table(spark, odd_docs):
    assert remove_repeated(odd_docs.limit(0)).count() == 0
