"""Rows with every odd case that the corpus operators promise to handle; all texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

#: Names that operators use for columns of their own.
CLASHING = ["fp", "key", "row", "n", "spans", "terms", "curve", "shard", "home", "template", "failed_rules", "m", "hash", "id", "at", "turns", "item_id"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 9))) for _ in range(words)) + "."


LONG = prose(9, 30_000)
TEXTS = [
    (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(1, 60).upper()), (4, ""), (5, None), (None, prose(2, 40)), (None, None),
    (7, LONG), (8, " \n\t "), (9, "one"), (9, "one"), (9, prose(3, 50)), (10, "ä ö\u2003ü\x1c é\n\nß  <|endoftext|> x" * 3), (11, "a b " * 40),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, *["other"] * len(CLASHING)) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))
