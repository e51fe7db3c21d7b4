"""Asset ingest, payment screening streams and cumulative trending words."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from farelane.plans import assets as AS
from farelane.plans import payments as P
from farelane.plans import posts as PO
from tests.oracle import assert_same

CASES = [
    (AS.asset_ingest, AS.ASSET_INGEST_SQL),
    (P.payment_screening_end_to_end, P.PAYMENT_SCREENING_END_TO_END_SQL),
    (P.payment_multi_sink, P.PAYMENT_MULTI_SINK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def test_asset_rerun_adds_nothing(spark, sf001, tmp_path):
    responses = spark.read.parquet(f"{sf001}/asset_responses.parquet")
    target, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    first = AS.load_assets(responses, target, rejects).count()
    assert first > 0
    assert AS.load_assets(responses, target, rejects).count() == 0
    assert spark.read.parquet(target).count() == first
    assert spark.read.parquet(rejects).count() > 0
    only_first = AS.asset_ingest(spark, sf001, first_only=True).count()
    assert 0 < only_first <= first


def test_screening_resumes_after_stop(spark, sf001, tmp_path):
    folder = str(tmp_path / "screen")
    once = P.payment_screening_end_to_end(spark, sf001, folder=folder).collect()
    again = P.payment_screening_end_to_end(spark, sf001, folder=folder).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, again))
    outbox = spark.read.parquet(f"{folder}/outbox")
    assert outbox.count() == sum(r.route == "fraud_payments" for r in once)


def _ko_posts(spark, root):
    out = []
    for r in spark.read.parquet(f"{root}/posts.parquet").collect():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            continue
        d = obj.get("data") if isinstance(obj, dict) else None
        if isinstance(d, dict) and isinstance(d.get("text"), str) and isinstance(d.get("created_at"), str) and d.get("lang") == "ko":
            t = datetime.fromisoformat(d["created_at"].replace("Z", "+00:00")).astimezone(timezone.utc)
            out.append((int(t.timestamp()) // 10 * 10, d["text"]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_cumulative_trending_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    pairs = set(_ko_posts(spark, root))
    totals: Counter = Counter()
    want = {}
    for w in sorted({w for w, _ in pairs}):
        for _, text in [p for p in pairs if p[0] == w]:
            totals.update(re.findall(r"\S+", text))
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        ws = datetime.fromtimestamp(w, timezone.utc).replace(tzinfo=None)
        for i, (word, n) in enumerate(ranked, 1):
            want[(ws, i)] = (word, n)
    got = {(r.w_start, r["rank"]): (r.word, r["count"]) for r in PO.trending_words_cumulative(spark, root).collect()}
    assert got == want


def _window_texts(spark, texts):
    # Made-up posts: (second, text) pairs in windows of ten seconds.
    rows = [(second // 10 * 10, text) for second, text in texts]
    df = spark.createDataFrame(rows, "second long, text string").distinct()
    start = F.timestamp_seconds("second")
    return df.select(start.alias("w_start"), (start + F.expr("interval 10 seconds")).alias("w_end"), "text")


def _contending(spark, texts, k, block_seconds, path):
    PO.contending_words(texts, k, block_seconds).write.parquet(path)
    return PO.contending_word_counts(texts, spark.read.parquet(path), block_seconds)


def test_contending_words_keep_the_standings(spark, tmp_path):
    rng = random.Random(5)
    # Words fall behind, come back blocks later and tie; the times begin before 1970, and some blocks are empty.
    favour = [rng.sample("abcdefghijklmnop", 5) for _ in range(12)]
    texts = _window_texts(spark, [
        (second, " ".join(rng.choices(favour[second // 60 % 12], k=4) + rng.choices("abcdefghijklmnopqrstuvwxyz", k=2)))
        for second in [*range(-300, 640, 4), *range(900, 1500, 4)]
    ])
    every = PO.window_word_counts(texts)
    for k in (1, 3, 40):
        counts = _contending(spark, texts, k, 60, str(tmp_path / str(k)))
        want = PO.cumulative_top_words(every, texts, k, 60).collect()
        assert sorted(PO.cumulative_top_words(counts, texts, k, 60).collect()) == sorted(want) and want
        assert counts.count() < every.count() or k == 40


def test_words_without_a_chance_are_dropped_before_counting(spark, tmp_path):
    texts = _window_texts(spark, [(0, "a a a b"), (10, "a b c"), (70, "c d"), (80, "a d"), (130, "c c c c"), (190, "d e")])
    counts = _contending(spark, texts, 1, 60, str(tmp_path / "few"))
    rows = {tuple(r) for r in counts.select(F.unix_seconds("w_start"), "word", "count").collect()}
    # c has 2 occurrences by the end of the second block, too few against the 4 that a had before it, and 6 by that of the third.
    # d is the best word of the last block, so it stays.
    assert rows == {(0, "a", 3), (0, "b", 1), (10, "a", 1), (10, "b", 1), (10, "c", 1), (80, "a", 1), (119, "c", 1), (130, "c", 4), (179, "d", 2), (190, "d", 1)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_cumulative_trending_without_posts(spark, tmp_path):
    empty = spark.createDataFrame([], "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    empty.write.parquet(str(tmp_path / "posts.parquet"))
    assert PO.trending_words_cumulative(spark, str(tmp_path)).collect() == []


def test_asset_load_rules(spark, tmp_path):
    from datetime import datetime as dt

    # Listing replies made up for the test.
    def body(*assets):
        return json.dumps({"assets": [dict(token_id=t, name=n, image_url=u) for t, n, u in assets]})

    rows = [
        (1, dt(2021, 1, 2), "c", 200, body(("7", "Seven", "u7"), ("8", None, "u8"))),
        (2, dt(2021, 1, 1), "c", 200, body(("7", "Seven early", ""), ("9", "Nine", "u9"))),
        (3, dt(2021, 1, 1), "c", 429, None),
        (4, dt(2021, 1, 1), "c", 500, body(("10", "Ten", "u10"))),
        (5, dt(2021, 1, 3), "c", 200, '{"assets": []}'),
        (6, dt(2021, 1, 3), "c", 200, '{"assets": [{"token_id": "11"'),
        (7, dt(2021, 1, 3), "c", 200, body(("8", "Eight", None), ("12", "Twelve", "u12"))),
    ]
    replies = spark.createDataFrame(
        rows, "request_id bigint, fetched_at timestamp, collection string, status int, body string"
    )
    target, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    AS.load_assets(replies, target, rejects)
    loaded = {r.token_id: (r.name, r.image_url, r.request_id) for r in spark.read.parquet(target).collect()}
    assert loaded == {"7": ("Seven early", "", 2), "9": ("Nine", "u9", 2), "12": ("Twelve", "u12", 7)}
    assert {r.token_id for r in spark.read.parquet(rejects).collect()} == {"8"}
    later = spark.createDataFrame(
        [(8, dt(2020, 1, 1), "c", 200, body(("7", "Replacement", "x"), ("13", "New", "u13")))],
        replies.schema,
    )
    AS.load_assets(later, target, rejects)
    loaded = {r.token_id: r.name for r in spark.read.parquet(target).collect()}
    assert loaded["7"] == "Seven early" and loaded["13"] == "New"
    first = {r.token_id for r in AS.first_per_token(AS.complete(AS.asset_candidates(replies, first_only=True))).collect()}
    assert first == {"7"}
