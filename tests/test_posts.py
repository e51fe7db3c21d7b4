"""Post feeds: decoding, language filter, local times, rules, relays, windows."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from farelane.plans import posts as PO
from tests.oracle import assert_same

CASES = [
    (PO.posts_in_language, PO.POSTS_IN_LANGUAGE_SQL),
    (PO.posts_local_time, PO.POSTS_LOCAL_TIME_SQL),
    (PO.stream_word_count, PO.STREAM_WORD_COUNT_SQL),
    (PO.post_topic_relay, PO.POST_TOPIC_RELAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def _raw_posts(spark, root):
    out = []
    for r in spark.read.parquet(f"{root}/posts.parquet").collect():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            continue
        d = obj.get("data") if isinstance(obj, dict) else None
        if isinstance(d, dict) and isinstance(d.get("text"), str) and isinstance(d.get("created_at"), str):
            out.append((r.offset, d))
    return out


def test_rules_match_brute_force(spark, odd):
    got = {(r.offset, r.tag) for r in PO.posts_matching_rules(spark, odd).collect()}
    want = set()
    for off, d in _raw_posts(spark, odd):
        words = [w.lower() for w in d["text"].split()]
        media = (d.get("attachments") or {}).get("media_keys") or []
        repost = any((x or {}).get("type") == "retweeted" for x in (d.get("referenced_tweets") or []))
        for rule in PO.DEFAULT_RULES:
            ok = True
            if rule.keyword is not None:
                ok &= rule.keyword.lower() in words
            if rule.needs_image is not None:
                ok &= (len(media) > 0) == rule.needs_image
            if rule.exclude_reposts:
                ok &= not repost
            if ok:
                want.add((off, rule.tag))
    assert got == want


def _window_start(created_at: str) -> str:
    from datetime import datetime, timezone

    t = datetime.fromisoformat(created_at.replace("Z", "+00:00")).astimezone(timezone.utc)
    s = int(t.timestamp()) // 10 * 10
    return datetime.fromtimestamp(s, timezone.utc).replace(tzinfo=None).isoformat()


def test_window_distinct_and_trending_per_window(spark, sf001):
    posts = [(o, d) for o, d in _raw_posts(spark, sf001) if d.get("lang") == "ko"]
    copies = Counter((_window_start(d["created_at"]), d["text"]) for _, d in posts)
    got = {(r.w_start.isoformat(), r.text): r.copies for r in PO.window_distinct_posts(spark, sf001).collect()}
    assert got == dict(copies)
    per_window: dict[str, Counter] = {}
    for (w, text) in copies:
        per_window.setdefault(w, Counter()).update(re.findall(r"\S+", text))
    top = {}
    for w, c in per_window.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for i, (word, n) in enumerate(ranked, 1):
            top[(w, i)] = (word, n)
    got = {(r.w_start.isoformat(), r["rank"]): (r.word, r["count"]) for r in PO.trending_words_per_window(spark, sf001).collect()}
    assert got == top


def test_post_decoding_edges(spark):
    from farelane.sources.messages import decode_post_messages

    # Post messages made up for the test: escaped text, control messages, broken JSON.
    payloads = [
        '{"data": {"id": "1", "text": "\\uac26 RT", "created_at": "2021-01-11T07:45:43.000Z", "lang": "ko"}}',
        '{"data": {"id": "2", "text": "x\\u3000y", "created_at": "2021-01-11T07:45:43Z"}}',
        '{"errors": [{"title": "Operational Disconnect"}]}',
        '{"data": {"id": "4", "text": "trunc',
        '{"data": {"id": "5", "created_at": "2021-01-11T07:45:43.000Z"}}',
    ]
    rows = [("tweets-raw", 0, i, None, p.encode("utf-8")) for i, p in enumerate(payloads)]
    env = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.offset: r for r in decode_post_messages(env).collect()}
    assert sorted(got) == [0, 1]
    assert got[0].data.text == "갦 RT" and got[0].data.lang == "ko"
    assert got[1].data.lang is None and got[1].created_ts.isoformat() == "2021-01-11T07:45:43"
    tagged = {(r.offset, r.tag) for r in PO.tag_by_rules(decode_post_messages(env), PO.DEFAULT_RULES).collect()}
    assert (0, "retweet_keyword") in tagged and (1, "text_only") in tagged


def test_sliding_distinct_windows_hold_each_post_twice(spark, sf001):
    tumbling = PO.window_distinct_posts(spark, sf001)
    sliding = PO.window_distinct_posts(spark, sf001, slide="5 seconds")
    total = sum(r.copies for r in tumbling.collect())
    assert total > 0
    assert sum(r.copies for r in sliding.collect()) == 2 * total
