"""Word counts, hashed term features, classifiers and rating models."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from farelane.plans import classifiers as C
from farelane.plans import ratings as R
from farelane.plans import texts as X
from tests.oracle import assert_same

CASES = [
    (X.snippet_word_count, X.SNIPPET_WORD_COUNT_SQL),
    (X.top_words_with_ties, X.TOP_WORDS_WITH_TIES_SQL),
    (R.rating_summary, R.RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Textbook 32-bit MurmurHash3 (x86) as a signed int, written out plainly."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * blocks :]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def textbook_slot(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % X.HASH_SLOTS


def test_term_features_match_brute_force(spark, odd):
    rows = {r.doc_id: r for r in X.snippet_term_features(spark, odd).collect()}
    for s in spark.read.parquet(f"{odd}/snippets.parquet").collect():
        toks = re.split(r"[ \t\n\x0b\f\r]", s.text.lower())
        while toks and toks[-1] == "" and len(toks) > 1:
            toks.pop()
        if s.text.strip(" \t\n\x0b\f\r") == "" and s.text != "":
            toks = []
        got = rows[s.doc_id]
        assert got.tokens == toks
        c = Counter(textbook_slot(t) for t in toks)
        assert got.indices == sorted(c)
        assert got.counts == [float(c[i]) for i in sorted(c)]


def test_slots_match_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF

    # Words of every byte length modulo 4, including multi-byte UTF-8 and the empty word.
    words = ["a", "ab", "abc", "abcd", "spark", "shuffle", "dataframe", "갊", "갊a", "ünïcødé", "", "executor1"]
    df = spark.createDataFrame([([w], w) for w in words], "t array<string>, w string")
    tf = HashingTF(inputCol="t", outputCol="f", numFeatures=X.HASH_SLOTS).transform(df)
    for r in tf.select("w", "f").collect():
        assert r.f.indices[0] == textbook_slot(r.w), r.w
    assert [textbook_slot(w) for w in ["a", "spark", "shuffle", "dataframe", ""]] == [
        107107, 173558, 125457, 27193, 249180
    ]


def test_relevance_classifier_learns_keywords(spark, sf1):
    # The accuracy promise holds from 1,000 labelled rows, which sf0.1 has.
    scored = C.snippet_relevance_classifier(spark, sf1)
    texts = spark.read.parquet(f"{sf1}/snippets.parquet").select("doc_id", "text")
    rel = re.compile(r"(^|\s)(spark|dataframe|executor|shuffle|partition)(\s|$)")
    rows = scored.join(texts, "doc_id").collect()
    assert rows
    pos = [r for r in rows if rel.search(r.text.lower())]
    neg = [r for r in rows if not rel.search(r.text.lower())]
    assert sum(r.prediction == 1.0 for r in pos) >= 0.7 * len(pos)
    assert sum(r.prediction == 0.0 for r in neg) >= 0.7 * len(neg)
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_card_classifier_beats_majority(spark, sf01):
    rows = C.card_payment_classifier(spark, sf01).collect()
    n = len(rows)
    acc = sum(r.prediction == r.label for r in rows) / n
    share = max(sum(r.label == 1.0 for r in rows), sum(r.label == 0.0 for r in rows)) / n
    assert acc >= share + 0.1


def test_rating_model_beats_mean(spark, sf01):
    pred = R.movie_rating_model(spark, sf01)
    _, train, _ = R.fitted_rating_model(spark, sf01)
    mean = train.agg(F.avg("rating")).first()[0]
    rows = pred.collect()
    rmse = (sum((r.prediction - r.rating) ** 2 for r in rows) / len(rows)) ** 0.5
    base = (sum((mean - r.rating) ** 2 for r in rows) / len(rows)) ** 0.5
    assert rmse <= 0.9 * base


def test_recommendation_laws(spark, sf001):
    top = R.top_movies_per_user(spark, sf001, k=3).collect()
    by_user: dict[int, list] = {}
    for r in top:
        by_user.setdefault(r.userId, []).append(r)
    for rs in by_user.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
    items = R.top_users_per_movie(spark, sf001, k=3)
    assert items.columns == ["movieId", "rank", "score", "userId"]
    chosen = R.recommendations_for_chosen_users(spark, sf001, users=[list(by_user)[0], -1], k=5).collect()
    assert {r.userId for r in chosen} == {list(by_user)[0]}
    titled = R.recommendations_with_titles(spark, sf001, users=[list(by_user)[0]], k=5).collect()
    assert [(r.userId, r["rank"], r.movieId) for r in titled] == [(r.userId, r["rank"], r.movieId) for r in sorted(chosen, key=lambda r: r["rank"])]


@pytest.fixture(scope="module")
def large_ids(tmp_path_factory, spark) -> str:
    """Ratings made up for the test: 40 users and 30 movies, whose ids no int holds."""
    root = str(tmp_path_factory.mktemp("large_ids"))
    pairs = spark.range(40 * 30).select(
        (F.lit(3_000_000_000) + F.expr("id div 30") * 1_000_000_007).alias("userId"),
        (F.lit(-5_000_000_000) + F.expr("id % 30") * 4_294_967_296).alias("movieId"),
        (F.lit(1.0) + F.expr("(id div 30) % 3") + F.expr("id % 30 % 2")).cast("double").alias("rating"),
        (F.lit(1_500_000_000) + F.col("id")).alias("timestamp"),
    )
    pairs.write.parquet(f"{root}/ratings.parquet")
    pairs.select("movieId", F.lit("Made up (2000)").alias("title"), F.lit("Drama").alias("genres")).distinct().write.parquet(
        f"{root}/movies.parquet"
    )
    return root


def test_rating_model_keeps_ids_beyond_int(spark, large_ids):
    predicted = R.movie_rating_model(spark, large_ids).collect()
    _, train, test = R.fitted_rating_model(spark, large_ids)
    assert sorted((r.userId, r.movieId, r.rating) for r in predicted) == sorted(
        (r.userId, r.movieId, r.rating) for r in test.collect()
    )
    assert all(abs(r.prediction - r.rating) < 0.6 for r in predicted)


def test_chosen_users_keep_ids_beyond_int(spark, large_ids):
    predicted = {(r.userId, r.movieId): r.prediction for r in R.movie_rating_model(spark, large_ids).collect()}
    user = min(u for u, _ in predicted)
    rows = R.recommendations_for_chosen_users(spark, large_ids, users=[user, 7, 1 << 40], k=30).collect()
    scores = {(r.userId, r.movieId): r.score for r in rows}
    assert len(scores) == len(rows) == 30
    held_out = {pair: score for pair, score in predicted.items() if pair[0] == user}
    assert {pair: scores[pair] for pair in held_out} == pytest.approx(held_out, abs=1e-5)


def test_chosen_user_beyond_int_is_unknown_to_small_ids(spark, sf001):
    assert R.recommendations_for_chosen_users(spark, sf001, users=[1 << 40]).count() == 0


def test_titles_join_ids_beyond_int(spark, large_ids):
    titled = R.recommendations_with_titles(spark, large_ids, k=4).collect()
    assert len(titled) == 5 * 4
    assert {r.title for r in titled} == {"Made up (2000)"}


def test_top_movies_keep_ids_beyond_int(spark, large_ids):
    predicted = {(r.userId, r.movieId): r.prediction for r in R.movie_rating_model(spark, large_ids).collect()}
    rows = R.top_movies_per_user(spark, large_ids, k=30).collect()
    scores = {(r.userId, r.movieId): r.score for r in rows}
    assert len(scores) == len(rows) == 40 * 30
    assert {pair: scores[pair] for pair in predicted} == pytest.approx(predicted, abs=1e-5)


def test_top_users_keep_ids_beyond_int(spark, large_ids):
    predicted = {(r.userId, r.movieId): r.prediction for r in R.movie_rating_model(spark, large_ids).collect()}
    rows = R.top_users_per_movie(spark, large_ids, k=40).collect()
    scores = {(r.userId, r.movieId): r.score for r in rows}
    assert len(scores) == len(rows) == 40 * 30
    assert {pair: scores[pair] for pair in predicted} == pytest.approx(predicted, abs=1e-5)


@pytest.fixture(scope="module")
def earlier_model(tmp_path_factory, spark) -> tuple[str, ALSModel]:
    """Ratings made up for the test, with a saved model whose columns have the names of the ids."""
    root = str(tmp_path_factory.mktemp("earlier_model"))
    pairs = spark.range(40 * 30).select(
        F.expr("id div 30").alias("userId"),
        F.expr("id % 30").alias("movieId"),
        (F.lit(1.0) + F.expr("(id div 30) % 3") + F.expr("id % 30 % 2")).cast("double").alias("rating"),
        (F.lit(1_500_000_000) + F.col("id")).alias("timestamp"),
    )
    pairs.write.parquet(f"{root}/ratings.parquet")
    pairs.select("movieId", F.lit("Made up (2000)").alias("title"), F.lit("Drama").alias("genres")).distinct().write.parquet(
        f"{root}/movies.parquet"
    )
    train, _ = R.split_ratings(spark.read.parquet(f"{root}/ratings.parquet"))
    model = R.rating_estimator().setUserCol("userId").setItemCol("movieId").fit(train)
    model.save(R._model_dir(spark, root))
    return root, model


def scores_of(recs, owner: str, item: str) -> dict:
    """Score by owner and item of a model's own lists."""
    return {(r[owner], x[item]): x["rating"] for r in recs.collect() for x in r.recommendations}


def test_chosen_users_take_an_earlier_model(spark, earlier_model):
    root, model = earlier_model
    rows = R.recommendations_for_chosen_users(spark, root, users=[3, 4], k=30).collect()
    own = scores_of(model.recommendForAllUsers(30), "userId", "movieId")
    assert {(r.userId, r.movieId): r.score for r in rows} == pytest.approx({p: s for p, s in own.items() if p[0] in (3, 4)})


def test_titles_take_an_earlier_model(spark, earlier_model):
    root, model = earlier_model
    rows = R.recommendations_with_titles(spark, root, users=[5], k=30).collect()
    own = scores_of(model.recommendForAllUsers(30), "userId", "movieId")
    assert {(r.userId, r.movieId): r.score for r in rows} == pytest.approx({p: s for p, s in own.items() if p[0] == 5})
    assert {r.title for r in rows} == {"Made up (2000)"}


def test_top_movies_take_an_earlier_model(spark, earlier_model):
    root, model = earlier_model
    rows = R.top_movies_per_user(spark, root, k=30).collect()
    own = scores_of(model.recommendForAllUsers(30), "userId", "movieId")
    assert {(r.userId, r.movieId): r.score for r in rows} == pytest.approx(own)


def test_top_users_take_an_earlier_model(spark, earlier_model):
    root, model = earlier_model
    rows = R.top_users_per_movie(spark, root, k=40).collect()
    own = scores_of(model.recommendForAllItems(40), "movieId", "userId")
    assert {(r.movieId, r.userId): r.score for r in rows} == pytest.approx(own)


def run_together(spark, monkeypatch, root: str, query, times: int = 4) -> list[list]:
    """Rows of a query run several times at once over ratings made up for the test, every run with a fit of its own."""
    pairs = spark.range(40 * 30).select(
        F.expr("id div 30").alias("userId"),
        F.expr("5000000000 + id % 30").alias("movieId"),
        (F.lit(1.0) + F.expr("(id div 30) % 3") + F.expr("id % 30 % 2")).cast("double").alias("rating"),
        (F.lit(1_500_000_000) + F.col("id")).alias("timestamp"),
    )
    pairs.write.parquet(f"{root}/ratings.parquet")
    pairs.select("movieId", F.lit("Made up (2000)").alias("title"), F.lit("Drama").alias("genres")).distinct().write.parquet(
        f"{root}/movies.parquet"
    )
    all_started, estimator = Barrier(times, timeout=120), R.rating_estimator

    def fit_with_the_others():
        all_started.wait()
        return estimator()

    monkeypatch.setattr(R, "rating_estimator", fit_with_the_others)
    with ThreadPoolExecutor(times) as pool:
        found = list(pool.map(lambda _: query(spark, root).collect(), range(times)))
    # A later run takes a saved fit; a new one would wait for the others in vain.
    all_started.abort()
    return [*found, query(spark, root).collect()]


def test_titles_run_together(spark, monkeypatch, tmp_path):
    for rows in run_together(spark, monkeypatch, str(tmp_path), R.recommendations_with_titles):
        assert len(rows) == 5 * 5
        assert {r.title for r in rows} == {"Made up (2000)"}


def test_top_movies_run_together(spark, monkeypatch, tmp_path):
    for rows in run_together(spark, monkeypatch, str(tmp_path), R.top_movies_per_user):
        assert len({(r.userId, r["rank"]) for r in rows}) == len(rows) == 40 * 3


def test_top_users_run_together(spark, monkeypatch, tmp_path):
    for rows in run_together(spark, monkeypatch, str(tmp_path), R.top_users_per_movie):
        assert len({(r.movieId, r["rank"]) for r in rows}) == len(rows) == 30 * 3
