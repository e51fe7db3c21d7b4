"""More queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from farelane.plans import payments as P
from farelane.plans import posts as PO
from farelane.plans import trips as T
from tests.oracle import assert_same

CASES = [
    (PO.window_distinct_posts, PO.WINDOW_DISTINCT_POSTS_SQL),
    (PO.trending_words_per_window, PO.TRENDING_WORDS_PER_WINDOW_SQL),
    (PO.trending_words_cumulative, PO.TRENDING_WORDS_CUMULATIVE_SQL),
    (PO.posts_matching_rules, PO.POSTS_MATCHING_RULES_SQL),
    (P.fraud_triage, P.FRAUD_TRIAGE_SQL),
    (P.legit_dispatch, P.LEGIT_DISPATCH_SQL),
    (T.first_trips_preview, T.FIRST_TRIPS_PREVIEW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)
