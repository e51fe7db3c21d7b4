"""Price windows, running totals and keyed streaming state."""

from __future__ import annotations

from datetime import datetime

import pytest

from farelane.plans import prices as PR
from farelane.operators.running import running_sum, running_sum_with_reset
from tests.oracle import assert_same

CASES = [
    (PR.tumbling_price_sums, PR.TUMBLING_PRICE_SUMS_SQL),
    (PR.sliding_price_sums, PR.SLIDING_PRICE_SUMS_SQL),
    (PR.session_price_sums, PR.SESSION_PRICE_SUMS_SQL),
    (PR.running_price_totals, PR.RUNNING_PRICE_TOTALS_SQL),
    (PR.expiring_running_totals, PR.EXPIRING_RUNNING_TOTALS_SQL),
    (PR.stream_running_price_totals, PR.RUNNING_PRICE_TOTALS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def _ticks(spark, rows):
    return spark.createDataFrame(
        [(datetime(2021, 1, 1, 0, 0, s, ms * 1000), n, p) for s, ms, n, p in rows],
        "ts timestamp, name string, price float",
    )


def test_running_sums_cross_chunks(spark):
    from pyspark.sql import functions as F

    rows = [(s, 0, "Alice", float(s)) for s in range(0, 50, 3)] + [(1, 0, "Bob", 1.0), (1, 0, "Bob", 1.0)]
    df = _ticks(spark, rows)
    # Ten-second chunks so the sums cross several chunk borders.
    chunk = F.floor(F.unix_seconds("ts") / 10)
    got = sorted((r.name, r.ts.second, r.t) for r in running_sum(df, ["name"], ["ts", "price"], "price", "t", chunk).collect())
    want, acc = [], {}
    for s, _, n, p in sorted(rows, key=lambda r: (r[2], r[0])):
        acc[n] = acc.get(n, 0.0) + p
        want.append((n, s, acc[n]))
    assert got == sorted(want)


def test_reset_after_gap(spark):
    from pyspark.sql import functions as F

    # Seconds 0, 1 (exactly the gap: continues), 3 (restart), 4, 10 (restart), 10.5.
    rows = [(0, 0, "a", 1.0), (1, 0, "a", 2.0), (3, 0, "a", 4.0), (4, 0, "a", 8.0), (10, 0, "a", 16.0), (10, 500, "a", 32.0)]
    df = _ticks(spark, rows)
    chunk = F.floor(F.unix_seconds("ts") / 3)
    out = running_sum_with_reset(df, ["name"], ["ts", "price"], "ts", "price", 1.0, "t", chunk)
    got = [r.t for r in out.orderBy("ts").collect()]
    assert got == [1.0, 3.0, 4.0, 12.0, 16.0, 48.0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streaming_expiring_totals_match_batch(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(PR.stream_expiring_running_totals(spark, root), root, PR.EXPIRING_RUNNING_TOTALS_SQL)


def test_late_ticks_take_their_place_whichever_trigger_brings_them(spark, tmp_path):
    # A tick that closes the gap between two others comes a file later; then a long spell passes.
    arrivals = [
        [(1, 0, "a", 1.0), (2, 500, "a", 4.0), (2, 0, "b", 8.0)],
        [(1, 800, "a", 2.0), (4, 0, "b", 16.0)],
        [(20, 0, "a", 32.0), (20, 0, "b", 64.0)],
        [(20, 700, "a", 128.0), (19, 500, "a", 256.0)],
    ]
    root = str(tmp_path / "tables")
    whole = [t for rows in arrivals for t in rows]
    runs = []
    for rows in arrivals:  # started again on the same folder after every file
        _ticks(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/price_ticks.parquet")
        runs.append(PR.stream_expiring_running_totals(spark, root, folder=str(tmp_path / "restarted"), max_files=1))
    at_once = PR.stream_expiring_running_totals(spark, root, folder=str(tmp_path / "at_once"))
    want = sorted(map(tuple, PR.expiring_running_totals(spark, root).collect()))
    assert len(want) == len(whole)
    assert sorted(map(tuple, runs[-1].collect())) == want
    assert sorted(map(tuple, at_once.collect())) == want
