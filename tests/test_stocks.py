"""Stock and earnings queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.functions import digits_to_long
from farelane.plans import stocks as S
from tests.oracle import assert_same

CASES = [
    (S.stocks_name_pattern, S.STOCKS_NAME_PATTERN_SQL),
    (S.stocks_price_between, S.STOCKS_PRICE_BETWEEN_SQL),
    (S.stocks_country_summary, S.STOCKS_COUNTRY_SUMMARY_SQL),
    (S.stocks_above_reference_price, S.STOCKS_ABOVE_REFERENCE_PRICE_SQL),
    (S.stock_earnings_left_join, S.STOCK_EARNINGS_LEFT_JOIN_SQL),
    (S.price_earnings_ratio, S.PRICE_EARNINGS_RATIO_SQL),
    (S.stocks_ranked, S.STOCKS_RANKED_SQL),
    (S.ticker_number, S.TICKER_NUMBER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def test_price_between_splits(spark, sf01):
    whole = {r.name for r in S.stocks_price_between(spark, sf01, 1000, 10000).collect()}
    lo = {r.name for r in S.stocks_price_between(spark, sf01, 1000, 5000).collect()}
    hi = {r.name for r in S.stocks_price_between(spark, sf01, 5000, 10000).collect()}
    assert whole == lo | hi


def test_unknown_reference_name_gives_no_rows(spark, sf01):
    assert S.stocks_above_reference_price(spark, sf01, ref_name="no such company").count() == 0


def test_ranked_by_name_length(spark, sf01):
    rows = S.stocks_ranked(spark, sf01, order_by="name_length").collect()
    keys = [(-r.name_length, r.name) for r in rows]
    assert keys == sorted(keys) and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_digits_to_long_edges(spark):
    # Ticker texts made up for the test, including signs, points and Arabic-Indic digits.
    df = spark.createDataFrame(
        [("005930",), ("-1.5",), ("abc",), (None,), ("99999999999999999999",), ("١٢3",), ("$1,023",)],
        "t string",
    )
    got = [r[0] for r in df.select(digits_to_long("t")).collect()]
    assert got == [5930, 15, 0, None, None, 3, 1023]


def test_country_summary_two_countries(spark, sf01):
    row = S.stocks_country_summary(spark, sf01, countries=["Korea", "USA"]).first()
    stocks = spark.read.parquet(f"{sf01}/stocks.parquet")
    assert row.rows == stocks.where(F.col("country").isin("Korea", "USA")).count()
