"""Listed companies and earnings: filters, joins, scalar comparisons, rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions import digits_to_long, ratio
from farelane.operators.relational import global_rank
from farelane.sources.tables import read_table


def stocks_name_pattern(
    spark: SparkSession, root: str, country_pattern: str = "U%", name_exclude: str | None = "%e%"
) -> DataFrame:
    """Stocks whose country is LIKE one pattern and whose name is NOT LIKE another."""
    stocks = read_table(spark, root, "stocks")
    cond = F.col("country").like(country_pattern)
    if name_exclude is not None:
        cond = cond & ~F.col("name").like(name_exclude)
    return stocks.where(cond).select("name", "price")


def stocks_price_between(spark: SparkSession, root: str, lo: int = 1000, hi: int = 10000) -> DataFrame:
    """Stocks priced within ``[lo, hi]``, both ends included."""
    return read_table(spark, root, "stocks").where(F.col("price").between(lo, hi)).select("name", "price")


def stocks_country_summary(
    spark: SparkSession, root: str, countries: Sequence[str] = ("Korea",)
) -> DataFrame:
    """Sum, mean and counts of prices over the listed countries (currencies added as plain numbers)."""
    return (
        read_table(spark, root, "stocks")
        .where(F.col("country").isin(list(countries)))
        .agg(
            F.sum("price").alias("price_sum"),
            F.avg("price").alias("price_mean"),
            F.count("price").alias("price_count"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def stocks_above_reference_price(
    spark: SparkSession, root: str, ref_name: str | None = None, currency: str = "USD", op: str = ">"
) -> DataFrame:
    """Stocks in ``currency`` priced above (or at least at) a named company's price.

    The reference price is one scalar; it is joined back as a broadcast
    one-row side, so a missing reference name yields no rows. Without
    ``ref_name`` the alphabetically first listed company is the reference.
    """
    if op not in (">", ">="):
        raise ValueError("op must be '>' or '>='")
    stocks = read_table(spark, root, "stocks")
    if ref_name is None:
        ref = stocks.orderBy("name").limit(1).select(F.col("price").alias("_ref_price"))
    else:
        ref = stocks.where(F.col("name") == ref_name).select(F.col("price").alias("_ref_price"))
    cond = F.col("price") > F.col("_ref_price") if op == ">" else F.col("price") >= F.col("_ref_price")
    return (
        stocks.where(F.col("currency") == currency)
        .join(F.broadcast(ref), cond, "inner")
        .select("name", "price", "currency")
    )


def stock_earnings_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every stock with its same-named earnings rows, padded with nulls when there are none."""
    stocks = read_table(spark, root, "stocks")
    earnings = read_table(spark, root, "earnings").select(
        F.col("name").alias("_e_name"), "eps", F.col("currency").alias("eps_currency")
    )
    return stocks.join(earnings, stocks.name == earnings._e_name, "left").select(
        "name", "ticker", "price", "eps", "eps_currency"
    )


def price_earnings_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Price over earnings per share for exactly matching names; null for zero or missing eps."""
    stocks = read_table(spark, root, "stocks")
    earnings = read_table(spark, root, "earnings").select(F.col("name").alias("_e_name"), "eps")
    return stocks.join(earnings, stocks.name == earnings._e_name, "inner").select(
        "name", "price", "eps", ratio("price", "eps").alias("pe")
    )


def stocks_ranked(spark: SparkSession, root: str, order_by: str = "price") -> DataFrame:
    """All stocks ranked by price ascending or by name length descending, ties by name."""
    stocks = read_table(spark, root, "stocks").withColumn("name_length", F.length("name"))
    if order_by == "price":
        order = [F.col("price").asc(), F.col("name").asc()]
    elif order_by == "name_length":
        order = [F.col("name_length").desc(), F.col("name").asc()]
    else:
        raise ValueError("order_by must be 'price' or 'name_length'")
    return global_rank(stocks, order).select("rank", "name", "price", "name_length")


def ticker_number(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's ASCII digits read as a number (0 when there are none)."""
    return read_table(spark, root, "stocks").select(
        "name", "ticker", digits_to_long("ticker").alias("ticker_number")
    )


# ------------------------------------------------------------- oracle SQL

STOCKS_NAME_PATTERN_SQL = """
SELECT name, price FROM stocks WHERE country LIKE 'U%' AND name NOT LIKE '%e%'
"""

STOCKS_PRICE_BETWEEN_SQL = """
SELECT name, price FROM stocks WHERE price BETWEEN 1000 AND 10000
"""

STOCKS_COUNTRY_SUMMARY_SQL = """
SELECT CAST(sum(price) AS BIGINT) AS price_sum, avg(price) AS price_mean,
       count(price) AS price_count, count(*) AS rows
FROM stocks WHERE country IN ('Korea')
"""

STOCKS_ABOVE_REFERENCE_PRICE_SQL = """
SELECT s.name, s.price, s.currency
FROM stocks s JOIN (SELECT price AS ref FROM stocks ORDER BY name LIMIT 1) r ON s.price > r.ref
WHERE s.currency = 'USD'
"""

STOCK_EARNINGS_LEFT_JOIN_SQL = """
SELECT s.name, s.ticker, s.price, e.eps, e.currency AS eps_currency
FROM stocks s LEFT JOIN earnings e ON s.name = e.name
"""

PRICE_EARNINGS_RATIO_SQL = """
SELECT s.name, s.price, e.eps,
       CASE WHEN e.eps = 0 THEN NULL ELSE s.price / CAST(e.eps AS DOUBLE) END AS pe
FROM stocks s JOIN earnings e ON s.name = e.name
"""

STOCKS_RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price, name) AS INTEGER) AS rank, name, price,
       CAST(length(name) AS INTEGER) AS name_length
FROM stocks
"""

TICKER_NUMBER_SQL = """
SELECT name, ticker,
       CASE WHEN ticker IS NULL THEN NULL
            WHEN ltrim(regexp_replace(ticker, '[^0-9]', '', 'g'), '0') = '' THEN 0
            ELSE TRY_CAST(ltrim(regexp_replace(ticker, '[^0-9]', '', 'g'), '0') AS BIGINT) END
       AS ticker_number
FROM stocks
"""
