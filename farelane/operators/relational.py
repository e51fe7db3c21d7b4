"""Relational building blocks: ranking, top-k, ties and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a dense 1..k rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so nothing close to the whole
    table reaches a single task; the rank is then numbered over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


_ROW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row 1..n by ``order`` without gathering the table in one task.

    The sort range-partitions the rows; each row's id holds its partition
    and its position inside it. After a checkpoint fixes the ids, a table
    of per-partition counts (one row per partition) gives each partition's
    offset, and the rank is offset + position + 1.
    """
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    position = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(rank_col, (F.col("_offset") + position + 1).cast("int"))
        .drop("_id", "_part", "_n", "_offset")
    )


def ranked_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def rows_with_top_value(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the column's maximum (all ties kept).

    The maximum is one scalar computed by a global aggregate and joined back
    as a one-row broadcast, so no window collects the table in one task.
    """
    top = df.agg(F.max(value).alias("__top"))
    return df.join(F.broadcast(top), F.col(value) == F.col("__top"), "inner").drop("__top")


def order_by_list(col: str, order: Sequence[str]) -> Column:
    """Sort key placing ``col`` values in the given custom order (others last)."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))


def column_profile(
    df: DataFrame, columns: Sequence[str], extra: dict[str, Column] | None = None
) -> DataFrame:
    """Count, mean, sample deviation, min and max of numeric columns as typed rows.

    One pass over ``df`` computes every statistic (plus any ``extra`` table-wide
    aggregates, repeated on every row), and the single result row is then
    turned into one row per column (unlike ``describe``, which returns strings).
    """
    extra = extra or {}
    aggs = [agg.alias(f"__extra_{name}") for name, agg in extra.items()]
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("non_null_count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__sd").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                *[F.col(f"__extra_{name}").alias(name) for name in extra],
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))
