"""Ranked pages: global top-k and per-key top-k.

Global form: ``orderBy(...).limit(offset + limit)`` plans as
TakeOrderedAndProject, which keeps only the top rows in every task before one
small merge; the rank is then numbered over that bounded result.

Per-key form: ``row_number`` over ``partitionBy(key)`` with a ``rank <= n``
filter, which Spark plans as a WindowGroupLimit that also runs before the
shuffle, so a hot key ships at most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(keys: Sequence[str | Column]) -> list[Column]:
    out = []
    for k in keys:
        out.append(F.col(k).asc_nulls_last() if isinstance(k, str) else k)
    return out


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def top_page(df: DataFrame, order: Sequence[str | Column], limit: int, offset: int = 0,
             rank_col: str = "rank") -> DataFrame:
    """Rows offset+1 .. offset+limit of ``df`` in ``order``, numbered from offset+1.

    ``order`` must be total (end it with a key column) so pages are stable.
    """
    if limit <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    cols = _order(order)
    head = df.orderBy(*cols).limit(offset + limit)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))
    return ranked.filter(F.col(rank_col) > offset)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int,
                offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Positions offset+1 .. offset+limit within each key group, numbered by position."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter((F.col(rank_col) > offset) & (F.col(rank_col) <= offset + limit))


def counted_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, count, before, total): how often each number occurs in its group,
    how many of the group's rows have a smaller one, and how many rows the group has.

    No task sorts a whole group. Equal numbers are counted before the shuffle,
    the distinct ones fall into narrow ranges (about 1.6% wide), and only the
    numbers of one range are put in order; the rows of the ranges below are added up.
    """
    keys = list(keys)
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * 64)
    values = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("count")).withColumn("_band", band)
    below = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (values.groupBy(*keys, "_band").agg(F.sum("count").alias("_rows"))
             .withColumn("_below", F.coalesce(F.sum("_rows").over(below), F.lit(0)))
             .withColumn("total", F.sum("_rows").over(Window.partitionBy(*keys))).drop("_rows"))
    smaller = Window.partitionBy(*keys, "_band").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (values.join(bands, [*keys, "_band"])
            .withColumn("before", F.col("_below") + F.coalesce(F.sum("count").over(smaller), F.lit(0)))
            .select(*keys, value, "count", "before", "total"))
