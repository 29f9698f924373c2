"""Frame-level helpers that keep plans join-free where a join is not needed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames are stacked (each row filling only its own columns) and folded
    with ``first(ignorenulls)``, which needs neither a join nor a shuffle of
    more than one row per frame.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def attach_total(df: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Add a one-row, one-column aggregate to every row of ``df``.

    The aggregate is a scalar subquery: it runs once and its value is used as
    a constant, with no join.
    """
    return df.withColumn(name, total.select(total.columns[0]).scalar())
