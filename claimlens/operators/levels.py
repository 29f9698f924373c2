"""The months in which a provider's monthly paid moves to a new level.

A series is cut so that the squared differences from each level's mean, plus a
penalty per cut, add up to the least. Running sums give the squared difference
of any stretch at once, and the best cuts up to each month follow from those up
to the months before it. Series of equal length are worked out together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_MONTHS = 3
PENALTY = 3.0

LEVEL = pa.struct([("start", pa.int32()), ("months", pa.int32()), ("mean_paid", pa.float64())])


def level_starts(series: np.ndarray, least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[list[int]]:
    """First months of the levels of each row of ``series``, all equally long."""
    count, length = series.shape
    if length < 2 * least:
        return [[0]] * count
    # Around their first value, the sums of a flat series are exactly 0.
    values = series - series[:, :1]
    sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(values * values, axis=1), ((0, 0), (1, 0)))
    # A trace of the total breaks ties in favour of fewer cuts.
    per_cut = penalty * np.log(length) * (np.diff(series, axis=1) ** 2).mean(axis=1) / 2 + 1e-11 * squares[:, -1]
    cost = np.full((count, length + 1), np.inf)
    cost[:, 0] = -per_cut
    last = np.zeros((count, length + 1), np.int64)
    for end in range(least, length + 1):
        start = np.arange(0, end - least + 1)
        size = end - start
        level = squares[:, [end]] - squares[:, start] - (sums[:, [end]] - sums[:, start]) ** 2 / size
        total = cost[:, start] + np.maximum(level, 0) + per_cut[:, None]
        last[:, end] = total.argmin(axis=1)
        cost[:, end] = np.take_along_axis(total, last[:, [end]], 1)[:, 0]
    out = []
    for row in last:
        starts, end = [], length
        while end > 0:
            end = int(row[end])
            starts.append(end)
        out.append(starts[::-1])
    return out


def _levels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sizes = np.diff(batch.offsets.to_numpy())
        values, offsets = batch.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes))
        found: list = [None] * len(batch)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            series = values[offsets[rows][:, None] + np.arange(size)]
            for row, own, starts in zip(rows, series, level_starts(series)):
                found[row] = [{"start": a, "months": b - a, "mean_paid": float(own[a:b].mean())} for a, b in zip(starts, [*starts[1:], int(size)])]
        yield pa.array(found, pa.list_(LEVEL))


def billing_level_shifts(provider_monthly: DataFrame) -> DataFrame:
    """Per provider and level: its months, mean paid and the change from the level before.

    A series has a value for every month that occurs in the table from the
    provider's first to its last, 0 where it has no line. Levels last at least
    three months; a shorter series is one level. Doubling all amounts moves no cut.
    """
    # Months are few, so their order is a short array that every row looks up.
    months = provider_monthly.agg(F.sort_array(F.collect_set("month"))).scalar()
    paid = (provider_monthly.groupBy("npi").agg(F.map_from_entries(F.collect_list(F.struct("month", F.col("total_paid").cast("double")))).alias("paid"))
            .withColumn("all_months", months))
    first, last = F.array_min(F.map_keys("paid")), F.array_max(F.map_keys("paid"))
    series = paid.withColumn("months", F.filter("all_months", lambda m: (m >= first) & (m <= last))).select(
        "npi", "months", F.transform("months", lambda m: F.coalesce(F.col("paid")[m], F.lit(0.0))).alias("values"))
    cut = F.arrow_udf(_levels, "array<struct<start: int, months: int, mean_paid: double>>")
    levels = series.select("npi", F.col("months").alias("own"), F.posexplode(cut("values")).alias("level", "found"))
    before = F.lag("found.mean_paid").over(Window.partitionBy("npi").orderBy("level"))
    return levels.select(
        "npi", (F.col("level") + 1).alias("level"), F.element_at("own", F.col("found.start") + 1).alias("first_month"),
        F.element_at("own", F.col("found.start") + F.col("found.months")).alias("last_month"), F.col("found.months").alias("months"),
        F.col("found.mean_paid").alias("mean_paid"), (F.col("found.mean_paid") - before).alias("change"))
