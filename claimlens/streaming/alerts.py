"""Alerts for providers whose yearly paid has grown past a threshold, raised as lines arrive.

Every line adds to its provider's year and, as the year before, to the next one.
The stream keeps both sums per provider and year, so a batch yields the new sums
of exactly the pairs that it touches. Each batch writes these into a folder of
its own, with ``raised`` or ``withdrawn`` where the alert's state differs from
the one after the batch before. A batch that runs again after a stop overwrites
its folder and looks only at earlier ones, so nothing is logged twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import ratio, sum_money, year_of_month
from claimlens.sources import readers
from claimlens.sources.sql_inputs import with_inputs
from claimlens.streaming.rollups import read_lines_stream, run_batches

MIN_GROWTH = 3.0
MIN_PRIOR, MIN_CURRENT = 10_000, 50_000

STATES_SCHEMA = ("npi string, year int, prior_paid decimal(18,2), total_paid decimal(18,2), growth double, stands boolean, "
                 "event string, batch bigint")


def yearly_pairs(lines: DataFrame) -> DataFrame:
    """(npi, year, prior_paid, total_paid): paid of each year and of the year before; null without lines."""
    year, none = year_of_month("month"), F.lit(None).cast("decimal(18,2)")
    sides = F.array(F.struct(year.alias("year"), none.alias("prior"), F.col("total_paid").alias("paid")),
                    F.struct((year + 1).alias("year"), F.col("total_paid").alias("prior"), none.alias("paid")))
    return (lines.filter(year.isNotNull()).select("npi", F.inline(sides)).groupBy("npi", "year")
            .agg(sum_money("prior").alias("prior_paid"), sum_money("paid").alias("total_paid")))


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/growth_alerts"


def _states(spark: SparkSession, root: str) -> DataFrame:
    """All states of alerts, by batch; no rows before the first batch."""
    try:
        return spark.read.schema(STATES_SCHEMA).parquet(_folder(root))
    except AnalysisException:
        return spark.createDataFrame([], STATES_SCHEMA)


def _latest(states: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("prior_paid", "total_paid", "growth", "stands"), "batch")
    return states.groupBy("npi", "year").agg(newest.alias("state")).select("npi", "year", "state.*")


def alert_handler(root: str, min_growth: float) -> Callable[[DataFrame, int], None]:
    def handle(changed: DataFrame, batch_id: int) -> None:
        growth = ratio("total_paid", "prior_paid")
        stands = (F.col("prior_paid") > MIN_PRIOR) & (F.col("total_paid") > MIN_CURRENT) & (growth >= min_growth)
        now = changed.withColumns({"growth": growth, "stands": F.coalesce(stands, F.lit(False))})
        earlier = _latest(_states(changed.sparkSession, root).filter(F.col("batch") < batch_id))
        stood = F.coalesce("stood", F.lit(False))
        event = F.when(F.col("stands") & ~stood, "raised").when(~F.col("stands") & stood, "withdrawn")
        (now.join(earlier.select("npi", "year", F.col("stands").alias("stood")), ["npi", "year"], "left")
         .withColumn("event", event).filter(F.col("stands") | stood).drop("stood")
         .write.mode("overwrite").parquet(f"{_folder(root)}/batch={batch_id}"))

    return handle


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Each alert raised or withdrawn, with the batch that did so."""
    return _states(spark, root).filter("event is not null").select("batch", "event", "npi", "year", "prior_paid", "total_paid", "growth")


def standing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand after all batches so far."""
    return _latest(_states(spark, root)).filter("stands").select("npi", "year", "prior_paid", "total_paid", "growth")


def growth_alerts_stream(spark: SparkSession, source: str, root: str, checkpoint: str, min_growth: float = MIN_GROWTH,
                         files_per_batch: int | None = None) -> DataFrame:
    """Consume every available line file; returns the alerts that then stand.

    The result depends neither on the order of lines nor on batches or restarts.
    """
    lines = readers.clean_spending(read_lines_stream(spark, source, files_per_batch))
    run_batches(yearly_pairs(lines), alert_handler(root, min_growth), checkpoint, mode="update").awaitTermination()
    return standing_alerts(spark, root)


GROWTH_ALERTS_STREAM_SQL = with_inputs(["lines"], """
yearly AS (SELECT npi, TRY_CAST(substr(month, 1, 4) AS INTEGER) AS year, CAST(sum(total_paid) AS DECIMAL(18,2)) AS paid
           FROM lines GROUP BY 1, 2)""", f"""
SELECT c.npi, c.year, p.paid AS prior_paid, c.paid AS total_paid, CAST(c.paid AS DOUBLE) / CAST(p.paid AS DOUBLE) AS growth
FROM yearly c JOIN yearly p ON p.npi = c.npi AND p.year = c.year - 1
WHERE p.paid > {MIN_PRIOR} AND c.paid > {MIN_CURRENT} AND CAST(c.paid AS DOUBLE) / CAST(p.paid AS DOUBLE) >= {MIN_GROWTH}""")
