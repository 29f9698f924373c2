"""Screen arriving payment lines against the exclusion list.

Lines billed or served by a provider who is barred in the line's month are held;
all others are passed on. Each micro-batch writes both into a folder of its own,
overwritten if the batch runs again, so every line is in exactly one of the two
tables, once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import exclusions as excl_ops
from claimlens.sources import readers
from claimlens.sources.sql_inputs import with_inputs
from claimlens.streaming.rollups import read_lines_stream, run_batches

SCREENED_SCHEMA = ("npi string, servicing_npi string, hcpcs_code string, month string, total_beneficiaries bigint, "
                   "total_claims bigint, total_paid decimal(18,2), billing_excluded boolean, "
                   "servicing_excluded boolean, status string, batch bigint")


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/screened_lines"


def screening_handler(root: str, exclusions: DataFrame) -> Callable[[DataFrame, int], None]:
    periods = excl_ops.barred_periods(exclusions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        screened = excl_ops.with_barred_flags(readers.clean_spending(batch), periods)
        held = F.col("billing_excluded") | F.col("servicing_excluded")
        (screened.withColumn("status", F.when(held, "held").otherwise("passed"))
         .write.mode("overwrite").partitionBy("status").parquet(f"{_folder(root)}/batch={batch_id}"))

    return handle


def _screened(spark: SparkSession, root: str, status: str) -> DataFrame:
    lines = spark.read.schema(SCREENED_SCHEMA).parquet(_folder(root))
    return lines.filter(F.col("status") == status).drop("status", "batch")


def held_lines(spark: SparkSession, root: str) -> DataFrame:
    return _screened(spark, root, "held")


def passed_lines(spark: SparkSession, root: str) -> DataFrame:
    return _screened(spark, root, "passed").drop("billing_excluded", "servicing_excluded")


def stream_exclusion_screen(spark: SparkSession, source: str, exclusions: DataFrame, root: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Screen every available line file; returns the held lines."""
    stream = read_lines_stream(spark, source, files_per_batch)
    run_batches(stream, screening_handler(root, exclusions), checkpoint).awaitTermination()
    return held_lines(spark, root)


# Once the whole table has been consumed, the held lines are these (DuckDB).
STREAM_EXCLUSION_SCREEN_SQL = with_inputs(["lines", "excl"], """
dated AS (SELECT npi, strftime(CASE WHEN regexp_full_match(excldate, '[0-9]{8}') THEN try_strptime(excldate, '%Y%m%d') END, '%Y-%m') AS since,
       strftime(CASE WHEN regexp_full_match(reindate, '[0-9]{8}') THEN try_strptime(reindate, '%Y%m%d') END, '%Y-%m') AS until
       FROM excl),
months AS (SELECT DISTINCT month FROM lines),
barred AS (SELECT DISTINCT d.npi, m.month FROM dated d JOIN months m
           ON d.since <= m.month AND (d.until IS NULL OR d.until > m.month))""", """
SELECT l.npi, l.servicing_npi, l.hcpcs_code, l.month, l.total_beneficiaries, l.total_claims, l.total_paid,
       b.npi IS NOT NULL AS billing_excluded, s.npi IS NOT NULL AS servicing_excluded
FROM lines l LEFT JOIN barred b ON b.npi = l.npi AND b.month = l.month
LEFT JOIN barred s ON s.npi = l.servicing_npi AND s.month = l.month
WHERE b.npi IS NOT NULL OR s.npi IS NOT NULL""")
