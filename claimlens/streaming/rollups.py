"""Streaming jobs that keep rollups current as payment lines arrive.

Lines are read with ``readStream`` and a fixed schema, in file order.

The national series and the provider summary are streaming aggregations in
update mode, so Spark's state store keeps the running totals and the
stream checkpoint makes each line count exactly once, across restarts:

* additive measures are summed per key as lines arrive;
* exact distinct counts come from streaming deduplication: the first line
  of each (month, npi) or (npi, code) pair contributes a 1, later ones 0,
  and the state store remembers the pairs already seen;
* there is no watermark, so a line for any earlier month, however late,
  still updates that month. The state is bounded by the number of distinct
  pairs, not by the number of lines.

Each micro-batch's changed rows (full totals for the months or providers it
touched) are upserted into a stored output table in ``foreachBatch``. The
table is written as a new version made from the newest version of an
*earlier* batch, so a batch re-run after a failure changes nothing twice. The
provider summary is stored in buckets of providers with a version each, and a
batch rewrites only the buckets of the providers it touches.

The quarantine stream validates each micro-batch and writes good and bad
lines into a folder of its own, overwritten if the batch is re-run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import MEASURES, measure_sums, sum_long
from claimlens.operators import quality, rollups
from claimlens.session import stored
from claimlens.sources import readers, sinks
from claimlens.sources.schemas import SPENDING_RAW

M3 = list(MEASURES)
BUCKETS = 64
BATCH_BYTES = 256 << 20


def batch_version(batch_id: int) -> str:
    """A version that sorts by creation time among those of batch builds, and names its micro-batch."""
    return f"{sinks.new_version()}-b{batch_id:012d}"


def batch_of_version() -> Column:
    """The micro-batch that wrote a committed version, null for batch builds."""
    return F.regexp_extract("version", r"-b([0-9]{12})\z", 1).try_cast("bigint")


def state_before(spark: SparkSession, root: str, name: str, batch_id: int) -> DataFrame | None:
    """The newest committed version of ``name`` written by an earlier micro-batch."""
    commits = sinks.committed_versions(spark, root)
    if commits is None:
        return None
    row = (commits.filter((F.col("table_name") == name) & (batch_of_version() < batch_id))
           .agg(F.max("version").alias("v")).first())
    if row is None or row["v"] is None:
        return None
    return spark.read.parquet(sinks.table_folder(root, name, row["v"]))


def read_lines_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payment lines as an unbounded stream of Parquet files.

    ``path`` is a folder in which every new file is a batch of lines, or a single
    file. A batch takes ``files_per_batch`` files or, without it, files of about
    ``BATCH_BYTES`` in all, since each batch has a fixed cost.
    """
    reader = spark.readStream.schema(SPENDING_RAW)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    folder, slash, name = path.rstrip("/").rpartition("/")
    # A stream takes a plain path for a folder. A pattern may match a single file as well.
    return reader.parquet(f"{folder}{slash}{{{name}}}")


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True, mode: str = "append"):
    """Start a query that hands every micro-batch to ``handler``."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _zeros() -> list:
    return [F.lit(0).cast("bigint").alias("total_beneficiaries"), F.lit(0).cast("bigint").alias("total_claims"),
            F.lit(0).cast("decimal(18,2)").alias("total_paid")]


def national_monthly_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregation per month: distinct billing providers and measure totals."""
    measures = lines.select("month", F.lit(0).alias("_first"), *M3)
    firsts = lines.dropDuplicates(["month", "npi"]).select("month", F.lit(1).alias("_first"), *_zeros())
    return (measures.unionByName(firsts).groupBy("month")
            .agg(sum_long("_first").alias("unique_providers"), *measure_sums()))


def provider_summary_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregation per billing NPI: first/last month, distinct codes, measure totals."""
    measures = lines.select("npi", "month", F.lit(0).alias("_first"), *M3)
    firsts = lines.dropDuplicates(["npi", "hcpcs_code"]).select(
        "npi", F.lit(None).cast("string").alias("month"), F.lit(1).alias("_first"), *_zeros())
    return (measures.unionByName(firsts).groupBy("npi")
            .agg(*rollups.month_span(), sum_long("_first").alias("unique_procedures"), *measure_sums()))


def upsert_handler(root: str, name: str, keys: list[str], columns: list[str]) -> Callable[[DataFrame, int], None]:
    """Merge a batch's changed rows into the stored table ``name`` by ``keys``."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        fresh = changed.select(*columns)
        old = state_before(spark, root, name, batch_id)
        merged = fresh if old is None else old.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)
        sinks.write_table(merged, root, name, tuple(keys), batch_version(batch_id))

    return handle


def _newest_buckets(commits: DataFrame | None, name: str) -> dict[int, str]:
    """The newest version of every bucket of ``name`` in a commit log."""
    if commits is None:
        return {}
    bucket = F.regexp_extract("table_name", rf"\A{name}/bucket=([0-9]+)\z", 1).try_cast("int")
    newest = commits.select(bucket.alias("bucket"), "version").filter("bucket is not null").groupBy("bucket").agg(F.max("version").alias("v"))
    return {r["bucket"]: r["v"] for r in newest.collect()}


def _bucket_folders(root: str, name: str, versions: dict[int, str]) -> list[str]:
    return [f"{sinks.table_folder(root, name, v)}/bucket={b}" for b, v in sorted(versions.items())]


def bucket_upsert_handler(root: str, name: str, keys: list[str], columns: list[str]) -> Callable[[DataFrame, int], None]:
    """Merge a batch's changed rows into ``name`` by ``keys``, rewriting only the buckets these rows fall in."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("bucket")
        fresh = stored(changed.select(*columns, bucket), "changed-rows")
        touched = {r["bucket"] for r in fresh.select("bucket").distinct().collect()}
        if not touched:
            return
        commits = sinks.committed_versions(spark, root)
        before = _newest_buckets(None if commits is None else commits.filter(batch_of_version() < batch_id), name)
        merged = fresh
        if folders := _bucket_folders(root, name, {b: v for b, v in before.items() if b in touched}):
            old = spark.read.parquet(*folders).select(*columns, bucket)
            same = [old[k].eqNullSafe(fresh[k]) for k in keys]
            merged = old.join(fresh, same, "left_anti").unionByName(fresh)
        version = batch_version(batch_id)
        path = sinks.table_folder(root, name, version)
        (merged.repartitionByRange("bucket", *keys).sortWithinPartitions("bucket", *keys)
         .write.mode("overwrite").partitionBy("bucket").parquet(path))
        counts = spark.read.parquet(path).groupBy("bucket").count().collect()
        sinks.commit(spark, root, [(f"{name}/bucket={r['bucket']}", version, r["count"]) for r in counts])

    return handle


def read_buckets(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest rows of a table stored in buckets, or None before its first batch."""
    folders = _bucket_folders(root, name, _newest_buckets(sinks.committed_versions(spark, root), name))
    return spark.read.parquet(*folders) if folders else None


NATIONAL_COLUMNS = ["month", "unique_providers", *M3]
NATIONAL_SCHEMA = "month string, unique_providers bigint, total_beneficiaries bigint, total_claims bigint, total_paid decimal(18,2)"
VALIDATED_SCHEMA = ("npi string, servicing_npi string, hcpcs_code string, month string, total_beneficiaries bigint, total_claims bigint, "
                    "total_paid decimal(18,2), reason string, status string, batch bigint")
SUMMARY_COLUMNS = ["npi", "first_month", "last_month", "unique_procedures", *M3]


def quarantine_handler(root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = quality.with_validation(quality.spending_as_given(batch))
        status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
        # One folder per batch, overwritten if the batch is re-run: no line twice.
        path = f"{root.rstrip('/')}/validated_lines/batch={batch_id:012d}"
        validated.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)

    return handle


def stream_national_monthly(spark: SparkSession, source: str, root: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Consume every available line file and return the maintained national series."""
    lines = readers.clean_spending(read_lines_stream(spark, source, files_per_batch))
    q = run_batches(national_monthly_updates(lines), upsert_handler(root, "national_monthly", ["month"], NATIONAL_COLUMNS),
                    checkpoint, mode="update")
    q.awaitTermination()
    months = sinks.read_table(spark, root, "national_monthly")
    return months.select(*NATIONAL_COLUMNS) if months is not None else spark.createDataFrame([], NATIONAL_SCHEMA)


def stream_provider_summary(spark: SparkSession, source: str, root: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Consume every available line file and return the maintained provider summary."""
    lines = readers.clean_spending(read_lines_stream(spark, source, files_per_batch))
    updates = provider_summary_updates(lines).select(*SUMMARY_COLUMNS)
    q = run_batches(updates, bucket_upsert_handler(root, "streamed_summary", ["npi"], SUMMARY_COLUMNS), checkpoint, mode="update")
    q.awaitTermination()
    summary = read_buckets(spark, root, "streamed_summary")
    return summary if summary is not None else spark.createDataFrame([], updates.schema)


def stream_spending_quarantine(spark: SparkSession, source: str, root: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    q = run_batches(read_lines_stream(spark, source, files_per_batch), quarantine_handler(root), checkpoint)
    q.awaitTermination()
    return quarantined_lines(spark, root)


def _validated(spark: SparkSession, root: str) -> DataFrame:
    """All validated lines; no rows before the first batch."""
    try:
        return spark.read.schema(VALIDATED_SCHEMA).parquet(f"{root.rstrip('/')}/validated_lines")
    except AnalysisException:
        return spark.createDataFrame([], VALIDATED_SCHEMA)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return (_validated(spark, root).filter(F.col("status") == "quarantine")
            .select("npi", "servicing_npi", "hcpcs_code", "month", "total_beneficiaries", "total_claims",
                    "total_paid", "reason"))


def passed_lines(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).filter(F.col("status") == "clean").drop("reason", "status", "batch")


# Once the whole table has been consumed, each stream's output equals the
# batch query over all lines; these are the reference statements of those.
STREAM_NATIONAL_MONTHLY_SQL = rollups.NATIONAL_MONTHLY_SQL
STREAM_PROVIDER_SUMMARY_SQL = rollups.PROVIDER_SUMMARY_SQL
STREAM_SPENDING_QUARANTINE_SQL = quality.VALIDATE_SPENDING_FILE_SQL
