"""Stored tables: versioned writes with an append-only commit log.

Each write of table ``name`` goes to a new folder ``<root>/<name>/v=<version>``.
Only after Spark has committed that folder is a row (name, version,
row_count) appended to ``<root>/_commits``. Readers take the newest committed
version, so they never see a half-written table, and a job stopped at any
point leaves at most an uncommitted folder that no reader picks up. A rerun
writes a new version; the logical table is replaced as a whole. Tables
committed together appear together: ``current_versions`` reads the log once.
A row without a count withdraws a table that a newer run no longer has.

This works the same on a local disk, HDFS or an object store because it needs
neither renames nor deletes. Superseded versions are left in place for a
retention job to remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_folder(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


COMMIT_SCHEMA = "table_name string, version string, row_count bigint"


def laid_out(df: DataFrame, keys: Sequence[str] | None, single_file: bool = False) -> DataFrame:
    """Lay a table out by its lookup keys, so Parquet min/max statistics let a
    lookup by key skip most row groups and files.

    Large tables are range-partitioned on the keys; tables whose size is
    bounded by a small key space (months, states, codes) go to one sorted
    file, which skips the range partitioner's sampling pass.
    """
    if not keys:
        return df.repartition(1) if single_file else df
    if single_file:
        return df.repartition(1).sortWithinPartitions(*keys)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_version(df: DataFrame, root: str, name: str, version: str, keys: Sequence[str] | None = None,
                  single_file: bool = False) -> tuple[str, int]:
    """Write ``df`` as version ``version`` of ``name`` without committing it; return (path, rows)."""
    path = table_folder(root, name, version)
    laid_out(df, keys, single_file).write.mode("overwrite").option("compression", "zstd").parquet(path)
    # Counting a written Parquet table reads only its footers.
    return path, df.sparkSession.read.parquet(path).count()


def commit(spark: SparkSession, root: str, entries: Sequence[tuple[str, str, int | None]]) -> None:
    """Make written versions visible: append (table_name, version, row_count) rows to the log.

    The rows go into one file, so they become visible at the same moment."""
    if entries:
        (spark.createDataFrame(list(entries), COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}"))


def write_table(df: DataFrame, root: str, name: str, keys: Sequence[str] | None = None,
                version: str | None = None, single_file: bool = False) -> tuple[str, int]:
    """Write ``df`` as a new version of ``name`` and commit it; return (path, row_count)."""
    version = version or new_version()
    path, rows = write_version(df, root, name, version, keys, single_file)
    commit(df.sparkSession, root, [(name, version, rows)])
    return path, rows


def committed_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest committed version of every table that has not been withdrawn."""
    commits = committed_versions(spark, root)
    if commits is None:
        return {}
    newest = commits.groupBy("table_name").agg(F.max(F.struct("version", "row_count")).alias("last"))
    return {r["table_name"]: r["last"]["version"] for r in newest.collect() if r["last"]["row_count"] is not None}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest committed version of ``name`` under ``root``, or None."""
    version = current_versions(spark, root).get(name)
    if version is None:
        return None
    return spark.read.parquet(table_folder(root, name, version))
