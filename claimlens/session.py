"""Spark session settings and the shared scratch folder.

Production clusters bring their own session; ``build_session`` is for local
runs and tests. ``checkpoint_root`` reads ``spark.checkpoint.dir`` from the
session, so lineage cuts and mart builds land in the folder the cluster
shares, and only sets one when the session has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings that matter for these jobs at any scale: adaptive execution
# re-plans joins from runtime sizes (a join side becomes a broadcast only when
# it is measured below the threshold), splits skewed shuffle partitions and
# coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "claimlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20,
               shuffle_fraction: float = 0.25) -> dict[str, str]:
    """Shuffle and scan settings sized to the input and the cluster.

    Scan splits aim at about ``target_partition_bytes``. The largest shuffle
    (the line-level rollup, after map-side combining and column pruning) is
    taken as ``shuffle_fraction`` of the input, and shuffle partitions aim at
    the same size, so a task's share fits in executor memory with room to
    spill; at least two tasks per core keep every core busy. Adaptive
    execution then coalesces small partitions and splits skewed ones (a
    partition five times the median and above the target is split).
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = max(2 * total_cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the session has none, the folder already set on the Spark context is
    used; in local mode a fresh folder under the system temporary directory is
    made and set there. A cluster session must name a shared folder: a
    machine-local one would be lost with its executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="claimlens-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage: the rows are computed once, later steps read them from
    shared storage, and a lost executor costs only its own tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
