"""An Arrow IPC file sink, written from the executors.

Spark has no Arrow IPC file writer, and ``toArrow()`` would pull every row to
the driver, so this is a small Python data source: each task streams its
Arrow batches into its own IPC file under a staging folder, and the job
commit moves exactly the files of the successful task attempts into the
target folder (failed or speculative attempts leave nothing behind there).

Usage::

    register(spark)
    df.write.format("arrow_ipc").mode("overwrite").save(path)
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

FORMAT = "arrow_ipc"


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str
    rows: int


def _fs_and_path(path: str):
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file://"):
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path[len("file://"):] if path.startswith("file://") else path


class ArrowIpcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema, job_id: str):
        self.path = path.rstrip("/")
        self.schema = schema
        self.job_id = job_id

    def write(self, iterator):
        import pyarrow as pa
        from pyspark import TaskContext

        fs, base = _fs_and_path(self.path)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        staging = f"{base}/_staging-{self.job_id}"
        fs.create_dir(staging, recursive=True)
        target = f"{staging}/part-{part:05d}-{uuid.uuid4().hex[:12]}.arrow"
        rows = 0
        writer = None
        with fs.open_output_stream(target) as sink:
            for batch in iterator:
                if writer is None:
                    writer = pa.ipc.new_file(sink, batch.schema)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is not None:
                writer.close()
        if writer is None:
            fs.delete_file(target)
            return WrittenFile(path="", rows=0)
        return WrittenFile(path=target, rows=rows)

    def commit(self, messages):
        fs, base = _fs_and_path(self.path)
        for m in messages:
            if m is not None and m.path:
                fs.move(m.path, f"{base}/{m.path.rsplit('/', 1)[1]}")
        fs.delete_dir(f"{base}/_staging-{self.job_id}")

    def abort(self, messages):
        fs, base = _fs_and_path(self.path)
        staging = f"{base}/_staging-{self.job_id}"
        if fs.get_file_info(staging).type.name != "NotFound":
            fs.delete_dir(staging)


class ArrowIpcReader(DataSourceReader):
    """Reads the IPC files of a folder, one partition per file, batch by batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def partitions(self):
        from pyarrow import fs as pafs

        fs, base = _fs_and_path(self.path)
        infos = fs.get_file_info(pafs.FileSelector(base, recursive=False, allow_not_found=True))
        files = sorted(i.path for i in infos if i.is_file and i.path.endswith(".arrow"))
        return [InputPartition(f) for f in files] or [InputPartition(None)]

    def read(self, partition):
        import pyarrow as pa

        if partition.value is None:  # an export without rows
            return
        fs, _ = _fs_and_path(self.path)
        with fs.open_input_file(partition.value) as source:
            reader = pa.ipc.open_file(source)
            for i in range(reader.num_record_batches):
                yield reader.get_batch(i)


class ArrowIpcDataSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT

    def reader(self, schema):
        return ArrowIpcReader(self.options["path"])

    def writer(self, schema, overwrite):
        path = self.options.get("path")
        if not path:
            raise ValueError("arrow_ipc needs a path")
        fs, base = _fs_and_path(path)
        from pyarrow import fs as pafs

        if overwrite and fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            raise ValueError(f"{path} holds files, which an export never deletes; write to a new folder")
        fs.create_dir(base, recursive=True)
        return ArrowIpcWriter(path, schema, uuid.uuid4().hex[:12])


def register(spark) -> None:
    """Register the format. The module is pickled by value, so executors can
    run the writer even where the package is not installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ArrowIpcDataSource)


def read(spark, path: str, schema):
    """Read an exported folder back as a DataFrame with the given schema (StructType or DDL)."""
    register(spark)
    return spark.read.format(FORMAT).schema(schema).load(path)
