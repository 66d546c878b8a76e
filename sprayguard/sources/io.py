"""Sinks: writing result tables and intermediates to the shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprayguard.session import new_work_dir

# Partition folders that a writing task has open at once; with more, it sorts the rest of its rows.
OPEN_FOLDERS = 16


def stream_source(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file-name pattern that stream the table at ``path``, be it a folder or a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return (path, "*.parquet") if status.isDirectory() else (os.path.dirname(path), os.path.basename(path))


@contextmanager
def _open_folders(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a few partition folders open at once, rather than sort all their rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), OPEN_FOLDERS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to a new ``path`` or a fresh folder of this run) and read it back.

    Reading the written table back cuts the lineage, so a lost executor never recomputes
    the job from its inputs. An existing ``path`` is an error: nothing is replaced.
    """
    spark = df.sparkSession
    target = path or os.path.join(new_work_dir(spark, name), name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        with _open_folders(spark):
            writer.partitionBy(*partition_by).parquet(target)
    else:
        writer.parquet(target)
    # A partitioned write of no rows leaves no file that would tell the schema.
    return spark.read.schema(df.schema).parquet(target)


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used for intermediates that several branches of a plan read (governing treatments,
    the status table): their inputs are scanned once, the lineage is cut, and a lost
    executor recomputes nothing upstream of them. Parquet keeps the copy columnar and
    needs a single pass, where an RDD checkpoint would compute the rows twice.
    """
    return write_table(df, name)


class BatchLog:
    """A table that grows by numbered batches, each counted once however often it is written.

    Every attempt writes to a folder of its own. A batch counts from the moment its record names
    one finished attempt; readers see only what records name. A crash at any point leaves at
    most a folder that nobody reads, and a replayed batch changes nothing.

    ``compact`` writes what the batches so far amount to as a snapshot, which counts from the
    moment of its own record. Readers then open the newest snapshot and the batches after it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _record(self, batch_id: int, kind: str = "batches") -> str:
        return f"{self.root}/{kind}/{batch_id:012d}"

    def _recorded(self, kind: str) -> list[int]:
        """The numbers of all records of a kind, in order."""
        folder = self._path(f"{self.root}/{kind}")
        if not self._fs.exists(folder):
            return []
        return sorted(int(status.getPath().getName()) for status in self._fs.listStatus(folder))

    def has(self, batch_id: int) -> bool:
        return self._fs.exists(self._path(self._record(batch_id)))

    def attempt(self) -> str:
        """A new folder for an attempt at a batch."""
        return f"{self.root}/attempts/{uuid.uuid4().hex}"

    def commit(self, batch_id: int, attempt: str, kind: str = "batches") -> bool:
        """Make ``attempt`` the batch's content; False if the batch already has one."""
        if self._fs.exists(self._path(self._record(batch_id, kind))):
            return False
        draft = self._path(f"{attempt}.record")
        out = self._fs.create(draft, True)
        out.write(attempt.rsplit("/", 1)[1].encode())
        out.close()
        self._fs.mkdirs(self._path(f"{self.root}/{kind}"))
        return self._fs.rename(draft, self._path(self._record(batch_id, kind)))

    def attempts(self) -> list[str]:
        """The folders that readers open: the newest snapshot's, if there is one, and those of later batches."""
        snapshots = self._recorded("snapshots")[-1:]
        later = [batch for batch in self._recorded("batches") if not snapshots or batch > snapshots[0]]
        records = [self._record(batch, "snapshots") for batch in snapshots] + [self._record(batch) for batch in later]
        if not records:
            return []
        found = self.spark.read.text(records).select("value", F.col("_metadata.file_path").alias("path")).collect()
        key = lambda path: path.split("/")[-2:]  # kind and number
        return [f"{self.root}/attempts/{r.value}" for r in sorted(found, key=lambda r: (key(r.path)[0] != "snapshots", key(r.path)))]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a batch, with its number as ``batch_id``, unless the batch is committed."""
        if not self.has(batch_id):
            attempt = self.attempt()
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(attempt)
            self.commit(batch_id, attempt)

    def read(self) -> DataFrame | None:
        """The rows of all committed batches; None before the first."""
        attempts = self.attempts()
        return self.spark.read.parquet(*attempts) if attempts else None

    def compact(self, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows, after: int = 0) -> None:
        """Write a snapshot of the rows that ``keep`` leaves, if more than ``after`` folders are open.

        ``keep`` must leave all that readers need, with its ``batch_id``. Nothing is deleted, so a
        reader that opened the batches before goes on undisturbed.
        """
        attempts, batches = self.attempts(), self._recorded("batches")
        if len(attempts) > max(after, 1):
            attempt = self.attempt()
            keep(self.spark.read.parquet(*attempts)).write.parquet(attempt)
            self.commit(batches[-1], attempt, "snapshots")
