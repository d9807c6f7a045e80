"""Keyed upsert sink for ``foreachBatch`` that survives restarts.

Plain Parquet has no MERGE, so the keyed table is kept as numbered snapshot
folders ``<table>/batch=<id>``. Micro-batch ``b`` reads the newest committed
snapshot older than ``b``, merges the batch's per-key rows into it and writes
snapshot ``b``. The streaming commit log records ``b`` only after the write
succeeds; if the driver dies in between, Spark replays batch ``b`` with the
same rows, which rewrites the same folder from the same predecessor, so no
batch is ever counted twice and none is lost.

A snapshot is committed when its ``_SUCCESS`` marker exists (written last by
the Parquet output committer). Snapshot listing goes through the Hadoop
FileSystem of the path, so the same code works on HDFS, object stores and
local disks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the snapshots whose write finished, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name[len(PREFIX) :]))
    return sorted(ids)


def snapshot_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{PREFIX}{batch_id:012d}"


class SnapshotTable:
    """A keyed table merged batch by batch.

    ``merge(previous, batch)`` returns the new full table from the previous
    snapshot (``None`` before the first batch) and the batch's per-key rows.
    """

    def __init__(
        self,
        path: str,
        key: Sequence[str],
        schema: T.StructType,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.merge = merge

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        older = [b for b in committed_batches(spark, self.path) if b < batch_id]
        if not older:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(snapshot_path(self.path, older[-1]))

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Write snapshot ``batch_id``; calling it again with the same rows is a no-op in effect."""
        spark = batch.sparkSession
        previous = self._previous(spark, batch_id)
        merged = self.merge(previous, batch).select(*[f.name for f in self.schema.fields])
        merged.write.mode("overwrite").parquet(snapshot_path(self.path, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest committed snapshot (empty before any batch)."""
        batches = committed_batches(spark, self.path)
        if not batches:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(snapshot_path(self.path, batches[-1]))


def merge_sums(
    key: Sequence[str],
    sums: Sequence[str] = (),
    mins: Sequence[str] = (),
    maxes: Sequence[str] = (),
    firsts: Sequence[str] = (),
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that adds counters, keeps extremes and keeps the first known value
    of descriptive columns. Both sides hold at most one row per key, so the full
    outer join pairs each key once; keys only in the batch are inserted, keys
    only in the table are kept unchanged."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        p, b = previous.alias("p"), batch.alias("b")
        cols = [F.coalesce(F.col(f"p.{k}"), F.col(f"b.{k}")).alias(k) for k in key]
        for c in sums:
            cols.append((F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c))
        for c in mins:
            cols.append(F.least(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c))
        for c in maxes:
            cols.append(F.greatest(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c))
        for c in firsts:
            cols.append(F.coalesce(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c))
        cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key]
        on = cond[0]
        for c in cond[1:]:
            on = on & c
        return p.join(b, on, "full_outer").select(*cols)

    return merge
