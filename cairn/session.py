"""Session construction and shared storage locations.

Jobs never pick a machine-local temporary folder: materialised intermediates go
to the checkpoint directory the cluster configures (``spark.checkpoint.dir``),
and side outputs (prediction CSVs, saved models) go under ``spark.cairn.output.dir``.
When either is unset the warehouse directory, which a cluster places on shared
storage, is used as the root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.cairn.output.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "cairn",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    root = configured or f"{_warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_root(spark: SparkSession) -> str:
    """Folder for side outputs such as prediction files and fitted models."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    return (configured or f"{_warehouse_root(spark)}/cairn_output").rstrip("/")


def output_path(spark: SparkSession, job: str, source: str, leaf: str) -> str:
    """A stable per-job, per-input location: reruns on the same input reuse it."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}/{leaf}"


def write_table(df: DataFrame, job: str) -> DataFrame:
    """Write a job's result as a new Parquet table under the output folder and read it back."""
    path = f"{output_root(df.sparkSession)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint on shared storage.

    Used where later stages depend on row placement (range-partition chunk ids)
    so that a lost executor cannot make a recomputation disagree with results
    already consumed downstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
