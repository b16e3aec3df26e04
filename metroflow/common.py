"""Shared helpers: table access, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Dimension tables above this many bytes (as JSON text) are joined with a shuffle instead of a broadcast.
BROADCAST_MAX_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or, when unset, below the warehouse).

    Streams, model bundles and lineage cuts live there so that every executor can reach them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            # Unset: use the session's warehouse location, which a cluster keeps on shared storage.
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared work folder."""
    return f"{work_root(spark)}/metroflow/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write `df` as Parquet to the new folder `path` and return what is stored, with the columns in their order.

    Rows are dealt to files by the partition columns; large partitions are split over several files.
    """
    dealt = df.hint("rebalance", *partitions) if partitions else df
    dealt.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the rows; larger inputs keep a shuffled join."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder (reliable, survives executor loss).

    The rows are cached first so that writing the checkpoint does not compute them a second time;
    the cache is released once the checkpoint files exist.
    """
    work_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
