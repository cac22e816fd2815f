"""Session-level helpers: lineage cuts and scratch folders.

Iterative jobs cut their lineage with reliable checkpoints written to the
folder the cluster names in ``spark.checkpoint.dir``.  Nothing here falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import gc
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    ``spark.checkpoint.dir`` is honoured when the context starts; a folder set
    later through the conf is applied to the context here.  When neither is
    set, a session in local mode uses a folder under its warehouse directory;
    on a cluster that is an error, since executors may not share that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/linkrank-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    Query wrappers that must write files (state, rankings, stream sinks) put
    them here, so every run writes into a folder it made itself.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/linkrank-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and return a DataFrame that no longer depends on its plan.

    Uses a reliable checkpoint in the session's checkpoint folder.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpoint_dir(df.sparkSession)
    # The checkpoint writer re-reads the persisted rows instead of recomputing them.
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def partition_count(spark: SparkSession, num_partitions: int | None = None) -> int:
    """The partition count for graph and rank tables: the argument, else the shuffle setting."""
    if num_partitions is not None:
        if int(num_partitions) < 1:
            raise ValueError("num_partitions must be at least 1")
        return int(num_partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, then disk) without running it.

    For tables with a short lineage back to durable input, where recomputing
    a lost partition is cheaper than writing a checkpoint.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but the result is a file scan: plans
    that hold it more than once still match the caches built on it, which a
    re-instanced checkpoint scan does not.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are written and no longer referenced.

    Spark deletes them when its driver collects garbage, which a short job may
    never do by itself; jobs of several large steps would keep the files of all.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
