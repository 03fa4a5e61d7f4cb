"""Where jobs cut lineage and keep intermediate tables."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), if configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage.

    With a shared checkpoint folder configured, the rows are checkpointed
    there, so later stages survive lost executors without recomputing them.
    Without one, the rows are persisted in memory and on disk, and a lost
    block is recomputed from its lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Compute a large table once, for jobs that each read some of its columns.

    With a shared checkpoint folder the rows go there as Parquet, which takes a
    fraction of a checkpoint's disk, and later stages read only what they need.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return materialize(df)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
