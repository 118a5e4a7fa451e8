"""Read the corpus tables and keep intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import run_dir

#: Rows and bytes up to which a table may be sent to every executor.
BROADCAST_BYTES = 16 * 2**20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` and so on."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, level: int = 3) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: lost executors then cost no more than a task.

    A higher ``level`` takes less disk and more time.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows fit; joins shuffle a larger one."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
