"""Storage of the layers: raw and stage records (append-only), and the mart.

All layers are Snappy Parquet folders under one root that the caller owns.
A shared root for a cluster is normally the folder configured as
``spark.checkpoint.dir``; :func:`workspace` makes a fresh sub-folder there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and job output.

    Read from the session (``spark.checkpoint.dir``, else the context's
    checkpoint directory); raises when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str = "load") -> str:
    """A new, unique folder path under :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/strata-{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ---------------------------------------------------------------------- raw


def append_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Append rows as Snappy Parquet, partitioned by ``partition_by``."""
    (
        df.write.mode("append")
        .partitionBy(partition_by)
        .option("compression", "snappy")
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    where=None,
) -> DataFrame:
    """Read a partitioned layer with a fixed schema (no type guessing).

    ``where`` is an optional filter on partition columns, which prunes the
    folders that are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    return df if where is None else df.where(where)


# ------------------------------------------------------------------- mart


def write_partitioned_table(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the whole folder with ``df``, partitioned by ``partition_by``.

    Static overwrite: every earlier partition goes, including values that no
    longer occur. Rows are rebalanced by the partition column first, so
    each partition value is written by one task and lands in one file while
    it fits the advisory partition size; a very large value is split by
    adaptive execution across several tasks instead of bottlenecking one.
    """
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy(partition_by)
        .parquet(path)
    )
