"""Reading and writing the flow's Parquet tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def shuffle_after_unions(spark: SparkSession) -> None:
    """Keep Spark from taking a union of two shuffled tables as dealt by their key.

    Spark 4.1 does so by default, but adaptive execution may merge the
    partitions of the two sides differently.  Then rows with equal keys lie in
    different partitions, and groups over the union come out in pieces.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the flow stored as ``<root>/<name>.parquet``."""
    shuffle_after_unions(spark)
    return spark.read.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own, so that tests can run.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared work folder."""
    shuffle_after_unions(spark)
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used where a later step reads a result several times or where an
    executor loss must not recompute a long plan.  Large tables of text take
    less disk with ``compression`` "zstd", for a little more time.
    """
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
