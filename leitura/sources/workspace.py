"""Where jobs put the files they write: the cluster's shared checkpoint
folder, read from the session (never a machine-local temporary folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder when it was set with
    ``setCheckpointDir``. Raises if neither is set: jobs that write need a
    folder every executor can reach.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/leitura/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared folder and
    return it read back.

    Used where several branches of one job read the same intermediate:
    Spark cannot share a shuffle between branches that prune different
    columns, so the intermediate is computed once and re-read (column
    pruning still applies to the re-reads). This also cuts the lineage, so
    a lost executor recomputes from the written files, not from the sources.
    """
    path = run_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
