"""Writing Parquet tables: partitioned, flat, replaced and clustered."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.sources.catalog import register_external


#: Partitions that a task writes side by side; with more, it sorts the rest of its rows.
OPEN_PARTITIONS = 8
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_lock = Lock()
_before: list[str] = []


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Writes begun inside keep a file open for each partition instead of sorting
    all rows of a task by partition. Writes may overlap; the last one to end puts
    the session's own setting back."""
    with _lock:
        _before.append(_before[0] if _before else spark.conf.get(_WRITERS))
        spark.conf.set(_WRITERS, OPEN_PARTITIONS)
    try:
        yield
    finally:
        with _lock:
            own = _before.pop()
            if not _before:
                spark.conf.set(_WRITERS, own)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write Hive-style ``column=value/`` folders, replacing only the
    partitions present in ``df`` and leaving the others untouched.

    Rows with a NULL partition value go to Spark's default partition
    (read back as NULL), never dropped.
    """
    with unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )


def write_flat(df: DataFrame, path: str) -> None:
    """Write unpartitioned Parquet, replacing the folder's content."""
    df.write.mode("overwrite").parquet(path)


def write_bronze(df: DataFrame, path: str, partition_column: str | None) -> bool:
    """Write a landed source: partitioned when the column is set and present
    in the data, flat otherwise. Returns whether it was partitioned."""
    if partition_column and partition_column in df.columns:
        write_partitioned(df, path, partition_column)
        return True
    write_flat(df, path)
    return False


def table_version(spark: SparkSession, name: str) -> str:
    """A fresh folder for the next version of catalog table ``name``."""
    database, _, table = name.rpartition(".")
    home = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{home}/versions/{database or 'default'}/{table}-{uuid.uuid4().hex[:12]}"


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace catalog table ``name`` with ``df``, whatever it held before,
    and return the rows as written.

    Each version is written to a folder of its own before the table is pointed
    at it, and frames that earlier calls returned keep reading their own version.
    A table without partitions that keeps its columns is pointed there in one
    step. Any other is registered anew, and for that moment readers don't find
    it; ``leitura.plans.releases`` switches whole sets of tables without one.
    """
    spark = df.sparkSession
    path = table_version(spark, name)
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    register_external(spark, name, path, partition_by, {f.name: f.dataType.simpleString() for f in df.schema.fields}, df.schema)
    return spark.read.schema(df.schema).parquet(path)


def cluster(
    df: DataFrame,
    partition_column: str,
    cluster_by: Sequence[str],
    files_per_partition: int | None = None,
) -> DataFrame:
    """Range-partition on (partition column, first cluster key) and sort each
    task by (partition column, cluster keys).

    Each written file then covers a narrow, non-overlapping range of the
    first cluster key, so Parquet min/max statistics let filters on it skip
    files. The range boundaries come from a sample, so a hot key does not
    put the whole table in one task.
    """
    keys = [partition_column, cluster_by[0]]
    out = df.repartitionByRange(files_per_partition, *keys) if files_per_partition else df.repartitionByRange(*keys)
    return out.sortWithinPartitions(partition_column, *cluster_by)


def write_clustered(
    df: DataFrame,
    name: str,
    partition_column: str,
    cluster_by: Sequence[str],
) -> DataFrame:
    """Replace table ``name`` partitioned by ``partition_column`` and
    clustered by ``cluster_by`` within each partition; returns its rows."""
    return replace_table(cluster(df, partition_column, cluster_by), name, [partition_column])


def count_written(df: DataFrame) -> tuple[DataFrame, object]:
    """Attach an observation counting the rows that pass through ``df``.

    Returns the observed frame and the :class:`Observation`; after an action
    on the frame, ``obs.get['rows']`` is the row count, gathered by the
    write itself without a second scan.
    """
    from pyspark.sql import Observation

    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
