"""Catalog registration of Parquet folders (no data copy)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` at ``location`` unless it already exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def _drop(spark: SparkSession, name: str) -> None:
    """Drop table or view ``name`` if there is one."""
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {_quote(name)}")


def _same_flat_table(spark: SparkSession, name: str, data: StructType) -> bool:
    """Whether ``name`` is an unmanaged table without partitions that has these columns."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "EXTERNAL":
        return False
    columns = [(c.name, c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)]
    return columns == [(f.name, f.dataType.simpleString(), False) for f in data.fields]


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Let view ``name`` show ``query``. One step of the catalog does it, so
    readers meet the old view or the new one."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        _drop(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")


def register_external(
    spark: SparkSession,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    partition_types: dict[str, str] | None = None,
    schema: StructType | None = None,
) -> None:
    """Register (or re-register) an unmanaged Parquet table over ``path``.

    The data stays where it is. For a partitioned folder the partition
    columns are declared with ``partition_types`` (default bigint) and the
    partitions present are discovered at registration, so queries see every
    partition at once and a filter on a partition column reads only its
    folders. Columns are read from the files unless ``schema`` names them, which
    a folder without files needs.

    A table without partitions that keeps its columns moves to ``path`` in one
    step of the catalog: readers meet the old rows or the new ones.
    """
    types = partition_types or {}
    data = schema or spark.read.parquet(path).schema
    if not partition_by:
        if _same_flat_table(spark, name, data):
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            return
        _drop(spark, name)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.fields)
        spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet LOCATION '{path}'")
        return
    _drop(spark, name)
    cols = []
    for f in data.fields:
        if f.name in partition_by:
            continue
        cols.append(f"`{f.name}` {f.dataType.simpleString()}")
    for p in partition_by:
        cols.append(f"`{p}` {types.get(p, 'bigint')}")
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({', '.join(cols)}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
