"""Publish all silver and gold tables at once.

A release is a folder ``release=<number>`` in each table's own folder. It counts
from the moment its number is noted in the folder ``releases``, by one small file.
The catalog views look that number up in each query, so they all move to a new
release together, and a query that reads several tables gets all of one release.
A release that fails before its number is noted is never seen. Older releases stay
readable until you delete them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.plans import layers
from leitura.sources.catalog import ensure_database, replace_view
from leitura.sources.tables import is_folder
from leitura.sources.writers import cluster

RELEASED_TABLES = layers.SILVER_TABLES + layers.GOLD_TABLES
#: The catalog database in which readers find the current release.
PUBLISHED = "publicado"


class ReleaseTables:
    """The tables of one release, seen by its own steps while it is written."""

    def __init__(self, spark: SparkSession, home: str, number: int):
        self.spark, self.home, self.number = spark, home, number

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.home}/{name}/release={self.number}")

    def save(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.home}/{name}/release={self.number}")

    def save_clustered(self, name: str, df: DataFrame, partition_by: str, cluster_by: list[str]) -> None:
        self.save(name, cluster(df, partition_by, cluster_by))


def releases(spark: SparkSession, home: str) -> list[int]:
    """The numbers of all releases under ``home``, oldest first."""
    if not is_folder(spark, f"{home}/releases"):
        return []
    return [r.release for r in spark.read.schema("release long").parquet(f"{home}/releases").orderBy("release").collect()]


def publish_release(spark: SparkSession, bronze: dict[str, DataFrame], home: str, database: str = PUBLISHED) -> int:
    """Build all silver and gold tables from the bronze tables, then let readers
    move to them. Returns the number of the release.

    When a step fails, its error is raised and readers stay where they are.
    """
    number = max([time.time_ns() // 1000, *(n + 1 for n in releases(spark, home))])
    tables = ReleaseTables(spark, home, number)
    layers.write_silver(bronze, tables)
    layers.write_gold(tables, tables)
    spark.createDataFrame([(number,)], "release long").coalesce(1).write.mode("append").parquet(f"{home}/releases")
    ensure_database(spark, database, f"{layers.warehouse(spark)}/{database}.db")
    for name in RELEASED_TABLES:
        # The same text as before, unless a table has other columns now.
        columns = ", ".join(f"`{c}`" for c in tables.read(name).columns)
        current = f"SELECT max(release) FROM parquet.`{home}/releases`"
        replace_view(spark, f"{database}.{name}", f"SELECT {columns} FROM parquet.`{home}/{name}` WHERE release = ({current})")
    return number


def read_release(spark: SparkSession, home: str, number: int | None = None) -> dict[str, DataFrame]:
    """All tables of a release by name; without a number, of the current one."""
    tables = ReleaseTables(spark, home, releases(spark, home)[-1] if number is None else number)
    return {name: tables.read(name) for name in RELEASED_TABLES}


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    def marked(df: DataFrame, old: int, new: int) -> DataFrame:
        values = [F.round(f.name, 6).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema.fields]
        return df.select(*values, F.lit(old).alias("__old"), F.lit(new).alias("__new"))

    both = marked(before, 1, 0).unionByName(marked(after, 0, 1), allowMissingColumns=True)
    rows = both.groupBy(*[c for c in both.columns if c not in ("__old", "__new")]).agg(F.sum("__old").alias("old"), F.sum("__new").alias("new"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    more = F.greatest(F.col("new") - F.col("old"), F.lit(0))
    fewer = F.greatest(F.col("old") - F.col("new"), F.lit(0))
    return rows.agg(total("old").alias("linhas_antes"), total("new").alias("linhas_depois"), total(more).alias("novas"), total(fewer).alias("removidas")).select(
        F.lit(name).alias("tabela"), "linhas_antes", "linhas_depois", "novas", "removidas"
    )


def compare_releases(spark: SparkSession, home: str, before: int, after: int) -> DataFrame:
    """(tabela, linhas_antes, linhas_depois, novas, removidas) for each table: how
    many rows each release has, and how many the other lacks.

    Rows are compared over all columns, numbers to 6 decimals. Repeated rows count:
    three copies against one are two new rows.
    """
    old, new = read_release(spark, home, before), read_release(spark, home, after)
    return layers.union_all([_changes(name, old[name], new[name]) for name in RELEASED_TABLES])
