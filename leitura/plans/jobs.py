"""Jobs that write: landing, registration, table replacement, clustered
writes, the layer refresh and the indicator extract. Each is a function of
(spark, root) that writes under a fresh folder of the shared checkpoint
folder (``spark.checkpoint.dir``) and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.plans import layers
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources
from leitura.sources.catalog import ensure_database, register_external
from leitura.sources.workspace import materialize, run_dir
from leitura.sources.writers import replace_table, write_bronze, write_clustered, write_partitioned as write_parts


def _per_year(df: DataFrame) -> DataFrame:
    return df.groupBy(F.col("ano").cast("long").alias("ano")).agg(F.count(F.lit(1)).alias("linhas"))


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write all student records by year, then rewrite 2024 alone: 2023 is
    untouched, 2024 replaced (not doubled), NULL years kept. Returns the
    folder read back, counted per year."""
    src = Sources(spark, root)
    out = run_dir(spark, "write_partitioned") + "/alunos"
    write_parts(src.alunos, out, "ano")
    write_parts(src.alunos.where(F.col("ano") == F.lit(2024)), out, "ano")
    return _per_year(spark.read.schema(src.alunos.schema).parquet(out))


def write_flat(spark: SparkSession, root: str) -> DataFrame:
    """Write the directory with a declared partition column it lacks: the
    write falls back to flat Parquet, and a second write replaces the first.
    Returns the folder read back."""
    src = Sources(spark, root)
    out = run_dir(spark, "write_flat") + "/diretorio_municipio"
    write_bronze(src.diretorio, out, "ano")
    write_bronze(src.diretorio, out, "ano")
    return spark.read.parquet(out)


def external_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Register a year-partitioned student folder as a catalog table (no
    copy; partitions discovered at registration). Returns the table counted
    per year."""
    src = Sources(spark, root)
    out = run_dir(spark, "external_partitioned") + "/alunos"
    write_parts(src.alunos, out, "ano")
    ensure_database(spark, layers.BRONZE, f"{layers.warehouse(spark)}/{layers.BRONZE}.db")
    name = f"{layers.BRONZE}.alunos"
    register_external(spark, name, out, ["ano"], schema=src.alunos.schema)
    return _per_year(spark.table(name))


def external_flat(spark: SparkSession, root: str) -> DataFrame:
    """Register a flat directory folder as a catalog table (no copy)."""
    src = Sources(spark, root)
    out = run_dir(spark, "external_flat") + "/diretorio_municipio"
    write_bronze(src.diretorio, out, None)
    ensure_database(spark, layers.BRONZE, f"{layers.warehouse(spark)}/{layers.BRONZE}.db")
    name = f"{layers.BRONZE}.diretorio_municipio"
    register_external(spark, name, out)
    return spark.table(name)


def replace_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver.indicador_municipio with the 2023 indicator, then with
    the whole indicator; nothing of the first content remains."""
    src = Sources(spark, root)
    ensure_database(spark, layers.SILVER, f"{layers.warehouse(spark)}/{layers.SILVER}.db")
    name = f"{layers.SILVER}.indicador_municipio"
    indicator = materialize(lit.weighted_indicator(lit.clean_students(src.alunos)), "replace_table")
    replace_table(indicator.where(F.col("ano") == F.lit(2023)), name)
    replace_table(indicator, name)
    return spark.table(name)


def write_consolidated_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated table partitioned by year and clustered by
    municipality, state and network; returns it counted per year."""
    from leitura.plans.queries import consolidated_view

    ensure_database(spark, layers.SILVER, f"{layers.warehouse(spark)}/{layers.SILVER}.db")
    name = f"{layers.SILVER}.consolidado_municipio"
    write_clustered(consolidated_view(spark, root), name, "ano", layers.CONSOLIDATED_CLUSTER)
    return _per_year(spark.table(name))


def ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land every source of the default manifest as bronze Parquet."""
    bronze = run_dir(spark, "bronze")
    return layers.ingest(spark, layers.default_manifest(root), bronze)


def register_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the default manifest, then register every landed folder."""
    bronze = run_dir(spark, "bronze")
    manifest = layers.default_manifest(root)
    layers.ingest(spark, manifest, bronze).collect()
    return layers.register(spark, manifest, bronze)


def _registered_bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The bronze tables by source name, freshly landed and registered."""
    register_bronze(spark, root)
    return {name: spark.table(f"{layers.BRONZE}.{name}") for name in layers.BATCH_SOURCES}


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Land and register bronze, then replace the ten silver tables from it."""
    return layers.build_silver(spark, _registered_bronze(spark, root))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild bronze and silver, then replace the three gold tables."""
    layers.build_silver(spark, _registered_bronze(spark, root))
    return layers.build_gold(spark)


def refresh_layers(spark: SparkSession, root: str) -> DataFrame:
    """Land and register bronze, then rebuild silver and gold from it;
    thirteen row counts."""
    return layers.refresh(spark, _registered_bronze(spark, root))


def export_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven-column indicator extract as Parquet and read it back."""
    src = Sources(spark, root)
    out = run_dir(spark, "gold") + "/indicador_municipio"
    lit.export_indicator(lit.weighted_indicator(lit.clean_students(src.alunos))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
