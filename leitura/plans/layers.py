"""Writing the pipeline's layers: bronze landing from a manifest, catalog
registration, the ten silver tables and the three gold tables.

Each layer is written as catalog tables and re-read by the next step, so a
later step never recomputes an earlier one and no table is read before the
step writing it has finished. Reports are lazy DataFrames over the written
tables (row counts come from the Parquet files, not from the Spark driver).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from leitura.plans import literacy as lit
from leitura.plans.sources import (
    BATCH_SOURCES,
    DIRECTORY,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    NATIONAL_TARGETS,
    STATE_RESULTS,
    STATE_TARGETS,
    STUDENTS,
)
from leitura.sources.catalog import ensure_database, register_external
from leitura.sources.tables import is_folder, source_scan, table_path
from leitura.sources.workspace import shared_dir
from leitura.sources.writers import count_written, replace_table, write_bronze, write_clustered

# Catalog databases of the three layers.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

STREAM_TABLE = "alunos_streaming"
# The landed stream also has a folder for each micro-batch.
STREAM_PARTITIONS = ["ano", "lote"]


@dataclass(frozen=True)
class SourceSpec:
    """One manifest entry: a source to land in bronze."""

    name: str
    source: str
    partition_column: str | None = "ano"
    skip: bool = False
    fmt: str = "parquet"


def default_manifest(root: str) -> list[SourceSpec]:
    """Every batch source under ``root``; all but the directory by year."""
    return [
        SourceSpec(n, table_path(root, n), None if n == DIRECTORY else "ano")
        for n in [STATE_RESULTS, MUNICIPAL_RESULTS, MUNICIPAL_TARGETS, STATE_TARGETS, NATIONAL_TARGETS, STUDENTS, DIRECTORY]
    ]


INGEST_REPORT = StructType(
    [
        StructField("fonte", StringType()),
        StructField("linhas", LongType()),
        StructField("particionada", BooleanType()),
        StructField("ignorada", BooleanType()),
    ]
)


def ingest(
    spark: SparkSession, manifest: list[SourceSpec], bronze_root: str, max_workers: int = 4
) -> DataFrame:
    """Land each manifest source as bronze Parquet under ``bronze_root/<name>``.

    Sources are read with every column they have. Partitioned sources get
    Hive-style folders and a rerun replaces only the partitions present;
    NULL partition values are kept in the default partition. Skipped
    entries are reported with NULL rows. Row counts are observed during the
    write itself. Sources are independent, so they are written as
    concurrent Spark jobs; a failure is raised after the others finish.
    Returns the report (fonte, linhas, particionada, ignorada) in manifest
    order.
    """
    from concurrent.futures import ThreadPoolExecutor

    def land(spec: SourceSpec) -> tuple:
        if spec.skip:
            # Not even opened: a skipped source need not exist.
            return (spec.name, None, bool(spec.partition_column), True)
        df = source_scan(spark, spec.source, spec.fmt)
        observed, obs = count_written(df)
        partitioned = write_bronze(observed, f"{bronze_root}/{spec.name}", spec.partition_column)
        return (spec.name, int(obs.get["rows"]), partitioned, False)

    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(manifest)))) as pool:
        futures = [pool.submit(land, spec) for spec in manifest]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return spark.createDataFrame([f.result() for f in futures], INGEST_REPORT)


def register(
    spark: SparkSession,
    manifest: list[SourceSpec],
    bronze_root: str,
    database: str = BRONZE,
) -> DataFrame:
    """Register every landed bronze folder as an unmanaged table of
    ``database``, partitioned exactly as it was written, replacing older
    registrations. The landed stream folder is registered too when the
    student source is listed and the folder exists.

    Returns a lazy report (tabela, linhas, particoes) computed from the
    registered tables.
    """
    ensure_database(spark, database, f"{warehouse(spark)}/{database}.db")
    registered: list[tuple[str, bool]] = []
    specs = {s.name: s for s in manifest if not s.skip}
    names = list(specs)
    if STUDENTS in names and _exists(spark, f"{bronze_root}/{STREAM_TABLE}"):
        names.append(STREAM_TABLE)
    for name in names:
        path = f"{bronze_root}/{name}"
        if not _exists(spark, path):
            continue
        partitioned, schema = _is_partitioned(spark, path, "ano"), None
        keys = STREAM_PARTITIONS if name == STREAM_TABLE else ["ano"]
        if not partitioned and name in specs and specs[name].partition_column:
            # Without rows there are no folders to tell the columns from, nor how they are laid out.
            schema = source_scan(spark, specs[name].source, specs[name].fmt).schema
            partitioned = specs[name].partition_column in schema.names
        register_external(spark, f"{database}.{name}", path, keys if partitioned else [], schema=schema)
        registered.append((name, partitioned))
    parts = []
    for name, partitioned in registered:
        t = spark.table(f"{database}.{name}")
        n_parts = F.count_distinct("ano") if partitioned else F.lit(0)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("linhas"), n_parts.cast("long").alias("particoes"))
            .select(F.lit(name).alias("tabela"), "linhas", "particoes")
        )
    return union_all(parts)


def _exists(spark: SparkSession, path: str) -> bool:
    return is_folder(spark, path)


def _is_partitioned(spark: SparkSession, path: str, column: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(p))


def warehouse(spark: SparkSession) -> str:
    """Folder for the layer databases created by this application, under the
    shared folder. A persistent catalog keeps a database (and its location)
    once created; a catalog that lives only as long as the application gets
    fresh folders, so it never meets tables left by an earlier application."""
    return f"{shared_dir(spark)}/leitura/warehouse/{spark.sparkContext.applicationId}"


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    return union_all(
        [
            spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas")
            for t in tables
        ]
    )


SILVER_TABLES = [
    "alunos_tratados", "municipio_tratado", "uf_tratado", "diretorio_municipio_tratado",
    "meta_municipio_tratada", "meta_brasil_tratada", "meta_uf_tratada",
    "indicador_municipio", "controle_qualidade_ano", "consolidado_municipio",
]

GOLD_TABLES = ["metas_resultados_municipio", "evolucao_indicador_municipio", "resumo_uf"]

CONSOLIDATED_CLUSTER = ["id_municipio", "sigla_uf", "rede"]


def run_waves(waves: list[list[tuple[str, object]]], max_workers: int = 4) -> None:
    """Run steps wave by wave; the steps of one wave are independent and run
    as concurrent Spark jobs. A wave starts only after the previous one has
    finished. When a step fails, steps already running finish, no other step
    starts, and the first failure is raised."""
    from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

    for wave in waves:
        waiting = [step for _, step in wave]
        running: set = set()
        failures: list[BaseException] = []
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            while running or (waiting and not failures):
                while waiting and not failures and len(running) < max_workers:
                    running.add(pool.submit(waiting.pop(0)))
                done, running = wait(running, return_when=FIRST_COMPLETED)
                failures += [f.exception() for f in done if f.exception() is not None]
        if failures:
            raise failures[0]


class CatalogTables:
    """The tables of one catalog database, each replaced by itself."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        ensure_database(spark, database, f"{warehouse(spark)}/{database}.db")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def save(self, name: str, df: DataFrame) -> None:
        replace_table(df, f"{self.database}.{name}")

    def save_clustered(self, name: str, df: DataFrame, partition_by: str, cluster_by: list[str]) -> None:
        write_clustered(df, f"{self.database}.{name}", partition_by, cluster_by)


def write_silver(bronze: dict[str, DataFrame], tables: CatalogTables, max_workers: int = 4) -> None:
    """Write the ten silver tables to ``tables`` from the bronze tables (keyed by
    source name). The cleaned students are written once and read again for the
    indicator and the quality table; independent tables are written
    concurrently."""
    t = tables.read

    def step(df_fn, name):
        return (name, lambda: tables.save(name, df_fn()))

    def consolidated() -> None:
        df = lit.consolidated_municipality(
            t("indicador_municipio"), t("municipio_tratado"), t("diretorio_municipio_tratado"),
            t("meta_municipio_tratada"), t("meta_uf_tratada"), t("meta_brasil_tratada"),
        )
        tables.save_clustered("consolidado_municipio", df, "ano", CONSOLIDATED_CLUSTER)

    run_waves(
        [
            [
                step(lambda: lit.clean_students(bronze[STUDENTS]), "alunos_tratados"),
                step(lambda: lit.clean_municipal_results(bronze[MUNICIPAL_RESULTS]), "municipio_tratado"),
                step(lambda: lit.clean_state_results(bronze[STATE_RESULTS]), "uf_tratado"),
                step(lambda: lit.distinct_directory(bronze[DIRECTORY]), "diretorio_municipio_tratado"),
                step(lambda: lit.unpivot_municipal_targets(bronze[MUNICIPAL_TARGETS]), "meta_municipio_tratada"),
                step(lambda: lit.unpivot_national_targets(bronze[NATIONAL_TARGETS]), "meta_brasil_tratada"),
                step(lambda: lit.unpivot_state_targets(bronze[STATE_TARGETS]), "meta_uf_tratada"),
            ],
            [
                step(lambda: lit.weighted_indicator(t("alunos_tratados")), "indicador_municipio"),
                step(lambda: lit.yearly_quality(t("alunos_tratados")), "controle_qualidade_ano"),
            ],
            [("consolidado_municipio", consolidated)],
        ],
        max_workers,
    )


def write_gold(silver: CatalogTables, tables: CatalogTables, max_workers: int = 4) -> None:
    """Write the three gold tables to ``tables`` from the silver tables; the state
    summary is computed from the freshly written targets table, the other two
    concurrently."""

    def targets() -> None:
        latest = lit.latest_target(silver.read("meta_municipio_tratada"))
        tables.save("metas_resultados_municipio", lit.targets_vs_results(silver.read("indicador_municipio"), latest, silver.read("diretorio_municipio_tratado")))

    def evolution() -> None:
        tables.save("evolucao_indicador_municipio", lit.indicator_evolution(silver.read("indicador_municipio"), silver.read("diretorio_municipio_tratado")))

    def summary() -> None:
        tables.save("resumo_uf", lit.state_summary(tables.read("metas_resultados_municipio")))

    run_waves(
        [[("metas_resultados_municipio", targets), ("evolucao_indicador_municipio", evolution)], [("resumo_uf", summary)]],
        max_workers,
    )


def build_silver(
    spark: SparkSession, bronze: dict[str, DataFrame], database: str = SILVER, max_workers: int = 4
) -> DataFrame:
    """Replace the ten silver tables of the catalog from the bronze tables. The
    consolidated table is partitioned by year and clustered. Returns
    (tabela, linhas)."""
    write_silver(bronze, CatalogTables(spark, database), max_workers)
    return _counts(spark, database, SILVER_TABLES)


def build_gold(spark: SparkSession, silver: str = SILVER, database: str = GOLD, max_workers: int = 4) -> DataFrame:
    """Replace the three gold tables of the catalog from the silver tables.
    Returns (tabela, linhas)."""
    write_gold(CatalogTables(spark, silver), CatalogTables(spark, database), max_workers)
    return _counts(spark, database, GOLD_TABLES)


def refresh(spark: SparkSession, bronze: dict[str, DataFrame]) -> DataFrame:
    """Rebuild silver, then gold, in order. A failing step raises, so later
    steps do not run; tables already replaced keep their new content.
    Returns the row counts of all thirteen tables."""
    silver = build_silver(spark, bronze)
    gold = build_gold(spark)
    return silver.unionByName(gold)


def publish(
    df: DataFrame,
    database: str,
    table: str,
    partition_by: str | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Replace ``database.table`` with ``df`` (partitioned and clustered when
    asked) and return the table as written, in ``df``'s column order (a
    partitioned table lists its partition column last)."""
    spark = df.sparkSession
    ensure_database(spark, database, f"{warehouse(spark)}/{database}.db")
    name = f"{database}.{table}"
    if cluster_by:
        written = write_clustered(df, name, partition_by or "ano", cluster_by)
    else:
        written = replace_table(df, name, [partition_by] if partition_by else [])
    return written.select(*df.columns)


def bronze_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The batch sources under ``root`` as bronze DataFrames."""
    from leitura.sources.tables import read_table

    return {n: read_table(spark, root, n) for n in BATCH_SOURCES}
