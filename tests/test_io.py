"""Writers, catalog registration, landing from a manifest and the layer
refresh: reruns, untouched partitions, skips and replacement."""

from __future__ import annotations

import os


from leitura.plans import layers
from leitura.sources.catalog import ensure_database, register_external
from leitura.sources.tables import table_path
from leitura.sources.writers import replace_table, write_bronze, write_partitioned
from tests import golden
from tests.helpers import rows_of


def _per_year(df):
    return {r.ano: r["count"] for r in df.groupBy("ano").count().collect()}


def test_rerun_replaces_only_present_partitions(spark, tmp_path):
    out = str(tmp_path / "alunos")
    students = golden.students(spark).unionByName(
        spark.createDataFrame([(None, "1100015", "e1", "n1", "2", "3", "1", "1", "1", 700.0, 1.0)], golden.STUDENTS_SCHEMA)
    )
    write_partitioned(students, out, "ano")
    write_partitioned(students.where("ano = 2024"), out, "ano")
    write_partitioned(students.where("ano = 2024"), out, "ano")
    back = spark.read.schema(students.schema).parquet(out)
    assert _per_year(back) == _per_year(students)
    assert dict(back.dtypes)["ano"] == "bigint"


def test_flat_fallback_overwrites(spark, tmp_path):
    out = str(tmp_path / "dir")
    d = golden.directory(spark)
    assert write_bronze(d, out, "ano") is False
    write_bronze(d, out, "ano")
    assert rows_of(spark.read.parquet(out)) == rows_of(d)


def test_register_discovers_partitions_and_prunes(spark, tmp_path):
    out = str(tmp_path / "alunos")
    write_partitioned(golden.students(spark), out, "ano")
    ensure_database(spark, "bronze", str(tmp_path / "bronze.db"))
    register_external(spark, "bronze.alunos_test", out, ["ano"])
    register_external(spark, "bronze.alunos_test", out, ["ano"])  # replaces
    t = spark.table("bronze.alunos_test")
    assert _per_year(t) == {2023: 4, 2024: 9}
    plan = t.where("ano = 2024")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_replace_table_leaves_nothing_behind(spark, tmp_path):
    ensure_database(spark, "silver", str(tmp_path / "silver.db"))
    d = golden.students(spark)
    replace_table(d.where("ano = 2023"), "silver.replace_test")
    replace_table(d, "silver.replace_test")
    assert spark.table("silver.replace_test").count() == 13


def test_ingest_honours_skip_and_reports(spark, sf0001, tmp_path):
    bronze = str(tmp_path / "bronze")
    manifest = [
        layers.SourceSpec("uf", table_path(sf0001, "uf"), "ano"),
        layers.SourceSpec("diretorio_municipio", table_path(sf0001, "diretorio_municipio"), "ano"),
        layers.SourceSpec("municipio", table_path(sf0001, "municipio"), "ano", skip=True),
    ]
    report = {r.fonte: r for r in layers.ingest(spark, manifest, bronze).collect()}
    uf_rows = spark.read.parquet(table_path(sf0001, "uf")).count()
    assert report["uf"].linhas == uf_rows and report["uf"].particionada
    assert report["diretorio_municipio"].particionada is False
    assert report["municipio"].linhas is None and report["municipio"].ignorada
    assert not os.path.exists(f"{bronze}/municipio")
    regs = {r.tabela: r for r in layers.register(spark, manifest, bronze, database="bronze_ingest_test").collect()}
    assert set(regs) == {"uf", "diretorio_municipio"}
    assert regs["uf"].particoes == 2 and regs["diretorio_municipio"].particoes == 0


def test_refresh_is_repeatable(spark, sf0001):
    bronze = layers.bronze_tables(spark, sf0001)
    first = {r.tabela: r.linhas for r in layers.refresh(spark, bronze).collect()}
    snapshot = rows_of(spark.table("gold.metas_resultados_municipio"))
    second = {r.tabela: r.linhas for r in layers.refresh(spark, bronze).collect()}
    assert first == second and len(first) == 13
    assert first["metas_resultados_municipio"] > 0 and first["resumo_uf"] > 0
    assert rows_of(spark.table("gold.metas_resultados_municipio")) == snapshot
    parts = {p.name for p in os.scandir(spark.sql("DESCRIBE TABLE EXTENDED silver.consolidado_municipio")
                                         .where("col_name = 'Location'").first().data_type.replace("file:", ""))}
    assert any(p.startswith("ano=") for p in parts)


def test_clustered_files_cover_disjoint_municipality_ranges(spark, sf001, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from leitura.plans import queries
    from leitura.sources.writers import cluster

    out = str(tmp_path / "consolidado")
    df = queries.consolidated_view(spark, sf001)
    cluster(df, "ano", ["id_municipio", "sigla_uf", "rede"], files_per_partition=6).write.partitionBy("ano").parquet(out)
    for year_dir in glob.glob(f"{out}/ano=*"):
        ranges = []
        for f in glob.glob(f"{year_dir}/*.parquet"):
            meta = pq.ParquetFile(f).metadata
            col = [meta.schema.column(i).name for i in range(meta.num_columns)].index("id_municipio")
            stats = [meta.row_group(g).column(col).statistics for g in range(meta.num_row_groups)]
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:])), ranges
    assert rows_of(spark.read.parquet(out).select(*df.columns)) == rows_of(df)


def test_no_step_starts_after_a_failure():
    from leitura.plans.layers import run_waves

    ran = []

    def ok(name):
        return (name, lambda: ran.append(name))

    def boom():
        raise RuntimeError("step failed")

    try:
        run_waves([[ok("a"), ("b", boom), ok("c")], [ok("d")]], max_workers=1)
    except RuntimeError as e:
        assert str(e) == "step failed"
    else:
        raise AssertionError("the failure was not raised")
    assert ran == ["a"]


def test_jobs_replace_their_tables(spark, sf0001):
    from leitura.plans import queries

    for job, table in [
        (queries.clean_students, "silver.alunos_tratados"),
        (queries.weighted_indicator, "silver.indicador_municipio"),
        (queries.unpivot_state_targets, "silver.meta_uf_tratada"),
        (queries.state_summary, "gold.resumo_uf"),
        (queries.consolidated_municipality, "silver.consolidado_municipio"),
    ]:
        out = job(spark, sf0001)
        assert rows_of(out) == rows_of(spark.table(table).select(*out.columns))
    assert spark.table("gold.metas_resultados_municipio").count() > 0
    partitions = spark.sql("SHOW PARTITIONS silver.consolidado_municipio").collect()
    assert len(partitions) >= 2


def test_ingest_raises_on_a_missing_source(spark, sf0001, tmp_path):
    import pytest

    bronze = str(tmp_path / "bronze")
    manifest = [
        layers.SourceSpec("uf", table_path(sf0001, "uf"), "ano"),
        layers.SourceSpec("absent", str(tmp_path / "no_such_table.parquet"), "ano"),
    ]
    with pytest.raises(Exception):
        layers.ingest(spark, manifest, bronze)
    assert os.path.isdir(f"{bronze}/uf")


def test_results_outlive_the_next_replacement(spark, sf0001, sf001):
    from leitura.plans import queries

    small, large = queries.weighted_indicator(spark, sf0001), queries.weighted_indicator(spark, sf001)
    assert 0 < small.count() < large.count() == spark.table("silver.indicador_municipio").count()


def test_skipped_source_need_not_exist(spark, tmp_path):
    from leitura.plans.layers import SourceSpec, ingest

    spec = SourceSpec(name="gone", source=str(tmp_path / "gone"), partition_column="ano", skip=True)
    assert [tuple(r) for r in ingest(spark, [spec], str(tmp_path)).collect()] == [("gone", None, True, True)]


def test_partitioned_write_does_not_sort(spark, tmp_path):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "if(id % 4 = 3, null, id % 4) AS ano")
    write_partitioned(rows, str(tmp_path / "t"), "ano")
    ran = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in ran and "Sort" not in ran
    assert spark.conf.get(key) == before
    assert sorted(spark.read.parquet(str(tmp_path / "t")).collect(), key=lambda r: r.id) == rows.collect()
