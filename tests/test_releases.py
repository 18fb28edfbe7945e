"""Releases of all layers, and writing jobs on tables without rows."""

from __future__ import annotations

import uuid

import pytest

from leitura.plans import jobs, layers, queries
from leitura.plans.releases import RELEASED_TABLES, compare_releases, publish_release, read_release, releases
from leitura.plans.sources import STUDENTS
from tests.helpers import rows_of


def test_readers_move_to_a_whole_release(spark, sf0001, tmp_path, monkeypatch):
    home = str(tmp_path / uuid.uuid4().hex[:8])
    bronze = layers.bronze_tables(spark, sf0001)
    first = publish_release(spark, bronze | {STUDENTS: bronze[STUDENTS].where("ano = 2023")}, home)
    old = {name: spark.table(f"publicado.{name}").count() for name in RELEASED_TABLES}
    assert old["indicador_municipio"] > 0 == old["evolucao_indicador_municipio"]

    # The last step fails: all other tables are written, yet readers see none of them.
    with monkeypatch.context() as m:
        m.setattr(layers.lit, "state_summary", lambda rows: rows.select("no_such_column"))
        with pytest.raises(Exception, match="no_such_column"):
            publish_release(spark, bronze, home)
    assert releases(spark, home) == [first]
    assert {name: spark.table(f"publicado.{name}").count() for name in RELEASED_TABLES} == old

    second = publish_release(spark, bronze, home)
    current, changes = read_release(spark, home), {r.tabela: r for r in compare_releases(spark, home, first, second).collect()}
    assert list(changes) == RELEASED_TABLES
    for name, r in changes.items():
        assert (r.linhas_antes, r.linhas_depois) == (old[name], spark.table(f"publicado.{name}").count())
        assert r.linhas_depois - r.linhas_antes == r.novas - r.removidas
        assert rows_of(current[name]) == rows_of(spark.table(f"publicado.{name}"))
    assert changes["alunos_tratados"].removidas == 0 == changes["municipio_tratado"].novas
    assert changes["controle_qualidade_ano"].novas > 0
    # The earlier release stays readable.
    assert read_release(spark, home, first)["alunos_tratados"].count() == old["alunos_tratados"]
    # Only the current release's files are read.
    scanned = spark.table("publicado.uf_tratado")
    assert "PartitionFilters: [isnotnull(release" in scanned._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_count_as_changes(spark, tmp_path):
    from leitura.plans.releases import _changes

    nan = float("nan")
    before = spark.createDataFrame([(1, nan), (2, None), (3, 0.1)], "a long, b double")
    after = spark.createDataFrame([(1, nan), (1, nan), (1, nan), (2, None), (3, 0.1 + 1e-9)], "a long, b double")
    assert tuple(_changes("t", before, after).first()) == ("t", 3, 5, 2, 0)
    assert tuple(_changes("t", before.limit(0), after.limit(0)).first()) == ("t", 0, 0, 0, 0)


def test_writing_jobs_without_students(spark, sf0001, tmp_path):
    """An empty student table gives no rows or zero counts, not an error."""
    import os

    for name in os.listdir(sf0001):
        if name != "alunos.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    root = str(tmp_path)
    spark.read.parquet(f"{sf0001}/alunos.parquet").limit(0).write.parquet(f"{root}/alunos.parquet")
    for job in (jobs.external_partitioned, jobs.write_consolidated_clustered, jobs.replace_indicator_table, jobs.write_partitioned, jobs.export_indicator,
                queries.consolidated_municipality, queries.weighted_indicator, queries.clean_students):
        assert job(spark, root).collect() == [], job.__name__
    landed = {r.tabela: (r.linhas, r.particoes) for r in jobs.register_bronze(spark, root).collect()}
    assert landed["alunos"] == (0, 0) and landed["municipio"][0] > 0
    counts = {r.tabela: r.linhas for r in jobs.refresh_layers(spark, root).collect()}
    assert counts["alunos_tratados"] == counts["consolidado_municipio"] == 0 < counts["meta_municipio_tratada"]
    publish_release(spark, layers.bronze_tables(spark, root), f"{root}/published")
    assert spark.table("publicado.consolidado_municipio").count() == 0
