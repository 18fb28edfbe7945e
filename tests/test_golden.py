"""Hand-worked results on the made-up golden rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from leitura.plans import literacy as lit
from tests import golden
from tests.helpers import rows_of


def _indicator(spark):
    return lit.weighted_indicator(lit.clean_students(golden.students(spark)))


def test_clean_students_one_row_per_student_and_year(spark):
    clean = lit.clean_students(golden.students(spark))
    assert clean.count() == 12
    a1 = clean.where("id_aluno = 'a1' AND ano = 2024").first()
    assert a1.proficiencia == 800.0 and a1.peso_aluno == 2.0
    a4 = clean.where("id_aluno = 'a4'").first()
    assert a4.presenca is None and a4.registro_valido is None
    a3 = clean.where("id_aluno = 'a3'").first()
    assert a3.alfabetizado_calculado is None and a3.alfabetizado_original is False


def test_weighted_indicator(spark):
    got = rows_of(_indicator(spark))
    assert got == sorted(
        [
            (2023, "1100015", "3", 2, 4.0, 1.0, 25.0),
            (2023, "1100023", "3", 1, 1.0, 1.0, 100.0),
            (2023, "9999999", "3", 1, 1.0, 1.0, 100.0),
            (2024, "1100015", "2", 1, 1.0, 1.0, 100.0),
            (2024, "1100015", "3", 5, 4.0, 2.0, 50.0),
            (2024, "1100023", "3", 1, 0.0, 0.0, None),
            (2024, "9999999", "3", 1, 1.0, 1.0, 100.0),
        ],
        key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r),
    )


def test_yearly_quality(spark):
    got = lit.yearly_quality(lit.clean_students(golden.students(spark))).orderBy("ano").collect()
    assert [tuple(r) for r in got] == [(2023, 4, 4, 0, 100.0, 0, 3), (2024, 8, 5, 3, 62.5, 1, 3)]


def test_unpivot_and_fan_out(spark):
    targets = lit.unpivot_municipal_targets(golden.municipal_targets(spark))
    assert targets.count() == 7
    assert targets.where(F.col("rede") != "3").count() == 0
    fanned = lit.attach_municipal_targets(_indicator(spark), targets)
    assert fanned.count() == 9
    assert fanned.where(F.col("ano_meta").isNull()).count() == 2


def test_targets_vs_results_and_summary(spark):
    targets = lit.unpivot_municipal_targets(golden.municipal_targets(spark))
    tvr = lit.targets_vs_results(_indicator(spark), lit.latest_target(targets), golden.directory(spark))
    got = sorted(
        (r.id_municipio, r.indicador_alfabetizacao, r.meta_alfabetizacao, r.diferenca_meta, r.atingiu_meta)
        for r in tvr.collect()
        if r.ano == 2024
    )
    assert got == [("1100015", 50.0, 50.0, 0.0, True), ("1100023", None, 70.0, None, False), ("9999999", 100.0, 80.0, 20.0, True)]
    assert tvr.where("ano = 2023").count() == 0
    summary = {(r.ano, r.sigla_uf): tuple(r)[2:] for r in lit.state_summary(tvr).collect()}
    assert summary == {(2024, "RO"): (2, 50.0, 60.0, 1, 50.0), (2024, None): (1, 100.0, 80.0, 1, 100.0)}


def test_indicator_evolution(spark):
    evo = lit.indicator_evolution(_indicator(spark), golden.directory(spark))
    got = sorted((r.id_municipio, r.indicador_2023, r.indicador_2024, r.variacao_pontos, r.situacao_evolucao) for r in evo.collect())
    assert got == [("1100015", 25.0, 50.0, 25.0, "MELHOROU"), ("9999999", 100.0, 100.0, 0.0, "ESTAVEL")]


def test_state_and_public_target_rules(spark):
    """A 'Pública' state target matches networks 1-3; an exact one also
    matches, giving two rows; the state code must match exactly."""
    ind = _indicator(spark)
    targets = lit.unpivot_municipal_targets(golden.municipal_targets(spark))
    left = lit.attach_municipal_targets(ind, targets).join(golden.directory(spark).select("id_municipio", "sigla_uf"), "id_municipio", "left")
    state = spark.createDataFrame(
        [(2024, "RO", "Pública", 62.0, 2024), (2024, "RO", "Pública", 65.0, 2025), (2024, "RO", "3", 61.0, 2024), (2024, "RO ", "3", 99.0, 2024)],
        "ano_referencia bigint, sigla_uf string, rede string, meta_alfabetizacao double, ano_meta bigint",
    )
    out = lit.attach_state_targets(left, state)
    assert out.count() == 10
    hit = sorted(r.meta_uf for r in out.where("id_municipio = '1100015' AND ano = 2024 AND ano_meta = 2024").collect())
    assert hit == [61.0, 62.0]
    assert out.where("meta_uf = 99.0").count() == 0
    assert out.where("rede = '2'").first().meta_uf is None


def test_consolidated_columns(spark):
    """All 33 columns, worked out by hand for one municipality and one that has nothing beside its indicator."""
    levels = [float(i) for i in range(1, 10)]
    results = spark.createDataFrame(
        [(2024, "1100015", 2, "3", 51.5, 701.25, *levels), (2023, "1100015", 2, "3", 1.0, 1.0, *levels)],
        "ano long, id_municipio string, serie long, rede string, taxa_alfabetizacao double, media_portugues double, "
        + ", ".join(f"{c} double" for c in lit.LEVEL_COLUMNS),
    )
    town = [(2024, "1100015", "Municipal", 9.0, 4, 88.5, 50.0, 58.0, *[None] * 5), (2023, "1100015", "Estadual", 9.0, 1, 1.0, 2.0, 3.0, *[None] * 5)]
    long_form = "ano_referencia long, rede string, ano_meta long, meta_alfabetizacao double"
    state = spark.createDataFrame([(2024, "Pública", 2024, 62.0, "RO"), (2024, "Pública", 2025, 64.0, "AC")], long_form + ", sigla_uf string")
    nation = spark.createDataFrame([(2024, "3", 2024, 63.0), (2024, "Pública", 2025, 66.0), (2023, "3", 2025, 1.0)], long_form)
    found = lit.consolidated_municipality(
        _indicator(spark).where("ano = 2024 and rede = '3' and id_municipio != '1100023'"), lit.clean_municipal_results(results), golden.directory(spark),
        lit.unpivot_municipal_targets(spark.createDataFrame(town, golden.TARGETS_SCHEMA)), state, nation,
    )
    alfa = (2024, "1100015", "3", "Alfa", "RO", "Rondonia", "Norte", 0, 1, "69", 5, 4.0, 2.0, 50.0, 51.5, 701.25, *levels, 2024)
    assert len(found.columns) == 33
    assert rows_of(found) == [
        (*alfa, 2024, 50.0, 88.5, 4, 62.0, 63.0, 0.0),
        (*alfa, 2025, 58.0, 88.5, 4, None, 66.0, -8.0),
        (2024, "9999999", "3", *[None] * 7, 1, 1.0, 1.0, 100.0, *[None] * 19),
    ]
