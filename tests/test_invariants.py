"""Laws that hold on any input: idempotence, independence from partitioning,
ranges and totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from leitura.plans import literacy as lit
from leitura.plans import queries
from leitura.plans.sources import Sources
from tests.helpers import rows_of


def test_best_row_is_idempotent_and_partition_independent(spark, odd):
    al = Sources(spark, odd).alunos
    once = lit.best_student_rows(al)
    assert rows_of(lit.best_student_rows(once)) == rows_of(once)
    shuffled = al.repartition(7, F.rand(3))
    assert rows_of(lit.best_student_rows(shuffled)) == rows_of(once)


def test_indicator_ranges_and_totals(spark, odd):
    ind = queries.weighted_indicator(spark, odd)
    bad = ind.where(
        (F.col("indicador_alfabetizacao") < 0) | (F.col("indicador_alfabetizacao") > 100)
        | (F.col("peso_alfabetizados") > F.col("peso_total"))
    )
    assert bad.count() == 0
    q = queries.yearly_quality(spark, odd)
    assert q.where(F.col("alunos_validos") + F.col("alunos_invalidos") != F.col("total_alunos")).count() == 0
    clean_rows = queries.clean_students(spark, odd).count()
    assert q.agg(F.sum("total_alunos")).first()[0] == clean_rows


def test_state_indicator_adds_up_to_municipalities(spark, odd):
    st = queries.state_indicator(spark, odd).agg(F.sum("peso_total")).first()[0]
    mu = queries.weighted_indicator(spark, odd).agg(F.sum("peso_total")).first()[0]
    assert abs(st - mu) < 1e-6


def test_divergence_sums_to_yearly(spark, odd):
    by_unit = {r.ano: r[1] for r in queries.cutoff_divergence_by_municipality(spark, odd).groupBy("ano").agg(F.sum("divergencias")).collect()}
    yearly = {r.ano: r.divergencias for r in queries.yearly_quality(spark, odd).collect()}
    assert by_unit == yearly


def test_inequality_shares_sum_to_100(spark, odd):
    sums = queries.network_inequality(spark, odd).groupBy("ano", "nome_regiao").agg(F.sum("participacao_peso").alias("s"))
    assert sums.where((F.col("s") < 99.9) | (F.col("s") > 100.1)).count() == 0


def test_sample_grows_by_appending(spark, sf001):
    small = [tuple(r) for r in queries.bounded_sample(spark, sf001, sigla_uf="EW", limite=50).collect()]
    big = [tuple(r) for r in queries.bounded_sample(spark, sf001, sigla_uf="EW", limite=120).collect()]
    assert big[:50] == small and len(big) == 120


def test_trend_label_sign(spark, odd):
    t = queries.trend_label(spark, odd)
    wrong = t.where(
        ((F.col("situacao_evolucao") == "MELHOROU") & (F.col("variacao_pontos") < 0))
        | ((F.col("situacao_evolucao") == "PIOROU") & (F.col("variacao_pontos") > 0))
        | ((F.col("situacao_evolucao") == "ESTAVEL") & (F.col("variacao_pontos") != 0))
    )
    assert wrong.count() == 0


def test_duplicate_key_counts(spark):
    from leitura.operators.quality import duplicate_key_stats, repeated_keys

    rows = [("k1", 1, "a"), ("k1", 1, "a"), ("k1", 1, "b"), ("k2", 1, "a"), (None, 1, "a"), (None, 1, "c")]
    df = spark.createDataFrame(rows, "id string, ano int, v string")
    got = duplicate_key_stats(df, ["id", "ano"]).first()
    assert tuple(got) == (3, 2, 3, 1)  # keys, keys on several rows, surplus rows, repeated rows
    assert repeated_keys(df, ["id", "ano"]).first()[0] == 2
