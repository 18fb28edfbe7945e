"""Reports that set the literacy indicator beside targets, earlier years and
its own sampling error, one function of (spark, root) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leitura.functions import ratio_percent, round2, safe_ratio, strip_ws
from leitura.operators import joins, metrics
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources


def _state_code(c: str) -> Column:
    return F.upper(strip_ws(c))


def _latest(targets: DataFrame, keys: list, name: str) -> DataFrame:
    """One target per ``keys`` and target year (as ``ano``): the one published
    last, then the largest."""
    best = F.max(F.struct("ano_referencia", "meta_alfabetizacao"))["meta_alfabetizacao"]
    return targets.groupBy(*keys, F.col("ano_meta").alias("ano")).agg(best.alias(name))


def municipality_vs_state_target(spark: SparkSession, root: str) -> DataFrame:
    """Each municipal indicator row beside its state's latest targets for the
    same year: that of its own network, and that of the public network for
    networks that belong to it."""
    src = Sources(spark, root)
    rows = lit.weighted_indicator(lit.clean_students(src.alunos))
    rows = joins.enrich(rows, lit.unit_attribute(src.diretorio, "sigla_uf"), ["id_municipio"]).withColumn("uf", _state_code("sigla_uf"))
    targets = lit.unpivot_state_targets(src.meta_uf)
    own = _latest(targets, [_state_code("sigla_uf").alias("uf"), "rede"], "meta_rede")
    public = _latest(targets.where(F.col("rede") == lit.PUBLIC_LABEL), [_state_code("sigla_uf").alias("uf")], "public")
    rows = rows.join(own, ["uf", "rede", "ano"], "left").join(public, ["uf", "ano"], "left")
    rows = rows.withColumn("meta_publica", F.when(F.col("rede").isin(*lit.PUBLIC_MEMBERS), F.col("public")))
    rate = F.col("indicador_alfabetizacao")
    return rows.select(
        "ano", "id_municipio", "rede", "sigla_uf", rate, "meta_rede", "meta_publica",
        round2(rate - F.col("meta_rede")).alias("diferenca_rede"),
        round2(rate - F.col("meta_publica")).alias("diferenca_publica"),
    )


def state_targets_vs_results(spark: SparkSession, root: str, network: str = "5") -> DataFrame:
    """Published rate of each state's public network (code ``network``) against
    that year's latest state target, with the national target beside it.
    Results without a state target drop out."""
    src = Sources(spark, root)
    results = src.uf.where(F.col("rede") == network).select("ano", _state_code("sigla_uf").alias("sigla_uf"), "taxa_alfabetizacao")
    public = F.col("rede") == lit.PUBLIC_LABEL
    state = _latest(lit.unpivot_state_targets(src.meta_uf).where(public), [_state_code("sigla_uf").alias("sigla_uf")], "meta_uf")
    nation = _latest(lit.unpivot_national_targets(src.meta_brasil).where(public), [], "meta_brasil")
    df = results.join(state, ["ano", "sigla_uf"]).join(nation, "ano", "left")
    return metrics.compare_to_target(df, "taxa_alfabetizacao", "meta_uf").select(
        "ano", "sigla_uf", "taxa_alfabetizacao", "meta_uf", "meta_brasil", "diferenca_meta", "atingiu_meta"
    )


def indicator_change_drivers(spark: SparkSession, root: str, before: int = 2023, after: int = 2024) -> DataFrame:
    """Each state's change in public-network literacy, split into change within
    municipal networks and shifts in who was assessed.

    The first part weighs each network's change in rate with the mean of its
    shares of the state in both years; the rest of the change is the second.
    """
    src = Sources(spark, root)
    units = lit.weighted_indicator(lit.clean_students(src.alunos).where(F.col("ano").isin(before, after)))
    units = units.where(F.col("rede").isin(*lit.NATIONAL_PUBLIC_NETWORKS) & (F.col("peso_total") > 0))

    def of(year: int, c: str) -> Column:
        return F.max(F.when(F.col("ano") == year, F.col(c)))

    units = units.groupBy("id_municipio", "rede").agg(
        of(before, "peso_total").alias("w0"), of(before, "peso_alfabetizados").alias("l0"),
        of(after, "peso_total").alias("w1"), of(after, "peso_alfabetizados").alias("l1"),
    )
    # NULL for units present in one year only, which the sums then leave out.
    change = 100 * (F.col("l1") / F.col("w1") - F.col("l0") / F.col("w0"))
    w0, w1 = F.sum("w0"), F.sum("w1")
    within = F.coalesce((F.sum(F.col("w0") * change) / w0 + F.sum(F.col("w1") * change) / w1) / 2, F.lit(0.0))
    states = (
        joins.enrich(units, lit.unit_attribute(src.diretorio, "sigla_uf"), ["id_municipio"])
        .groupBy("sigla_uf")
        .agg((100 * F.sum("l0") / w0).alias("r0"), (100 * F.sum("l1") / w1).alias("r1"), within.alias("within"))
        .where("r0 is not null and r1 is not null")
    )
    total = F.col("r1") - F.col("r0")
    return states.select(
        "sigla_uf", round2("r0").alias(f"taxa_{before}"), round2("r1").alias(f"taxa_{after}"), round2(total).alias("variacao"),
        round2("within").alias("efeito_desempenho"), round2(total - F.col("within")).alias("efeito_composicao"),
    )


def indicator_confidence(spark: SparkSession, root: str, minimo: int = 30) -> DataFrame:
    """95% interval of each municipal indicator by a delete-a-group jackknife,
    flagging those that rest on fewer than ``minimo`` weighted students.

    The last two digits of the student id make 100 groups; each replicate
    leaves one out. Its sums are added up from the groups before and after, so
    nothing is subtracted and a replicate without weight is recognised.
    """
    unit = ["ano", "id_municipio", "rede"]
    digits = F.right("id_aluno", F.lit(2))
    group = F.when(digits.rlike("^[0-9]{2}$"), digits)
    weighted = F.col("registro_valido") & (F.col("peso_aluno") != 0)
    clean = lit.clean_students(Sources(spark, root).alunos).withColumn("g", group)
    groups = clean.groupBy(*unit, "g").agg(
        *metrics.weighted_sums("peso_aluno", "registro_valido", "alfabetizado_calculado"), F.count_if(weighted).alias("n")
    )

    whole = Window.partitionBy(*unit)
    first = whole.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    last = whole.orderBy("g").rowsBetween(1, Window.unboundedFollowing)

    def others(c: str) -> Column:
        before, after = F.sum(c).over(first), F.sum(c).over(last)
        return F.coalesce(before + after, before, after)

    rates = groups.select(
        *unit, "g", "n", "peso_total", "peso_alfabetizados",
        (100 * safe_ratio(F.sum("peso_alfabetizados").over(whole), F.sum("peso_total").over(whole))).alias("t"),
        F.when(F.col("g").isNotNull(), 100 * safe_ratio(others("peso_alfabetizados"), others("peso_total"))).alias("t_g"),
    )
    units = rates.groupBy(*unit).agg(
        F.max("t").alias("t"),
        ratio_percent(F.sum("peso_alfabetizados"), F.sum("peso_total")).alias("indicador_alfabetizacao"),
        F.when(F.count("g") == F.count("t_g"), 1.96 * F.sqrt(0.99 * F.coalesce(F.sum((F.col("t_g") - F.col("t")) ** 2), F.lit(0.0)))).alias("margin"),
        F.sum("n").alias("alunos_ponderados"),
    )
    low, high = F.col("t") - F.col("margin"), F.col("t") + F.col("margin")
    return units.select(
        *unit, "indicador_alfabetizacao",
        F.when(low.isNotNull(), round2(F.greatest(low, F.lit(0.0)))).alias("limite_inferior"),
        F.when(high.isNotNull(), round2(F.least(high, F.lit(100.0)))).alias("limite_superior"),
        "alunos_ponderados", (F.col("alunos_ponderados") < minimo).alias("poucos_alunos"),
    )
