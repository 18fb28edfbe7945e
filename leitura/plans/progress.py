"""Reports on how results and targets moved over time, and where the differences
between scores lie, one function of (spark, root) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.functions import round2, safe_ratio
from leitura.operators import joins
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources

#: Valid rows whose score is a number.
_SCORED = "registro_valido AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)"


def known_targets(indicator: DataFrame, targets: DataFrame) -> DataFrame:
    """Each indicator row with the targets for its year and later ones, as they
    were known in its year and as they are known now.

    ``targets`` is in long form. All publications of a target travel as one short
    list, so the join meets each target once and looks up its date there.
    """
    keys = ["id_municipio", "rede", "ano_meta"]
    published = targets.groupBy(*keys, "ano_referencia").agg(F.max("meta_alfabetizacao").alias("meta"))
    published = published.groupBy(*keys).agg(F.collect_list(F.struct("ano_referencia", "meta")).alias("publicadas"))
    rows = indicator.join(published, ["id_municipio", "rede"]).where(F.col("ano_meta") >= F.col("ano"))
    in_force = F.array_max(F.filter("publicadas", lambda p: p["ano_referencia"] <= F.col("ano")))
    rate, then, now = F.col("indicador_alfabetizacao"), F.col("vigente.meta"), F.array_max("publicadas")["meta"]
    return rows.withColumn("vigente", in_force).select(
        "ano", "id_municipio", "rede", "ano_meta", rate, "vigente.ano_referencia", then.alias("meta_vigente"), now.alias("meta_atual"),
        round2(rate - then).alias("diferenca_meta"), round2(now - then).alias("revisao"),
    )


def targets_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Each municipal result beside the targets known in its year, and how far
    later publications have moved them."""
    src = Sources(spark, root)
    return known_targets(lit.weighted_indicator(lit.clean_students(src.alunos)), lit.unpivot_municipal_targets(src.meta_municipio))


def repeat_student_progress(spark: SparkSession, root: str, before: int = 2023, after: int = 2024) -> DataFrame:
    """Whether students tested in both years became literate in between, by the
    state of the later test.

    Each student's two tests meet in one aggregation; what is joined to the
    directory has one row for each municipality.
    """
    src = Sources(spark, root)
    rows = lit.clean_students(src.alunos).where(_SCORED).where(F.col("id_aluno").isNotNull() & F.col("ano").isin(before, after))
    test = F.struct("alfabetizado_calculado", "proficiencia", "peso_aluno", "id_municipio")
    pairs = rows.groupBy("id_aluno").agg(*[F.max(F.when(F.col("ano") == year, test)).alias(name) for year, name in ((before, "a"), (after, "b"))])
    was, is_now, weight = F.col("a.alfabetizado_calculado"), F.col("b.alfabetizado_calculado"), F.col("b.peso_aluno")
    counts = {"aprenderam": ~was & is_now, "regrediram": was & ~is_now, "seguem_alfabetizados": was & is_now, "seguem_nao_alfabetizados": ~was & ~is_now}
    local = pairs.where("a is not null and b is not null").groupBy(F.col("b.id_municipio").alias("id_municipio")).agg(
        F.count("*").alias("alunos"), *[F.count_if(c).alias(name) for name, c in counts.items()],
        F.sum(weight * (F.col("b.proficiencia") - F.col("a.proficiencia"))).alias("moved"), F.sum(weight).alias("weight"),
    )
    local = joins.enrich(local, lit.unit_attribute(src.diretorio, "sigla_uf"), ["id_municipio"])
    return local.groupBy("sigla_uf").agg(
        *[F.sum(c).alias(c) for c in ["alunos", *counts]], round2(safe_ratio(F.sum("moved"), F.sum("weight"))).alias("variacao_media")
    )


def score_variance_levels(spark: SparkSession, root: str) -> DataFrame:
    """How much of the variance of scores lies between states, between their
    municipalities, between schools and between the pupils of a school, by year.

    The variance between the parts of a unit follows from sums over them: the
    weight of each part times its squared mean, less the same for the unit. So one
    aggregation of the students leads, level by level, to ever smaller ones.
    """
    src = Sources(spark, root)
    # Taken from the cut-off, scores are small and their squares keep their digits.
    score, weight = F.col("proficiencia") - lit.CUTOFF, F.col("peso_aluno")
    rows = lit.clean_students(src.alunos).where(_SCORED).where(weight > 0)
    squares = F.col("s") * F.col("s") / F.col("w")

    def level(df: DataFrame, keys: list[str], below: str, parts: list[str]) -> DataFrame:
        """Sums by ``keys``, with the squared means of the parts as ``below``."""
        return df.groupBy(*keys).agg(F.sum("w").alias("w"), F.sum("s").alias("s"), F.sum(squares).alias(below), *[F.sum(p).alias(p) for p in parts])

    schools = rows.groupBy("ano", "id_municipio", "id_escola").agg(
        F.sum(weight).alias("w"), F.sum(weight * score).alias("s"), F.sum(weight * score * score).alias("pupils")
    )
    towns = level(schools, ["ano", "id_municipio"], "schools", ["pupils"])
    towns = joins.enrich(towns, lit.unit_attribute(src.diretorio, "sigla_uf"), ["id_municipio"])
    states = level(towns, ["ano", "sigla_uf"], "towns", ["schools", "pupils"])
    country = level(states, ["ano"], "states", ["towns", "schools", "pupils"]).withColumn("country", squares)
    steps = [("uf", "states", "country"), ("municipio", "towns", "states"), ("escola", "schools", "towns"), ("aluno", "pupils", "schools")]
    parts = [F.greatest((F.col(inner) - F.col(outer)) / F.col("w"), F.lit(0.0)) for _, inner, outer in steps]
    total = sum(parts[1:], parts[0])
    seen = F.greatest(*[F.round(p, 4) for p in parts]) > 0
    listed = F.array(*[
        F.struct(F.lit(name).alias("nivel"), F.round(p, 4).alias("variancia"), F.when(seen, F.round(100 * p / total, 4)).alias("participacao"))
        for (name, *_), p in zip(steps, parts)
    ])
    return country.select("ano", F.inline(listed))
