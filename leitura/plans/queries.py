"""Read-only jobs of the literacy pipeline, one function of (spark, root)
per job. ``root`` is the folder holding the source tables; each function
returns a lazy DataFrame over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leitura.functions import asc_nulls_last_all, ratio_percent, round2
from leitura.operators import joins, metrics, quality, sketches
from leitura.operators.clean import official_flag
from leitura.plans import layers
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources
from leitura.sources.workspace import materialize

# ------------------------------------------------------------ shared steps


def _clean(src: Sources) -> DataFrame:
    return lit.clean_students(src.alunos)


def _indicator(src: Sources) -> DataFrame:
    return lit.weighted_indicator(_clean(src))


def _municipal_targets(src: Sources) -> DataFrame:
    return lit.unpivot_municipal_targets(src.meta_municipio)


def _latest(src: Sources) -> DataFrame:
    return lit.latest_target(_municipal_targets(src))


def _directory(src: Sources) -> DataFrame:
    return lit.distinct_directory(src.diretorio)


def _targets_vs_results(src: Sources) -> DataFrame:
    return lit.targets_vs_results(_indicator(src), _latest(src), _directory(src))


def _evolution(src: Sources) -> DataFrame:
    return lit.indicator_evolution(_indicator(src), _directory(src))


def _fine_sums(clean: DataFrame) -> DataFrame:
    """Weighted sums per (ano, id_municipio, rede): the small pre-aggregate
    that coarser groupings (state, region) are joined and rolled up from."""
    return clean.groupBy("ano", "id_municipio", "rede").agg(
        *metrics.weighted_sums("peso_aluno", "registro_valido", "alfabetizado_calculado")
    )


# ------------------------------------------------------------------ scans


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the student source, as discovered."""
    from leitura.sources.tables import source_scan as scan, table_path

    return scan(spark, table_path(root, "alunos"))


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Published municipal result rows per year, in year order (NULL last)."""
    src = Sources(spark, root)
    return (
        src.municipio.groupBy("ano")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .orderBy(F.col("ano").asc_nulls_last())
    )


# ----------------------------------------------------------------- silver


def validity_flag(spark: SparkSession, root: str) -> DataFrame:
    """Attendance and booklet codes of every raw record as booleans and
    their three-valued conjunction."""
    from leitura.operators.clean import flag_valid

    src = Sources(spark, root)
    df = flag_valid(src.alunos, ["presenca", "preenchimento_caderno"])
    return df.select(
        "ano", "id_aluno", "id_escola", "proficiencia", "peso_aluno",
        "presenca", "preenchimento_caderno", "registro_valido",
    )


def threshold_flag(spark: SparkSession, root: str, cutoff: float = lit.CUTOFF) -> DataFrame:
    """Score-derived literacy beside the official code for every raw record."""
    from leitura.functions import at_least

    src = Sources(spark, root)
    calc = at_least("proficiencia", cutoff)
    orig = official_flag("alfabetizado")
    return src.alunos.select(
        "ano", "id_aluno", "proficiencia",
        orig.alias("alfabetizado_original"),
        calc.alias("alfabetizado_calculado"),
        (orig != calc).alias("divergente"),
    )


def best_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The best raw record per student and year, columns unchanged."""
    return lit.best_student_rows(Sources(spark, root).alunos)


def clean_students(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned, flagged row per student and year; replaces
    silver.alunos_tratados."""
    return layers.publish(_clean(Sources(spark, root)), layers.SILVER, "alunos_tratados")


def weighted_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Weighted literacy rate by year, municipality and network; replaces
    silver.indicador_municipio."""
    return layers.publish(_indicator(Sources(spark, root)), layers.SILVER, "indicador_municipio")


def yearly_quality(spark: SparkSession, root: str) -> DataFrame:
    """Yearly validity and disagreement counts over cleaned rows; replaces
    silver.controle_qualidade_ano."""
    return layers.publish(lit.yearly_quality(_clean(Sources(spark, root))), layers.SILVER, "controle_qualidade_ano")


def clean_municipal_results(spark: SparkSession, root: str) -> DataFrame:
    """Published municipal results with fixed column types; replaces
    silver.municipio_tratado."""
    df = lit.clean_municipal_results(Sources(spark, root).municipio)
    return layers.publish(df, layers.SILVER, "municipio_tratado")


def clean_state_results(spark: SparkSession, root: str) -> DataFrame:
    """Key columns of published state results, state code normalised;
    replaces silver.uf_tratado."""
    return layers.publish(lit.clean_state_results(Sources(spark, root).uf), layers.SILVER, "uf_tratado")


def distinct_directory(spark: SparkSession, root: str) -> DataFrame:
    """The municipality directory without whole-row repeats; replaces
    silver.diretorio_municipio_tratado."""
    return layers.publish(_directory(Sources(spark, root)), layers.SILVER, "diretorio_municipio_tratado")


def decode_network(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw network label of the target tables and its code."""
    src = Sources(spark, root)
    labels = (
        src.meta_municipio.select("rede")
        .unionByName(src.meta_uf.select("rede"))
        .unionByName(src.meta_brasil.select("rede"))
        .where(F.col("rede").isNotNull())
        .distinct()
    )
    return labels.select(F.col("rede").alias("rede_original"), lit.decode_network("rede").alias("rede"))


def unpivot_municipal_targets(spark: SparkSession, root: str) -> DataFrame:
    """Long-form municipal targets with decoded network; replaces
    silver.meta_municipio_tratada."""
    return layers.publish(_municipal_targets(Sources(spark, root)), layers.SILVER, "meta_municipio_tratada")


def unpivot_state_targets(spark: SparkSession, root: str) -> DataFrame:
    """Long-form state targets with decoded network; replaces
    silver.meta_uf_tratada."""
    df = lit.unpivot_state_targets(Sources(spark, root).meta_uf)
    return layers.publish(df, layers.SILVER, "meta_uf_tratada")


def unpivot_national_targets(spark: SparkSession, root: str) -> DataFrame:
    """Long-form national targets with decoded network; replaces
    silver.meta_brasil_tratada."""
    df = lit.unpivot_national_targets(Sources(spark, root).meta_brasil)
    return layers.publish(df, layers.SILVER, "meta_brasil_tratada")


def enrich_geography(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows with directory geography (left join)."""
    src = Sources(spark, root)
    geo = lit.geography(_directory(src)).select(
        "id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao", "capital_uf"
    )
    df = joins.enrich(_indicator(src).select("ano", "id_municipio", "rede", "indicador_alfabetizacao"), geo, ["id_municipio"])
    return df.select(
        "ano", "id_municipio", "rede", "indicador_alfabetizacao",
        "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao", "capital_uf",
    )


def attach_official_results(spark: SparkSession, root: str) -> DataFrame:
    """Computed indicator beside the published municipal results."""
    src = Sources(spark, root)
    res = lit.clean_municipal_results(src.municipio).select(
        "ano", "id_municipio", "rede", "serie", "taxa_alfabetizacao", "media_portugues"
    )
    left = _indicator(src).select("ano", "id_municipio", "rede", "qtd_alunos", "indicador_alfabetizacao")
    return lit.attach_official_results(left, res).select(
        "ano", "id_municipio", "rede", "qtd_alunos", "indicador_alfabetizacao",
        "serie", "taxa_alfabetizacao", "media_portugues",
    )


def attach_municipal_targets(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows fanned out to the targets published that year."""
    src = Sources(spark, root)
    return lit.attach_municipal_targets(_indicator(src), _municipal_targets(src))


def attach_state_targets(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-target rows with the state target by exact network or the
    public-network rule."""
    src = Sources(spark, root)
    left = lit.attach_municipal_targets(_indicator(src), _municipal_targets(src))
    left = joins.enrich(left, _directory(src).select("id_municipio", "sigla_uf"), ["id_municipio"])
    df = lit.attach_state_targets(left, lit.unpivot_state_targets(src.meta_uf))
    return df.select("ano", "id_municipio", "rede", "sigla_uf", "ano_meta", "meta_alfabetizacao", "meta_uf")


def attach_national_targets(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-target rows with the national target by exact network or
    the public-network rule."""
    src = Sources(spark, root)
    left = lit.attach_municipal_targets(_indicator(src), _municipal_targets(src))
    df = lit.attach_national_targets(left, lit.unpivot_national_targets(src.meta_brasil))
    return df.select("ano", "id_municipio", "rede", "ano_meta", "meta_alfabetizacao", "meta_brasil")


def consolidated_municipality(spark: SparkSession, root: str) -> DataFrame:
    """The wide silver table: indicator, geography, results and targets;
    replaces silver.consolidado_municipio, partitioned by year and
    clustered by municipality, state and network."""
    return layers.publish(
        consolidated_view(spark, root), layers.SILVER, "consolidado_municipio", "ano", layers.CONSOLIDATED_CLUSTER
    )


def consolidated_view(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated rows, not written."""
    src = Sources(spark, root)
    return lit.consolidated_municipality(
        _indicator(src),
        lit.clean_municipal_results(src.municipio),
        _directory(src),
        _municipal_targets(src),
        lit.unpivot_state_targets(src.meta_uf),
        lit.unpivot_national_targets(src.meta_brasil),
    )


# ------------------------------------------------------------------- gold


def latest_target(spark: SparkSession, root: str) -> DataFrame:
    """Latest published municipal target per municipality, network and year."""
    return _latest(Sources(spark, root))


def match_target_year(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-network indicator rows with the latest target of the same year."""
    src = Sources(spark, root)
    return lit.match_target_year(_indicator(src), _latest(src)).select(
        "ano", "id_municipio", "indicador_alfabetizacao", "ano_referencia", "meta_alfabetizacao"
    )


def target_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap and attainment against the latest same-year target, every network."""
    src = Sources(spark, root)
    df = lit.match_target_year(_indicator(src), _latest(src), network=None)
    df = metrics.compare_to_target(df, "indicador_alfabetizacao", "meta_alfabetizacao")
    return df.select(
        "ano", "id_municipio", "rede", "indicador_alfabetizacao", "meta_alfabetizacao",
        "diferenca_meta", "atingiu_meta",
    )


def targets_vs_results(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-network results against the latest target, with geography;
    replaces gold.metas_resultados_municipio."""
    return layers.publish(_targets_vs_results(Sources(spark, root)), layers.GOLD, "metas_resultados_municipio")


def pair_periods(spark: SparkSession, root: str, before: int = 2023, after: int = 2024, network: str = lit.MUNICIPAL_NETWORK) -> DataFrame:
    """Each municipality's municipal-network rate in two years."""
    df = lit.municipal_pairs(_indicator(Sources(spark, root)), before, after, network)
    return df.select(
        "id_municipio",
        F.col(f"indicador_{before}").alias("indicador_2023"),
        F.col(f"indicador_{after}").alias("indicador_2024"),
    )


def trend_label(spark: SparkSession, root: str) -> DataFrame:
    """2023 -> 2024 change and trend label per municipality and network."""
    ind = _indicator(Sources(spark, root))
    pairs = metrics.pair_periods(
        ind, ["id_municipio", "rede"], "ano", "indicador_alfabetizacao", 2023, 2024,
        "indicador_2023", "indicador_2024",
    )
    return metrics.trend(pairs, "indicador_2023", "indicador_2024").select(
        "id_municipio", "rede", "indicador_2023", "indicador_2024", "variacao_pontos", "situacao_evolucao"
    )


def indicator_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-network change from 2023 to 2024 with geography and label;
    replaces gold.evolucao_indicador_municipio."""
    return layers.publish(_evolution(Sources(spark, root)), layers.GOLD, "evolucao_indicador_municipio")


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year and state: municipalities compared, mean indicator and target,
    and how many reached the target; replaces gold.resumo_uf (computed from
    the freshly written gold.metas_resultados_municipio)."""
    tvr = targets_vs_results(spark, root)
    return layers.publish(lit.state_summary(tvr), layers.GOLD, "resumo_uf")


def slice_filter(
    spark: SparkSession, root: str, network: str = lit.MUNICIPAL_NETWORK, years: tuple[int, ...] = (2023, 2024)
) -> DataFrame:
    """Indicator rows of one network and given years with a measure."""
    ind = _indicator(Sources(spark, root))
    return ind.where(
        (F.col("rede") == F.lit(network))
        & F.col("ano").isin(*years)
        & F.col("indicador_alfabetizacao").isNotNull()
    )


def target_trajectory(spark: SparkSession, root: str, base_year: int = 2024, last_year: int = 2030) -> DataFrame:
    """Points per year the municipal network must gain from the base year to
    meet each later target (negative: already met)."""
    src = Sources(spark, root)
    ind = _indicator(src).where(
        (F.col("rede") == F.lit(lit.MUNICIPAL_NETWORK))
        & (F.col("ano") == F.lit(base_year))
        & F.col("indicador_alfabetizacao").isNotNull()
    ).select("id_municipio", F.col("indicador_alfabetizacao").alias(f"indicador_{base_year}"))
    tgt = _latest(src).where(
        (F.col("rede") == F.lit(lit.MUNICIPAL_NETWORK))
        & F.col("ano_meta").between(base_year + 1, last_year)
    ).select("id_municipio", "ano_meta", "meta_alfabetizacao")
    gap = F.col("meta_alfabetizacao") - F.col(f"indicador_{base_year}")
    return ind.join(tgt, "id_municipio").select(
        "id_municipio", "ano_meta",
        F.col(f"indicador_{base_year}").alias("indicador_2024"),
        "meta_alfabetizacao",
        round2(gap).alias("pontos_necessarios"),
        round2(gap / (F.col("ano_meta") - F.lit(base_year))).alias("pontos_por_ano"),
    )


# --------------------------------------------------------------- analysis


def national_indicator(spark: SparkSession, root: str, networks: tuple[str, ...] = lit.NATIONAL_PUBLIC_NETWORKS) -> DataFrame:
    """National weighted rate by year over the public student networks."""
    clean = _clean(Sources(spark, root)).where(F.col("rede").isin(*networks))
    return metrics.weighted_rate(clean, ["ano"]).select(
        "ano", "peso_total", "peso_alfabetizados", "indicador_alfabetizacao"
    )


def school_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Weighted literacy rate by year, school and network (with the school's
    municipality), the finest grain the student records support."""
    clean = _clean(Sources(spark, root))
    return metrics.weighted_rate(clean, ["ano", "id_municipio", "id_escola", "rede"]).select(
        "ano", "id_municipio", "id_escola", "rede", "qtd_alunos", "peso_total", "peso_alfabetizados",
        "indicador_alfabetizacao",
    )


def state_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Weighted rate by year, state and network from student rows.

    Students are first summed per municipality (a partial + final
    aggregate), so the join to the directory and the state roll-up handle
    municipality-sized data only.
    """
    src = Sources(spark, root)
    sums = _fine_sums(_clean(src))
    states = lit.unit_attribute(src.diretorio, "sigla_uf")
    df = metrics.rollup_rate(joins.enrich(sums, states, ["id_municipio"]), ["ano", "sigla_uf", "rede"])
    return df.select("ano", "sigla_uf", "rede", "qtd_alunos", "peso_total", "peso_alfabetizados", "indicador_alfabetizacao")


def municipality_vs_state(spark: SparkSession, root: str) -> DataFrame:
    """Each municipal indicator row beside its state's student-weighted rate
    for the same year and network, and the gap in points.

    Both rates come from one set of per-municipality weighted sums: the
    municipal rate directly, the state rate by rolling the sums up through
    the directory. A municipality missing from the directory has no state
    rate.
    """
    src = Sources(spark, root)
    # Read twice below; the students behind the sums are cleaned once.
    sums = materialize(_fine_sums(_clean(src)), "municipality_vs_state/somas")
    states = lit.unit_attribute(src.diretorio, "sigla_uf")
    with_state = joins.enrich(sums, states, ["id_municipio"])
    state_rate = (
        metrics.rollup_rate(with_state.where(F.col("sigla_uf").isNotNull()), ["ano", "sigla_uf", "rede"])
        .select("ano", "sigla_uf", "rede", F.col("indicador_alfabetizacao").alias("indicador_uf"))
    )
    local = with_state.withColumn("indicador_alfabetizacao", ratio_percent("peso_alfabetizados", "peso_total"))
    out = local.join(state_rate, ["ano", "sigla_uf", "rede"], "left")
    return out.select(
        "ano", "id_municipio", "sigla_uf", "rede", "indicador_alfabetizacao", "indicador_uf",
        round2(F.col("indicador_alfabetizacao") - F.col("indicador_uf")).alias("diferenca_uf"),
    )


def network_inequality(spark: SparkSession, root: str) -> DataFrame:
    """Weighted rate by region and network, each network's share of the
    region's weight and its gap to the region's overall rate."""
    src = Sources(spark, root)
    sums = _fine_sums(_clean(src))
    regions = lit.unit_attribute(src.diretorio, "nome_regiao")
    by_net = metrics.rollup_rate(joins.enrich(sums, regions, ["id_municipio"]), ["ano", "nome_regiao", "rede"])
    region = Window.partitionBy("ano", "nome_regiao")
    reg_total = F.sum("peso_total").over(region)
    reg_success = F.sum("peso_alfabetizados").over(region)
    df = by_net.withColumn("participacao_peso", ratio_percent(F.col("peso_total"), reg_total)).withColumn(
        "indicador_regiao", ratio_percent(reg_success, reg_total)
    )
    df = df.withColumn("diferenca_regiao", round2(F.col("indicador_alfabetizacao") - F.col("indicador_regiao")))
    return df.select(
        "ano", "nome_regiao", "rede", "peso_total", "indicador_alfabetizacao",
        "participacao_peso", "indicador_regiao", "diferenca_regiao",
    )


def indicator_vs_official(spark: SparkSession, root: str) -> DataFrame:
    """Computed municipal indicators against the published rates, summarised
    by year and network."""
    src = Sources(spark, root)
    published = (
        lit.clean_municipal_results(src.municipio)
        .where(F.col("taxa_alfabetizacao").isNotNull())
        .select("ano", "id_municipio", "rede", "taxa_alfabetizacao")
        .distinct()
        .groupBy("ano", "id_municipio", "rede")
        .agg(F.avg("taxa_alfabetizacao").alias("__pub"))
    )
    ind = _indicator(src).where(F.col("indicador_alfabetizacao").isNotNull())
    diff = F.abs(F.col("indicador_alfabetizacao") - F.col("__pub"))
    return (
        ind.join(published, ["ano", "id_municipio", "rede"])
        .groupBy("ano", "rede")
        .agg(
            F.count(F.lit(1)).alias("pares"),
            round2(F.avg(diff)).alias("media_diferenca_abs"),
            round2(F.max(diff)).alias("maior_diferenca_abs"),
        )
    )


def cutoff_divergence_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality and year, how often the official code disagrees with
    the score-derived flag."""
    clean = _clean(Sources(spark, root))
    differ = F.col("alfabetizado_original") != F.col("alfabetizado_calculado")
    return (
        clean.groupBy("ano", "id_municipio")
        .agg(
            F.count(F.col("alfabetizado_calculado")).alias("avaliados"),
            F.count(F.when(differ, F.lit(1))).alias("divergencias"),
        )
        .withColumn("pct_divergencia", ratio_percent("divergencias", "avaliados"))
    )


def _valid_scored() -> Column:
    p = F.col("proficiencia")
    return F.col("registro_valido") & p.isNotNull() & ~F.isnan(p)


def weighted_mean_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean score by year, municipality and network over valid
    scored records."""
    clean = _clean(Sources(spark, root))
    use = _valid_scored() & F.col("peso_aluno").isNotNull()
    return metrics.weighted_mean(
        clean, ["ano", "id_municipio", "rede"], "proficiencia", "peso_aluno", use,
        "alunos_com_nota", "media_proficiencia",
    )


def approx_distinct_students(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct students per year (HyperLogLog++), with the exact
    row count beside it."""
    return sketches.approx_distinct_by(Sources(spark, root).alunos, ["ano"], "id_aluno", rsd)


def score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile scores per year and state
    over valid scored records (unweighted)."""
    src = Sources(spark, root)
    scored = _clean(src).where(_valid_scored()).select("ano", "id_municipio", "proficiencia")
    states = lit.unit_attribute(src.diretorio, "sigla_uf")
    df = scored.join(states, "id_municipio", "left")
    return sketches.quantiles_by(df, ["ano", "sigla_uf"], "proficiencia", {"p10": 0.1, "p50": 0.5, "p90": 0.9})


# ---------------------------------------------------------------- quality


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the targets-versus-results table."""
    return quality.null_profile(_targets_vs_results(Sources(spark, root)), TVR_NULL_COLUMNS)


TVR_NULL_COLUMNS = {
    "indicador_alfabetizacao": "indicador_nulo",
    "meta_alfabetizacao": "meta_nula",
    "diferenca_meta": "diferenca_nula",
    "nome_municipio": "municipio_nulo",
}

EVOLUTION_NULL_COLUMNS = {
    "indicador_2023": "indicador_2023_nulo",
    "indicador_2024": "indicador_2024_nulo",
    "variacao_pontos": "variacao_nula",
    "nome_municipio": "municipio_nulo",
}


def duplicate_keys(spark: SparkSession, root: str, keys: tuple[str, ...] = ("id_aluno", "ano")) -> DataFrame:
    """Distinct, repeated and surplus keys and repeated rows of raw students."""
    return quality.duplicate_key_stats(Sources(spark, root).alunos, list(keys))


def orphan_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Municipality codes of student records missing from the directory."""
    src = Sources(spark, root)
    known = src.diretorio.select("id_municipio")
    orphans = (
        src.alunos.select("id_municipio", "id_aluno", "ano")
        .where(F.col("id_municipio").isNotNull())
        .join(known.distinct(), "id_municipio", "left_anti")
    )
    return orphans.groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("id_aluno").alias("alunos"),
        F.count_distinct("ano").alias("anos"),
    )


def directory_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per year, directory municipalities with and without published results
    and with student records."""
    src = Sources(spark, root)
    ids = src.diretorio.select("id_municipio").where(F.col("id_municipio").isNotNull()).distinct()
    # A scalar subquery: Spark evaluates it once and inlines the value.
    n_dir = ids.agg(F.count(F.lit(1))).scalar()

    def present(df: DataFrame, name: str) -> DataFrame:
        pairs = df.select("ano", "id_municipio").where(F.col("ano").isNotNull()).distinct()
        return pairs.join(ids, "id_municipio", "left_semi").groupBy("ano").agg(F.count(F.lit(1)).alias(name))

    years = (
        src.municipio.select("ano").unionByName(src.alunos.select("ano")).where(F.col("ano").isNotNull()).distinct()
    )
    out = (
        years.join(present(src.municipio, "com_resultado"), "ano", "left")
        .join(present(src.alunos, "com_alunos"), "ano", "left")
        .withColumn("municipios_diretorio", n_dir)
    )
    com_res = F.coalesce(F.col("com_resultado"), F.lit(0)).cast("long")
    return out.select(
        "ano",
        F.col("municipios_diretorio").cast("long").alias("municipios_diretorio"),
        com_res.alias("com_resultado"),
        (F.col("municipios_diretorio") - com_res).cast("long").alias("sem_resultado"),
        F.coalesce(F.col("com_alunos"), F.lit(0)).cast("long").alias("com_alunos"),
    )


CONSTRAINT_RULES = [
    quality.Rule("unique", "alunos_tratados", ("id_aluno", "ano")),
    quality.Rule("unique", "indicador_municipio", ("ano", "id_municipio", "rede")),
    quality.Rule("unique", "diretorio_municipio_tratado", ("id_municipio",)),
    quality.Rule("unique", "municipio_tratado", ("ano", "id_municipio", "serie", "rede")),
    quality.Rule("not_null", "alunos_tratados", ("id_aluno", "ano")),
    quality.Rule("not_null", "indicador_municipio", ("indicador_alfabetizacao",)),
    quality.Rule("relationships", "indicador_municipio", ("id_municipio",), "diretorio_municipio_tratado"),
    quality.Rule("relationships", "municipio_tratado", ("id_municipio",), "diretorio_municipio_tratado"),
]


def constraint_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations of declared uniqueness, not-null and referential rules on
    the silver tables."""
    src = Sources(spark, root)
    # Several rules read the cleaned rows and the indicator: compute each once.
    clean = materialize(_clean(src), "constraint_checks/alunos_tratados")
    tables = {
        "alunos_tratados": clean,
        "indicador_municipio": materialize(lit.weighted_indicator(clean), "constraint_checks/indicador_municipio"),
        "diretorio_municipio_tratado": _directory(src),
        "municipio_tratado": lit.clean_municipal_results(src.municipio),
    }
    return quality.check_rules(CONSTRAINT_RULES, tables)


def _metric_rows(one_row: DataFrame, table: str) -> DataFrame:
    cols = one_row.columns
    return one_row.select(
        F.lit(table).alias("tabela"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("metrica"), F.col(c).cast("long").alias("valor")) for c in cols])).alias("m"),
    ).select("tabela", "m.metrica", "m.valor")


def gold_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and duplicate-key counts of the two main gold tables."""
    src = Sources(spark, root)
    # Both gold tables start from the indicator: compute it once.
    indicator = materialize(_indicator(src), "gold_quality_report/indicador_municipio")
    directory = _directory(src)
    tvr = lit.targets_vs_results(indicator, _latest(src), directory)
    evo = lit.indicator_evolution(indicator, directory)
    parts = [
        _metric_rows(quality.null_profile(tvr, TVR_NULL_COLUMNS), "metas_resultados_municipio"),
        _metric_rows(quality.repeated_keys(tvr, ["ano", "id_municipio"]), "metas_resultados_municipio"),
        _metric_rows(quality.null_profile(evo, EVOLUTION_NULL_COLUMNS), "evolucao_indicador_municipio"),
        _metric_rows(quality.repeated_keys(evo, ["id_municipio"]), "evolucao_indicador_municipio"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- dimension filters


def busiest_state(src: Sources, year: int) -> str:
    """The state with the most student records in ``year`` (ties: smallest
    code). Used as the default state of the sampling jobs."""
    per_unit = src.alunos.where(F.col("ano") == F.lit(year)).groupBy("id_municipio").agg(F.count(F.lit(1)).alias("n"))
    states = lit.unit_attribute(src.diretorio, "sigla_uf")
    row = (
        per_unit.join(states, "id_municipio")
        .groupBy("sigla_uf")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.col("n").desc(), F.col("sigla_uf").asc())
        .first()
    )
    if row is None:
        raise ValueError(f"no student record of {year} matches the directory")
    return row["sigla_uf"]


def students_of_state(src: Sources, sigla_uf: str, ano: int) -> DataFrame:
    """Student records of one year whose municipality the directory lists
    under ``sigla_uf`` (exact text)."""
    dim = src.diretorio.where(F.col("sigla_uf") == F.lit(sigla_uf))
    rows = src.alunos.where(F.col("ano") == F.lit(int(ano)))
    return joins.filter_by_dimension(rows, dim, "id_municipio").select(*lit.STUDENT_COLUMNS)


def filter_by_dimension(spark: SparkSession, root: str, sigla_uf: str | None = None, ano: int = 2024) -> DataFrame:
    """Student records of one state and year; the state defaults to the one
    with the most records that year."""
    src = Sources(spark, root)
    state = sigla_uf if sigla_uf is not None else busiest_state(src, ano)
    return students_of_state(src, state, ano)


def bounded_sample(
    spark: SparkSession, root: str, sigla_uf: str | None = None, ano: int = 2024, limite: int = 500
) -> DataFrame:
    """Up to ``limite`` student records of one state and year in a fixed
    total order (a distributed top-k)."""
    src = Sources(spark, root)
    state = sigla_uf if sigla_uf is not None else busiest_state(src, ano)
    rows = students_of_state(src, str(state), int(ano))
    return joins.ordered_sample(rows, asc_nulls_last_all(lit.STUDENT_COLUMNS), int(limite))
