"""Domain rules of the child-literacy indicator and one function per table.

Inputs are the source tables as delivered (``alunos`` student records,
``municipio`` and ``uf`` published results, ``diretorio_municipio`` the
municipality directory and the three wide target tables). Every function is
a pure DataFrame -> DataFrame step; the caller decides what to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leitura.functions import asc_nulls_last_all, best_score_first, decode_label, strip_ws
from leitura.operators.clean import conform, flag_threshold, flag_valid, keep_best_of_many, official_flag
from leitura.operators.joins import attach_by_rule, enrich
from leitura.operators.metrics import (
    compare_to_target,
    pair_periods,
    summarize_attainment,
    trend,
    weighted_rate,
)
from leitura.operators.quality import validity_report
from leitura.operators.reshape import unpivot_years

# Inclusive score cut-off for a literate student.
CUTOFF = 743.0

# Network labels of the target tables (trimmed, lower-cased) -> network codes.
NETWORK_LABELS = {"federal": "1", "estadual": "2", "municipal": "3", "privada": "4"}

# Label of the public network in the state and national targets, and the
# atomic student network codes it covers (federal, state, municipal).
PUBLIC_LABEL = "Pública"
PUBLIC_MEMBERS = ("1", "2", "3")

# Student network codes whose weighted rate is the national public figure.
NATIONAL_PUBLIC_NETWORKS = ("2", "3")

# The municipal network code used by the gold tables.
MUNICIPAL_NETWORK = "3"

# Prefix of the wide yearly target columns (meta_alfabetizacao_2024 ...).
TARGET_PREFIX = "meta_alfabetizacao_"

STUDENT_COLUMNS = [
    "ano", "id_municipio", "id_escola", "id_aluno", "serie", "rede",
    "presenca", "preenchimento_caderno", "alfabetizado", "proficiencia", "peso_aluno",
]
STUDENT_KEY = ["id_aluno", "ano"]

# Tie order after the score when one record per student and year is kept.
STUDENT_TIES = [
    "id_municipio", "id_escola", "serie", "rede",
    "presenca", "preenchimento_caderno", "alfabetizado", "peso_aluno",
]

CLEAN_STUDENT_COLUMNS = [
    "ano", "id_municipio", "id_escola", "id_aluno", "serie", "rede",
    "presenca", "preenchimento_caderno", "alfabetizado_original", "proficiencia",
    "alfabetizado_calculado", "peso_aluno", "registro_valido",
]

INDICATOR_COLUMNS = [
    "ano", "id_municipio", "rede", "qtd_alunos", "peso_total",
    "peso_alfabetizados", "indicador_alfabetizacao",
]

LEVEL_COLUMNS = [f"proporcao_aluno_nivel_{i}" for i in range(9)]

MUNICIPAL_RESULT_TYPES = {
    "ano": "bigint",
    "id_municipio": "string",
    "serie": "bigint",
    "rede": "string",
    "taxa_alfabetizacao": "double",
    "media_portugues": "double",
    **{c: "double" for c in LEVEL_COLUMNS},
}

DIRECTORY_COLUMNS = [
    "id_municipio", "id_municipio_6", "nome", "id_uf", "sigla_uf",
    "nome_uf", "nome_regiao", "capital_uf", "amazonia_legal", "ddd",
]


def student_order(extra: list | None = None) -> list:
    """Best-first order of records of one student and year."""
    return best_score_first("proficiencia") + asc_nulls_last_all(STUDENT_TIES) + (extra or [])


# ---------------------------------------------------------------- silver


def best_student_rows(alunos: DataFrame) -> DataFrame:
    """The highest-scoring raw record per (id_aluno, ano), with a total tie
    order; the 11 record columns unchanged."""
    return keep_best_of_many(alunos.select(*STUDENT_COLUMNS), STUDENT_KEY, student_order())


def flag_students(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attendance, booklet, validity and literacy flags of student records
    (the 13 cleaned columns, plus ``keep``)."""
    df = rows.withColumn("alfabetizado_original", official_flag("alfabetizado"))
    df = flag_valid(df, ["presenca", "preenchimento_caderno"])
    df = flag_threshold(df, "proficiencia", CUTOFF, "alfabetizado_calculado")
    return df.select(*CLEAN_STUDENT_COLUMNS, *keep)


def clean_students(alunos: DataFrame) -> DataFrame:
    """One cleaned row per student and year (``alunos_tratados``)."""
    return flag_students(best_student_rows(alunos))


def weighted_indicator(clean: DataFrame) -> DataFrame:
    """Weighted literacy rate by year, municipality and network
    (``indicador_municipio``)."""
    return weighted_rate(clean, ["ano", "id_municipio", "rede"]).select(*INDICATOR_COLUMNS)


def yearly_quality(clean: DataFrame) -> DataFrame:
    """Yearly validity and disagreement counts (``controle_qualidade_ano``)."""
    return validity_report(clean, ["ano"])


def clean_municipal_results(municipio: DataFrame) -> DataFrame:
    """Published municipal results with fixed column types (``municipio_tratado``)."""
    return conform(municipio, MUNICIPAL_RESULT_TYPES)


def clean_state_results(uf: DataFrame) -> DataFrame:
    """The four key columns of published state results with a normalised
    state code (``uf_tratado``)."""
    return uf.select(
        F.col("ano").try_cast("bigint").alias("ano"),
        F.upper(strip_ws("sigla_uf")).alias("sigla_uf"),
        F.col("rede").cast("string").alias("rede"),
        F.col("serie").try_cast("bigint").alias("serie"),
    )


def distinct_directory(directory: DataFrame) -> DataFrame:
    """The directory without whole-row repeats (``diretorio_municipio_tratado``)."""
    return directory.distinct()


def decode_network(c):
    """Network label -> code; unknown labels such as 'Pública' unchanged."""
    return decode_label(c, NETWORK_LABELS)


def _unpivot_targets(df: DataFrame, ids: list) -> DataFrame:
    return unpivot_years(df, ids, TARGET_PREFIX, "ano_meta", "meta_alfabetizacao")


def unpivot_municipal_targets(meta: DataFrame) -> DataFrame:
    """Long-form municipal targets (``meta_municipio_tratada``)."""
    return _unpivot_targets(
        meta,
        [
            F.col("ano").alias("ano_referencia"),
            F.col("id_municipio").cast("string").alias("id_municipio"),
            decode_network("rede").alias("rede"),
            "taxa_alfabetizacao",
            "nivel_alfabetizacao",
            "percentual_participacao",
        ],
    )


def unpivot_state_targets(meta: DataFrame) -> DataFrame:
    """Long-form state targets (``meta_uf_tratada``); the state code is kept as read."""
    return _unpivot_targets(
        meta,
        [
            F.col("ano").alias("ano_referencia"),
            "sigla_uf",
            decode_network("rede").alias("rede"),
            "taxa_alfabetizacao",
            "percentual_participacao",
        ],
    )


def unpivot_national_targets(meta: DataFrame) -> DataFrame:
    """Long-form national targets (``meta_brasil_tratada``)."""
    return _unpivot_targets(
        meta,
        [
            F.col("ano").alias("ano_referencia"),
            decode_network("rede").alias("rede"),
            "taxa_alfabetizacao",
            "percentual_participacao",
        ],
    )


def geography(directory: DataFrame) -> DataFrame:
    """Directory attributes keyed by id_municipio, ``nome`` as nome_municipio."""
    return directory.select(
        "id_municipio",
        F.col("nome").alias("nome_municipio"),
        "sigla_uf", "nome_uf", "nome_regiao", "capital_uf", "amazonia_legal", "ddd",
    )


def unit_attribute(directory: DataFrame, attribute: str) -> DataFrame:
    """One ``attribute`` per id_municipio: the smallest when the directory
    disagrees with itself."""
    return directory.groupBy("id_municipio").agg(F.min(attribute).alias(attribute))


def attach_official_results(indicator: DataFrame, results: DataFrame) -> DataFrame:
    """Indicator rows beside published results of the same year, municipality
    and network (left join; serie is not a key)."""
    return enrich(indicator, results, ["ano", "id_municipio", "rede"])


def join_municipal_targets(df: DataFrame, targets: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join long municipal targets on id_municipio, rede and
    ano = ano_referencia (the publication year), carrying ``columns`` of the
    target rows. Each row repeats once per target row."""
    t = targets.select(
        F.col("id_municipio").alias("__mid"),
        F.col("rede").alias("__mrede"),
        F.col("ano_referencia").alias("__ref"),
        *[F.col(c).alias(f"__t_{c}") for c in columns],
    )
    j = df.join(
        t,
        (df["id_municipio"] == t["__mid"]) & (df["rede"] == t["__mrede"]) & (df["ano"] == t["__ref"]),
        "left",
    )
    return j.select(*df.columns, *[F.col(f"__t_{c}").alias(c) for c in columns])


def attach_municipal_targets(indicator: DataFrame, targets: DataFrame) -> DataFrame:
    """Fan indicator rows out to the municipal targets published that year,
    with the gap to each."""
    df = join_municipal_targets(
        indicator.select("ano", "id_municipio", "rede", "indicador_alfabetizacao"),
        targets,
        ["ano_referencia", "ano_meta", "meta_alfabetizacao"],
    )
    return compare_to_target(df, "indicador_alfabetizacao", "meta_alfabetizacao", reached_name=None)


def attach_state_targets(left: DataFrame, state_targets: DataFrame) -> DataFrame:
    """Attach ``meta_uf`` by state, publication year and target year, with
    the exact-network-or-public rule. ``left`` needs ano, ano_meta, rede,
    sigla_uf."""
    r = state_targets.select(
        F.col("sigla_uf").alias("__uf"),
        F.col("ano_referencia").alias("__ref"),
        F.col("ano_meta").alias("__meta"),
        F.col("rede").alias("__rede"),
        F.col("meta_alfabetizacao").alias("meta_uf"),
    )
    j = attach_by_rule(
        left, r, [("sigla_uf", "__uf"), ("ano", "__ref"), ("ano_meta", "__meta")],
        "rede", "__rede", PUBLIC_MEMBERS, PUBLIC_LABEL,
    )
    return j.drop("__uf", "__ref", "__meta", "__rede")


def attach_national_targets(left: DataFrame, national_targets: DataFrame) -> DataFrame:
    """Attach ``meta_brasil`` by publication and target year with the
    exact-network-or-public rule. ``left`` needs ano, ano_meta, rede."""
    r = national_targets.select(
        F.col("ano_referencia").alias("__ref"),
        F.col("ano_meta").alias("__meta"),
        F.col("rede").alias("__rede"),
        F.col("meta_alfabetizacao").alias("meta_brasil"),
    )
    j = attach_by_rule(
        left, r, [("ano", "__ref"), ("ano_meta", "__meta")],
        "rede", "__rede", PUBLIC_MEMBERS, PUBLIC_LABEL,
    )
    return j.drop("__ref", "__meta", "__rede")


CONSOLIDATED_COLUMNS = (
    ["ano", "id_municipio", "rede", "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao",
     "capital_uf", "amazonia_legal", "ddd", "qtd_alunos", "peso_total", "peso_alfabetizados",
     "indicador_alfabetizacao", "taxa_alfabetizacao", "media_portugues"]
    + LEVEL_COLUMNS
    + ["ano_referencia", "ano_meta", "meta_alfabetizacao", "percentual_participacao",
       "nivel_alfabetizacao", "meta_uf", "meta_brasil", "diferenca_meta"]
)


def consolidated_municipality(
    indicator: DataFrame,
    results: DataFrame,
    directory: DataFrame,
    municipal_targets: DataFrame,
    state_targets: DataFrame,
    national_targets: DataFrame,
) -> DataFrame:
    """One wide row per municipality, year, network and target year
    (``consolidado_municipio``). ``results`` is the cleaned municipal
    results, ``directory`` the distinct directory and the targets are long
    form. Every join is a left join; matched rows repeat once per match, so
    measures must never be summed across ano_meta."""
    res = results.select("ano", "id_municipio", "rede", "taxa_alfabetizacao", "media_portugues", *LEVEL_COLUMNS)
    df = attach_official_results(indicator, res)
    df = enrich(df, geography(directory), ["id_municipio"])
    df = join_municipal_targets(
        df, municipal_targets,
        ["ano_referencia", "ano_meta", "meta_alfabetizacao", "percentual_participacao", "nivel_alfabetizacao"],
    )
    df = attach_state_targets(df, state_targets)
    df = attach_national_targets(df, national_targets)
    df = compare_to_target(df, "indicador_alfabetizacao", "meta_alfabetizacao", reached_name=None)
    return df.select(*CONSOLIDATED_COLUMNS)


# ------------------------------------------------------------------ gold


def latest_target(municipal_targets: DataFrame) -> DataFrame:
    """Latest published target per (id_municipio, rede, ano_meta): highest
    ano_referencia, then the largest target. A revision published after the
    target year still wins (this is not an as-of lookup)."""
    best = F.max(F.struct("ano_referencia", "meta_alfabetizacao")).alias("__b")
    return (
        municipal_targets.groupBy("id_municipio", "rede", "ano_meta")
        .agg(best)
        .select(
            "id_municipio", "rede",
            F.col("__b.ano_referencia").alias("ano_referencia"),
            "ano_meta",
            F.col("__b.meta_alfabetizacao").alias("meta_alfabetizacao"),
        )
    )


def match_target_year(indicator: DataFrame, latest: DataFrame, network: str | None = MUNICIPAL_NETWORK) -> DataFrame:
    """Indicator rows inner-joined to the latest target for the same year
    (ano = ano_meta). With ``network`` set, both sides keep that network
    only; otherwise networks must be equal."""
    r = latest.select(
        "id_municipio",
        F.col("rede").alias("__rede"),
        F.col("ano_meta").alias("ano"),
        "ano_referencia",
        "meta_alfabetizacao",
    )
    if network is not None:
        left = indicator.where(F.col("rede") == F.lit(network))
        r = r.where(F.col("__rede") == F.lit(network)).drop("__rede")
        return left.join(r, ["id_municipio", "ano"], "inner")
    r = r.withColumnRenamed("__rede", "rede")
    return indicator.join(r, ["id_municipio", "ano", "rede"], "inner")


def targets_vs_results(indicator: DataFrame, latest: DataFrame, directory: DataFrame) -> DataFrame:
    """Municipal-network result of each year against that year's latest
    municipal target, with geography, gap and attainment
    (``metas_resultados_municipio``)."""
    df = match_target_year(indicator, latest)
    df = enrich(df, geography(directory).select("id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao"), ["id_municipio"])
    df = compare_to_target(df, "indicador_alfabetizacao", "meta_alfabetizacao")
    return df.select(
        "ano", "id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao",
        "indicador_alfabetizacao", "meta_alfabetizacao", "diferenca_meta", "atingiu_meta",
    )


def municipal_pairs(indicator: DataFrame, before: int = 2023, after: int = 2024, network: str = MUNICIPAL_NETWORK) -> DataFrame:
    """Each municipality's rate of ``network`` in two years, both non-NULL."""
    return pair_periods(
        indicator.where(F.col("rede") == F.lit(network)),
        ["id_municipio"], "ano", "indicador_alfabetizacao", before, after,
        f"indicador_{before}", f"indicador_{after}",
    )


def indicator_evolution(indicator: DataFrame, directory: DataFrame) -> DataFrame:
    """Municipal-network change from 2023 to 2024 with geography and a trend
    label (``evolucao_indicador_municipio``)."""
    pairs = municipal_pairs(indicator)
    geo = geography(directory).select("id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao")
    df = trend(enrich(pairs, geo, ["id_municipio"]), "indicador_2023", "indicador_2024")
    return df.select(
        "id_municipio", "nome_municipio", "sigla_uf", "nome_uf", "nome_regiao",
        "indicador_2023", "indicador_2024", "variacao_pontos", "situacao_evolucao",
    )


def state_summary(tvr: DataFrame) -> DataFrame:
    """Per year and state: municipalities compared, unweighted mean indicator
    and target, and count and share reaching the target (``resumo_uf``)."""
    return summarize_attainment(tvr, ["ano", "sigla_uf"])


def export_indicator(indicator: DataFrame) -> DataFrame:
    """Seven-column extract of the indicator with numeric measures."""
    return indicator.select(
        "ano", "id_municipio", "rede",
        F.col("qtd_alunos").try_cast("bigint").alias("total_alunos"),
        F.col("peso_total").try_cast("double").alias("peso_total"),
        F.col("peso_alfabetizados").try_cast("double").alias("peso_alfabetizados"),
        F.col("indicador_alfabetizacao").try_cast("double").alias("indicador"),
    )
