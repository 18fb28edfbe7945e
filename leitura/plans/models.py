"""Learning jobs of the literacy pipeline: vulnerability profiles of
municipal networks (k-means) and the risk of missing a municipal target (a
classifier evaluated on held-out municipalities).

Features are built with DataFrame aggregates from the student records, so
the heavy work is the same partial + final aggregation as the indicator;
the models then run on one row per municipality with Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.functions import ratio_percent, round2, safe_ratio
from leitura.operators import metrics
from leitura.operators.learning import cluster_profiles, held_out, standardize
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources
from leitura.sources.workspace import materialize

MUNICIPAL = lit.MUNICIPAL_NETWORK

CLUSTER_FEATURES = ["indicador_alfabetizacao", "media_proficiencia", "pct_validos"]


def municipal_features(clean: DataFrame, year: int, network: str = MUNICIPAL) -> DataFrame:
    """Per municipality, for one year and network: weighted literacy rate,
    weighted mean score of valid scored records and share of valid rows."""
    rows = clean.where((F.col("ano") == F.lit(year)) & (F.col("rede") == F.lit(network)))
    p = F.col("proficiencia")
    use = F.coalesce(F.col("registro_valido") & p.isNotNull() & ~F.isnan(p) & F.col("peso_aluno").isNotNull(), F.lit(False))
    w = F.when(use, F.col("peso_aluno"))
    return (
        rows.groupBy("id_municipio")
        .agg(
            *metrics.weighted_sums("peso_aluno", "registro_valido", "alfabetizado_calculado"),
            safe_ratio(F.sum(w * p), F.sum(w)).alias("media_proficiencia"),
            F.count(F.when(F.col("registro_valido"), F.lit(1))).alias("__valid"),
        )
        .select(
            "id_municipio",
            ratio_percent("peso_alfabetizados", "peso_total").alias("indicador_alfabetizacao"),
            round2("media_proficiencia").alias("media_proficiencia"),
            (F.col("__valid") / F.col("qtd_alunos")).alias("pct_validos"),
        )
    )


def vulnerability_clusters(spark: SparkSession, root: str, k: int = 5, year: int = 2024) -> DataFrame:
    """Municipal-network profiles from standardized literacy rate, mean
    score and share of valid rows of ``year``."""
    src = Sources(spark, root)
    feats = municipal_features(lit.clean_students(src.alunos), year)
    complete = feats.where(F.col("indicador_alfabetizacao").isNotNull() & F.col("media_proficiencia").isNotNull() & F.col("pct_validos").isNotNull())
    # The statistics and the iterations reuse the features; write them once
    # to the shared folder so the student scan runs once.
    complete = materialize(complete, "vulnerability_clusters/features")
    z = standardize(complete, CLUSTER_FEATURES)
    z = materialize(z.select("id_municipio", *[f"z_{c}" for c in CLUSTER_FEATURES]), "vulnerability_clusters/standardized")
    grouped = cluster_profiles(z, [f"z_{c}" for c in CLUSTER_FEATURES], k)
    return grouped.select("id_municipio", F.col("grupo").cast("int").alias("grupo"))


# ------------------------------------------------------------ risk model

RISK_NUMERIC = [
    "indicador_alfabetizacao", "media_proficiencia", "pct_validos",
    "taxa_publicada", *[f"nivel_{i}" for i in range(9)], "capital_uf", "amazonia_legal",
]


def risk_features(src: Sources, clean: DataFrame, base_year: int = 2023) -> DataFrame:
    """Features of each municipality from ``base_year`` or fixed attributes."""
    feats = municipal_features(clean, base_year)
    pub = (
        lit.clean_municipal_results(src.municipio)
        .where((F.col("ano") == F.lit(base_year)) & (F.col("rede") == F.lit(MUNICIPAL)))
        .groupBy("id_municipio")
        .agg(
            F.avg("taxa_alfabetizacao").alias("taxa_publicada"),
            *[F.avg(f"proporcao_aluno_nivel_{i}").alias(f"nivel_{i}") for i in range(9)],
        )
    )
    geo = src.diretorio.groupBy("id_municipio").agg(
        F.min("nome_regiao").alias("nome_regiao"),
        F.max("capital_uf").cast("double").alias("capital_uf"),
        F.max("amazonia_legal").cast("double").alias("amazonia_legal"),
    )
    return feats.join(pub, "id_municipio", "full").join(geo, "id_municipio", "left")


def risk_labels(src: Sources, clean: DataFrame, year: int = 2024) -> DataFrame:
    """Municipalities with a ``year`` targets-versus-results row; at risk
    when the target was not reached."""
    targets = lit.latest_target(lit.unpivot_municipal_targets(src.meta_municipio))
    tvr = lit.targets_vs_results(lit.weighted_indicator(clean), targets, lit.distinct_directory(src.diretorio))
    tvr = tvr.where(F.col("ano") == F.lit(year))
    return tvr.groupBy("id_municipio").agg(F.max((~F.col("atingiu_meta")).cast("int")).alias("label"))


def target_risk_model(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Risk (0 to 1) of missing the 2024 municipal target, learnt from 2023
    features on the training municipalities and scored on all."""
    src = Sources(spark, root)
    # Labels and features both start from the cleaned rows; the rows the
    # model needs are written once (only the two years' records).
    clean = materialize(
        lit.clean_students(src.alunos).where(F.col("ano").isin(2023, 2024)), "target_risk_model/alunos_tratados"
    )
    data = risk_labels(src, clean).join(risk_features(src, clean), "id_municipio", "left")
    for c in RISK_NUMERIC:
        data = data.withColumn(c, F.col(c).cast("double"))
    data = data.withColumn("nome_regiao", F.coalesce(F.col("nome_regiao"), F.lit("?")))
    data = data.withColumn("conjunto", F.when(held_out("id_municipio"), F.lit("teste")).otherwise(F.lit("treino")))
    data = materialize(data, "target_risk_model/data")
    imputed = [f"i_{c}" for c in RISK_NUMERIC]
    stages = [
        Imputer(inputCols=RISK_NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="nome_regiao", outputCol="__region", handleInvalid="keep"),
        OneHotEncoder(inputCols=["__region"], outputCols=["__region_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ["__region_vec"], outputCol="__features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="__features", maxIter=60, maxDepth=3, stepSize=0.1, seed=seed),
    ]
    train = data.where(F.col("conjunto") == F.lit("treino"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.select(
        "id_municipio",
        "conjunto",
        (F.col("label") == F.lit(1)).alias("em_risco"),
        vector_to_array("probability")[1].alias("risco"),
    )
