"""Give student records whose municipality code the directory lacks their right
municipality, or a reason why none can be found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.functions import strip_ws
from leitura.plans import layers
from leitura.plans.sources import Sources


def find_repairs(students: DataFrame, directory: DataFrame) -> DataFrame:
    """(id_municipio, id_escola, linhas, id_municipio_corrigido, motivo) for each
    code and school of records whose code the directory lacks.

    A code that, without surrounding white space, is the full or the six-digit
    code of exactly one municipality stands for that one (``codigo``). Otherwise
    the school's other records decide, if they name one municipality (``escola``).
    If they name several the case is ``escola_ambigua``, if there are none
    ``desconhecido``, and the code stays unrepaired.
    """
    known = directory.select("id_municipio").distinct()
    # One row for each code and school: all later joins are that small.
    pairs = students.groupBy("id_municipio", "id_escola").agg(F.count("*").alias("linhas"))
    orphans = pairs.join(known, "id_municipio", "left_anti")
    codes = directory.select("id_municipio", F.explode(F.array("id_municipio", "id_municipio_6")).alias("code"))
    codes = codes.groupBy("code").agg(F.min("id_municipio").alias("by_code"), F.max("id_municipio").alias("other")).where("by_code = other")
    schools = pairs.join(known, "id_municipio", "left_semi").groupBy("id_escola").agg(F.min("id_municipio").alias("by_school"), F.max("id_municipio").alias("last"))
    found = orphans.withColumn("code", strip_ws("id_municipio")).join(codes.drop("other"), "code", "left").join(schools, "id_escola", "left")
    one = F.col("by_school") == F.col("last")
    return found.select(
        "id_municipio", "id_escola", "linhas",
        F.coalesce("by_code", F.when(one, F.col("by_school"))).alias("id_municipio_corrigido"),
        F.when(F.col("by_code").isNotNull(), "codigo").when(one, "escola").when(F.col("by_school").isNotNull(), "escola_ambigua").otherwise("desconhecido").alias("motivo"),
    )


def repair_municipality_codes(spark: SparkSession, root: str) -> DataFrame:
    """Write all student records with the repaired code beside the delivered one
    (``silver.alunos_municipio_corrigido``), and return the repairs.

    Records whose code the directory has keep it and have no reason; unrepaired
    ones have a reason and no code.
    """
    src = Sources(spark, root)
    repairs = layers.publish(find_repairs(src.alunos, src.diretorio), layers.SILVER, "correcoes_municipio")
    fixes = repairs.drop("linhas").toDF("code", "school", "id_municipio_corrigido", "motivo")
    match = F.col("id_municipio").eqNullSafe(F.col("code")) & F.col("id_escola").eqNullSafe(F.col("school"))
    records = src.alunos.join(fixes, match, "left").drop("code", "school")
    kept = F.when(F.col("motivo").isNull(), F.col("id_municipio")).otherwise(F.col("id_municipio_corrigido"))
    layers.publish(records.withColumn("id_municipio_corrigido", kept), layers.SILVER, "alunos_municipio_corrigido")
    return repairs
