"""Compare municipalities with those whose pupils started out most alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.functions import round2
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources
from leitura.sources.workspace import materialize

#: Municipalities held against each other at once; a task's matrix has the square of that.
BLOCK = 1024


def compared_municipalities(results: DataFrame, before: int, after: int) -> DataFrame:
    """(id_municipio, variacao, niveis) of municipal networks that have a rate in both
    years and all shares by level in the earlier one.

    Where a municipality has several rows for a year, each measure is the mean of
    its different values.
    """

    def measure(column: str, year: int) -> str:
        return f"avg(DISTINCT CASE WHEN ano = {int(year)} THEN {column} END)"

    rows = results.where((F.col("rede") == lit.MUNICIPAL_NETWORK) & F.col("ano").isin(before, after))
    change = f"{measure('taxa_alfabetizacao', after)} - {measure('taxa_alfabetizacao', before)}"
    levels = F.array(*[F.expr(measure(c, before)) for c in lit.LEVEL_COLUMNS])
    found = rows.groupBy("id_municipio").agg(F.expr(change).alias("variacao"), levels.alias("niveis"))
    return found.where(F.col("variacao").isNotNull() & ~F.exists("niveis", lambda x: x.isNull()))


def nearest_in_blocks(pairs: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """For each row of one block, the ``k`` nearest rows of another.

    Distances are rounded to 4 decimals, and ties go to the smaller id.
    """
    for batch in pairs:
        for mine, theirs in zip(batch["mine"], batch["theirs"]):
            theirs = sorted(theirs, key=lambda r: r["id_municipio"])
            ids = [r["id_municipio"] for r in theirs]
            levels = np.array([list(r["niveis"]) for r in theirs], dtype=float)
            found = []
            for row in mine:
                gaps = levels - np.array(list(row["niveis"]), dtype=float)
                distance = np.floor((gaps * gaps).sum(axis=1) * 1e4 + 0.5) / 1e4
                order = [i for i in np.argsort(distance, kind="stable")[: k + 1] if ids[i] != row["id_municipio"]][:k]
                found += [(row["id_municipio"], float(distance[i]), ids[i], theirs[i]["variacao"]) for i in order]
            yield pd.DataFrame(found, columns=["id_municipio", "distancia", "par", "variacao_par"])


def compare_with_peers(towns: DataFrame, k: int) -> DataFrame:
    """Each municipality's change beside the mean change of its ``k`` nearest.

    All are held against all, block by block: every pair of blocks is a row that
    gives up to ``k`` candidates for each municipality, and the best of these stay.
    """
    towns = materialize(towns, "municipios_comparados")
    blocks = towns.count() // BLOCK + 1
    block = F.pmod(F.xxhash64("id_municipio"), F.lit(blocks)).alias("block")
    packed = towns.groupBy(block).agg(F.collect_list(F.struct("id_municipio", "variacao", "niveis")).alias("rows"))
    mine = packed.select(F.col("rows").alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    pairs = mine.join(packed.withColumnRenamed("rows", "theirs"), "block").repartition(blocks * blocks).select("mine", "theirs")
    near = pairs.mapInPandas(lambda batches: nearest_in_blocks(batches, k), "id_municipio string, distancia double, par string, variacao_par double")
    peers = near.groupBy("id_municipio").agg(F.slice(F.array_sort(F.collect_list(F.struct("distancia", "par", "variacao_par"))), 1, k).alias("peers"))
    rows = towns.join(peers, "id_municipio", "left").withColumn("peers", F.coalesce("peers", F.array().cast("array<struct<distancia: double, par: string, variacao_par: double>>")))
    total = F.aggregate("peers", F.lit(0.0), lambda s, p: s + p["variacao_par"])
    mean = F.when(F.size("peers") > 0, total / F.size("peers"))
    return rows.select(
        "id_municipio", F.col("peers.par").alias("pares"), round2("variacao").alias("variacao"),
        round2(mean).alias("variacao_pares"), round2(F.col("variacao") - mean).alias("diferenca"),
    )


def peer_progress(spark: SparkSession, root: str, k: int = 10, before: int = 2023, after: int = 2024) -> DataFrame:
    """Each municipality's gain in literacy beside that of the ``k`` municipalities
    whose pupils were spread most alike over the levels of the earlier year."""
    results = lit.clean_municipal_results(Sources(spark, root).municipio)
    return compare_with_peers(compared_municipalities(results, before, after), k)
