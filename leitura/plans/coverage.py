"""Who the assessment covered, at every level of year, place and network.

Distinct counts can't be added up: a student tested in two years counts once over
both. So each year's coverage is stored as the places and networks where every
student, school and municipality was seen, and counts for any set of years come
from these tables alone. A new year adds its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.functions import ratio_percent
from leitura.operators import joins
from leitura.operators.metrics import weighted_sums
from leitura.plans import literacy as lit
from leitura.plans.sources import Sources
from leitura.sources.tables import is_folder
from leitura.sources.workspace import materialize, run_dir
from leitura.sources.writers import write_partitioned

#: Counted units and the column that names each.
UNITS = {"alunos": "id_aluno", "escolas": "id_escola", "municipios": "id_municipio"}

_PLACE = ["nome_regiao", "sigla_uf", "rede"]
_LEVEL = ["todos_anos", "ano", "lugar", "nome_regiao", "sigla_uf", "todas_redes", "rede"]
_SEEN = "unidade string, id string, lugares array<struct<nome_regiao: string, sigla_uf: string, rede: string>>, ano long"
_SUMS = "nome_regiao string, sigla_uf string, rede string, peso_total double, peso_alfabetizados double, ano long"


def _levels(cell: Column) -> Column:
    """The twelve groups that a cell (ano, nome_regiao, sigla_uf, rede) belongs to."""

    def level(all_years: bool, place: str, all_networks: bool) -> Column:
        region = F.lit(None) if place == "brasil" else cell["nome_regiao"]
        state = cell["sigla_uf"] if place == "uf" else F.lit(None)
        values = [
            F.lit(all_years), F.lit(None) if all_years else cell["ano"], F.lit(place), region, state, F.lit(all_networks), F.lit(None) if all_networks else cell["rede"]
        ]
        types = ["boolean", "bigint", "string", "string", "string", "boolean", "string"]
        return F.struct(*[v.cast(t).alias(c) for v, t, c in zip(values, types, _LEVEL)])

    return F.array(*[level(*chosen) for chosen in product((False, True), ("uf", "regiao", "brasil"), (False, True))])


class CoverageStore:
    """Coverage by year in the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def add(self, clean: DataFrame, directory: DataFrame) -> None:
        """Store the years found in ``clean`` (cleaned student rows), replacing
        what was known of them. Other years stay as they are."""
        weights = ["peso_aluno", "registro_valido", "alfabetizado_calculado"]
        place = directory.groupBy("id_municipio").agg(F.min("nome_regiao").alias("nome_regiao"), F.min("sigla_uf").alias("sigla_uf"))
        rows = joins.enrich(clean, place, ["id_municipio"]).select("ano", *_PLACE, *UNITS.values(), *weights)
        # Read three times below; cleaning the records is the dear part.
        rows = materialize(rows, "cobertura-registros")
        here = F.struct(*_PLACE)
        # A student has one row a year, so only schools and municipalities have to be gathered.
        students = rows.select("ano", F.lit("alunos").alias("unidade"), F.col(UNITS["alunos"]).alias("id"), F.array(here).alias("lugares"))
        others = F.array(*[F.struct(F.lit(unit).alias("unidade"), F.col(column).alias("id")) for unit, column in UNITS.items() if unit != "alunos"])
        others = rows.select("ano", here.alias("here"), F.inline(others)).groupBy("ano", "unidade", "id").agg(F.array_sort(F.collect_set("here")).alias("lugares"))
        seen = students.unionByName(others).where("id is not null")
        write_partitioned(seen.hint("rebalance", "ano"), f"{self.base}/vistos", "ano")
        sums = rows.groupBy("ano", *_PLACE).agg(*weighted_sums(*weights)).drop("qtd_alunos")
        write_partitioned(sums.hint("rebalance", "ano"), f"{self.base}/somas", "ano")

    def _read(self, name: str, schema: str, years: Sequence[int] | None) -> DataFrame:
        path = f"{self.base}/{name}"
        rows = self.spark.read.schema(schema).parquet(path) if is_folder(self.spark, path) else self.spark.createDataFrame([], schema)
        return rows if years is None else rows.where(F.col("ano").isin(*years))

    def cube(self, years: Sequence[int] | None = None) -> DataFrame:
        """Exact counts and literacy rate for each of the twelve levels, over all
        stored years or just ``years``.

        Units seen in the same years, places and networks are counted together first,
        so only these few combinations are spread over the levels.
        """
        cells = F.transform("lugares", lambda p: F.struct("ano", *[p[c].alias(c) for c in _PLACE]))
        seen = self._read("vistos", _SEEN, years).groupBy("unidade", "id").agg(F.array_sort(F.flatten(F.collect_list(cells))).alias("cells"))
        alike = seen.groupBy("unidade", "cells").agg(F.count("*").alias("n"))
        counted = alike.select("unidade", "n", F.inline(F.array_distinct(F.flatten(F.transform("cells", _levels)))))
        counted = counted.select(*_LEVEL, *[F.when(F.col("unidade") == unit, F.col("n")).alias(unit) for unit in UNITS])
        sums = self._read("somas", _SUMS, years)
        sums = sums.select(F.inline(_levels(F.struct("ano", *_PLACE))), "peso_total", "peso_alfabetizados")
        totals = counted.unionByName(sums, allowMissingColumns=True).groupBy(*_LEVEL).agg(
            *[F.coalesce(F.sum(unit), F.lit(0)).alias(unit) for unit in UNITS],
            ratio_percent(F.sum("peso_alfabetizados"), F.sum("peso_total")).alias("indicador_alfabetizacao"),
        )
        return totals


def coverage_cube(spark: SparkSession, root: str) -> DataFrame:
    """Students, schools and municipalities covered and the literacy rate, by year
    or over all, by state, region or country, by network or over all."""
    src = Sources(spark, root)
    store = CoverageStore(spark, run_dir(spark, "cobertura"))
    store.add(lit.clean_students(src.alunos), src.diretorio)
    return store.cube()
