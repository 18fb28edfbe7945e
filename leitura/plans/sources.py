"""Named access to the source tables of the literacy pipeline."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leitura.sources.tables import read_table

# Source table names as the upstream systems deliver them.
STUDENTS = "alunos"
EVENTS = "eventos_alunos"
DELIVERIES = "entregas_eventos"
DIRECTORY = "diretorio_municipio"
MUNICIPAL_RESULTS = "municipio"
STATE_RESULTS = "uf"
MUNICIPAL_TARGETS = "meta_alfabetizacao_municipio"
STATE_TARGETS = "meta_alfabetizacao_uf"
NATIONAL_TARGETS = "meta_alfabetizacao_brasil"

BATCH_SOURCES = [
    STUDENTS, MUNICIPAL_RESULTS, STATE_RESULTS, DIRECTORY,
    MUNICIPAL_TARGETS, STATE_TARGETS, NATIONAL_TARGETS,
]


class Sources:
    """Lazy readers for the source tables found under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def alunos(self) -> DataFrame:
        return self.table(STUDENTS)

    @cached_property
    def eventos(self) -> DataFrame:
        return self.table(EVENTS)

    @cached_property
    def entregas(self) -> DataFrame:
        return self.table(DELIVERIES)

    @cached_property
    def diretorio(self) -> DataFrame:
        return self.table(DIRECTORY)

    @cached_property
    def municipio(self) -> DataFrame:
        return self.table(MUNICIPAL_RESULTS)

    @cached_property
    def uf(self) -> DataFrame:
        return self.table(STATE_RESULTS)

    @cached_property
    def meta_municipio(self) -> DataFrame:
        return self.table(MUNICIPAL_TARGETS)

    @cached_property
    def meta_uf(self) -> DataFrame:
        return self.table(STATE_TARGETS)

    @cached_property
    def meta_brasil(self) -> DataFrame:
        return self.table(NATIONAL_TARGETS)
