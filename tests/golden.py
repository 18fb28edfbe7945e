"""A small hand-made set of source rows with hand-worked results.

All rows are made up for the tests. They cover the cut-off, three-valued
validity, a zero denominator, a duplicate that loses, target revisions, a
newer NULL target and a municipality missing from the directory.
"""

from __future__ import annotations

STUDENTS_SCHEMA = (
    "ano bigint, id_municipio string, id_escola string, id_aluno string, serie string, rede string, "
    "presenca string, preenchimento_caderno string, alfabetizado string, proficiencia double, peso_aluno double"
)

# (ano, id_municipio, id_aluno, rede, presenca, caderno, alfabetizado, proficiencia, peso)
_STUDENTS = [
    (2023, "1100015", "a1", "3", "1", "1", "1", 743.0, 1.0),    # on the cut-off
    (2023, "1100015", "a2", "3", "1", "1", "0", 742.75, 3.0),   # just below, heavier
    (2024, "1100015", "a1", "3", "1", "1", "0", 700.0, 1.0),    # duplicate that loses
    (2024, "1100015", "a1", "3", "1", "1", "1", 800.0, 2.0),    # duplicate that wins
    (2024, "1100015", "a2", "3", "1", "1", "1", 740.0, 1.0),    # official flag disagrees
    (2024, "1100015", "a3", "3", "0", "0", "0", None, None),    # absent
    (2024, "1100015", "a4", "3", "x", "1", "1", 790.0, 5.0),    # unknown validity
    (2024, "1100015", "a5", "3", "1", "1", "0", None, 1.0),     # denominator only
    (2024, "1100015", "a6", "2", "1", "1", "1", 760.0, 1.0),    # another network
    (2023, "1100023", "b1", "3", "1", "1", "1", 750.0, 1.0),    # ordinary
    (2024, "1100023", "b1", "3", "1", "0", "0", None, 1.0),     # zero denominator
    (2023, "9999999", "c1", "3", "1", "1", "1", 760.0, 1.0),    # not in the directory
    (2024, "9999999", "c1", "3", "1", "1", "1", 770.0, 1.0),    # unchanged rate
]

DIRECTORY_SCHEMA = (
    "id_municipio string, id_municipio_6 string, nome string, id_uf string, sigla_uf string, "
    "nome_uf string, nome_regiao string, capital_uf bigint, amazonia_legal bigint, ddd string"
)
_DIRECTORY = [
    ("1100015", "110001", "Alfa", "11", "RO", "Rondonia", "Norte", 0, 1, "69"),
    ("1100023", "110002", "Beta", "11", "RO", "Rondonia", "Norte", 0, 1, "69"),
]

TARGETS_SCHEMA = (
    "ano bigint, id_municipio string, rede string, taxa_alfabetizacao double, nivel_alfabetizacao bigint, "
    "percentual_participacao double, meta_alfabetizacao_2024 double, meta_alfabetizacao_2025 double, "
    "meta_alfabetizacao_2026 double, meta_alfabetizacao_2027 double, meta_alfabetizacao_2028 double, "
    "meta_alfabetizacao_2029 double, meta_alfabetizacao_2030 double"
)
# (ano, id_municipio, 2024 target, 2025 target); later years NULL
_TARGETS = [
    (2023, "1100015", 55.0, 60.0),   # superseded
    (2024, "1100015", 50.0, 58.0),   # revision that wins
    (2023, "1100023", 70.0, None),   # survives the newer NULL
    (2024, "1100023", None, 75.0),   # NULL yields no row
    (2023, "9999999", 80.0, None),   # orphan
]


def students(spark):
    rows = [(a, m, "e1", i, "2", r, p, c, f, s, w) for a, m, i, r, p, c, f, s, w in _STUDENTS]
    return spark.createDataFrame(rows, STUDENTS_SCHEMA)


def directory(spark):
    return spark.createDataFrame(_DIRECTORY, DIRECTORY_SCHEMA)


def municipal_targets(spark):
    rows = [(a, m, "Municipal", None, None, None, t24, t25, None, None, None, None, None) for a, m, t24, t25 in _TARGETS]
    return spark.createDataFrame(rows, TARGETS_SCHEMA)
