"""Data-quality operators: NULL profiles, duplicate keys, validity counts and
declared-constraint checks. They report; none of them fails a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leitura.functions import ratio_percent


def null_profile(df: DataFrame, columns: Mapping[str, str], total_name: str = "total_registros") -> DataFrame:
    """One row: the row count and, per column, the rows where it is NULL.

    ``columns`` maps a column to its output name. NaN is not NULL. An empty
    input gives zeros.
    """
    return df.agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(name) for c, name in columns.items()],
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "duplicados") -> DataFrame:
    """One row: the number of key values found on more than one row.

    A key on three rows counts once. NULL is a key value of its own.
    """
    return (
        df.groupBy(*keys)
        .count()
        .agg(F.count(F.when(F.col("count") > 1, F.lit(1))).alias(name))
    )


def duplicate_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: distinct keys, keys on several rows, surplus rows, and rows
    identical in every column to an earlier row.

    One scan, two partial+final aggregations: whole rows are counted first,
    then the (much smaller) distinct rows are folded into keys.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = rows.groupBy(*keys).agg(
        F.sum("__n").alias("__rows"),
        F.sum(F.col("__n") - F.lit(1)).alias("__repeats"),
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("chaves"),
        F.count(F.when(F.col("__rows") > 1, F.lit(1))).alias("duplicados"),
        F.coalesce(F.sum(F.col("__rows") - F.lit(1)), F.lit(0)).cast("long").alias("excedentes"),
        F.coalesce(F.sum("__repeats"), F.lit(0)).cast("long").alias("linhas_repetidas"),
    )


def validity_report(
    df: DataFrame,
    by: Sequence[str],
    valid: str = "registro_valido",
    official: str = "alfabetizado_original",
    derived: str = "alfabetizado_calculado",
    unit: str = "id_municipio",
) -> DataFrame:
    """Per group: rows, valid and invalid rows (NULL validity is invalid),
    percent valid, official-versus-derived disagreements (NULL comparisons
    not counted, invalid rows included) and distinct non-NULL units."""
    v = F.col(valid)
    differ = F.col(official) != F.col(derived)
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("total_alunos"),
            F.count(F.when(v, F.lit(1))).alias("alunos_validos"),
            F.count(F.when(differ, F.lit(1))).alias("divergencias"),
            F.count_distinct(F.col(unit)).alias("municipios"),
        )
        .withColumn("alunos_invalidos", F.col("total_alunos") - F.col("alunos_validos"))
        .withColumn("pct_validos", ratio_percent("alunos_validos", "total_alunos"))
        .select(*by, "total_alunos", "alunos_validos", "alunos_invalidos", "pct_validos", "divergencias", "municipios")
    )


@dataclass(frozen=True)
class Rule:
    """A declared constraint: ``unique`` or ``not_null`` on ``columns`` of
    ``table``, or ``relationships`` from ``columns`` to ``parent``'s same
    columns."""

    kind: str
    table: str
    columns: tuple[str, ...]
    parent: str | None = None


def _violations(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    t = tables[rule.table]
    cols = list(rule.columns)
    if rule.kind == "unique":
        counted = repeated_keys(t, cols, "violacoes")
    elif rule.kind == "not_null":
        any_null = None
        for c in cols:
            cond = F.col(c).isNull()
            any_null = cond if any_null is None else any_null | cond
        counted = t.agg(F.count(F.when(any_null, F.lit(1))).alias("violacoes"))
    elif rule.kind == "relationships":
        if rule.parent is None:
            raise ValueError("relationships rule needs a parent table")
        keep = None
        for c in cols:
            cond = F.col(c).isNotNull()
            keep = cond if keep is None else keep & cond
        parent_keys = tables[rule.parent].select(*cols).distinct()
        counted = (
            t.select(*cols)
            .where(keep)
            .join(parent_keys, cols, "left_anti")
            .agg(F.count(F.lit(1)).alias("violacoes"))
        )
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return counted.select(
        F.lit(rule.kind).alias("regra"),
        F.lit(rule.table).alias("tabela"),
        F.lit(",".join(cols)).alias("colunas"),
        F.col("violacoes").cast("long").alias("violacoes"),
    )


def check_rules(rules: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule with its violation count (regra, tabela, colunas,
    violacoes). Identical sub-plans share their shuffles."""
    parts = [_violations(r, tables) for r in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
