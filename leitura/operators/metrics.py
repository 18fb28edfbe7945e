"""Metric operators: weighted rates and means, target gaps, period trends and
attainment summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leitura.functions import ratio_percent, round2, safe_ratio


def weighted_sums(
    weight: str,
    valid: str,
    success: str,
    count_name: str = "qtd_alunos",
    total_name: str = "peso_total",
    success_name: str = "peso_alfabetizados",
) -> list[Column]:
    """Aggregates of a weighted rate.

    The count covers all rows. A row adds its weight to the total when
    ``valid`` is true and 0 otherwise; to the success sum when ``valid`` and
    ``success`` are both true and 0 otherwise. A NULL weight adds nothing,
    and a sum with no contribution is NULL.
    """
    w, v, s = F.col(weight), F.col(valid), F.col(success)
    zero = F.lit(0.0)
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.when(v, w).otherwise(zero)).alias(total_name),
        F.sum(F.when(v & s, w).otherwise(zero)).alias(success_name),
    ]


def weighted_rate(
    df: DataFrame,
    by: Sequence[str],
    weight: str = "peso_aluno",
    valid: str = "registro_valido",
    success: str = "alfabetizado_calculado",
    rate_name: str = "indicador_alfabetizacao",
) -> DataFrame:
    """Weighted success rate per group: 100 * success weight / valid weight.

    Rounded half away from zero to 2 decimals; NULL when the valid weight is
    0 or NULL; 0 when no valid row succeeds. Runs as a partial + final
    aggregate, so only one row per group and map task crosses the shuffle
    however skewed the groups are.
    """
    return (
        df.groupBy(*by)
        .agg(*weighted_sums(weight, valid, success))
        .withColumn(rate_name, ratio_percent("peso_alfabetizados", "peso_total"))
    )


def rollup_rate(
    sums: DataFrame,
    by: Sequence[str],
    rate_name: str = "indicador_alfabetizacao",
) -> DataFrame:
    """Re-aggregate pre-aggregated weighted sums to coarser groups.

    Summing partial sums gives the same result as summing the rows (NULL
    when no part contributed), so fine-grained sums can be joined to small
    dimensions before the coarse grouping.
    """
    return (
        sums.groupBy(*by)
        .agg(
            F.sum("qtd_alunos").alias("qtd_alunos"),
            F.sum("peso_total").alias("peso_total"),
            F.sum("peso_alfabetizados").alias("peso_alfabetizados"),
        )
        .withColumn(rate_name, ratio_percent("peso_alfabetizados", "peso_total"))
    )


def weighted_mean(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    use: Column,
    count_name: str,
    mean_name: str,
) -> DataFrame:
    """Weighted mean of ``value`` over rows where ``use`` holds.

    ``count_name`` counts used rows; the mean is rounded to 2 decimals and
    NULL when no row is used or the used weights sum to 0. Groups without a
    used row still appear.
    """
    u = F.coalesce(use, F.lit(False))
    w = F.when(u, F.col(weight))
    return df.groupBy(*by).agg(
        F.count(F.when(u, F.lit(1))).alias(count_name),
        round2(safe_ratio(F.sum(w * F.col(value)), F.sum(w))).alias(mean_name),
    )


def compare_to_target(
    df: DataFrame,
    actual: str,
    target: str,
    gap_name: str = "diferenca_meta",
    reached_name: str | None = "atingiu_meta",
) -> DataFrame:
    """Gap (actual - target, 2 decimals, NULL if either is NULL) and whether
    the target was reached (false, never NULL, if either is NULL)."""
    a, t = F.col(actual), F.col(target)
    df = df.withColumn(gap_name, round2(a - t))
    if reached_name:
        df = df.withColumn(reached_name, F.coalesce(a >= t, F.lit(False)))
    return df


def pair_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    before: int,
    after: int,
    before_name: str,
    after_name: str,
) -> DataFrame:
    """Pair each key's value of an earlier period with that of a later one.

    Keeps keys having a non-NULL value in both periods. Written as one
    conditional aggregation (a single shuffle) rather than a self-join; the
    input must have at most one row per key and period.
    """
    p, v = F.col(period), F.col(value)
    return (
        df.where(p.isin(before, after) & v.isNotNull())
        .groupBy(*keys)
        .agg(
            F.max(F.when(p == F.lit(before), v)).alias(before_name),
            F.max(F.when(p == F.lit(after), v)).alias(after_name),
        )
        .where(F.col(before_name).isNotNull() & F.col(after_name).isNotNull())
    )


def trend(
    df: DataFrame,
    before: str,
    after: str,
    change_name: str = "variacao_pontos",
    label_name: str = "situacao_evolucao",
    up: str = "MELHOROU",
    down: str = "PIOROU",
    flat: str = "ESTAVEL",
) -> DataFrame:
    """Change in points (2 decimals) and an up/down/flat label, no tolerance."""
    b, a = F.col(before), F.col(after)
    return df.withColumn(change_name, round2(a - b)).withColumn(
        label_name,
        F.when(a > b, F.lit(up)).when(a < b, F.lit(down)).otherwise(F.lit(flat)),
    )


def mean2(c: str) -> Column:
    """Unweighted mean of 2-decimal values, rounded to 2 decimals.

    The values are summed exactly as decimal(18,2) so that the result does
    not depend on row order; the sum is then divided as a double.
    """
    col = F.col(c)
    total = F.sum(col.cast("decimal(18,2)")).cast("double")
    return round2(safe_ratio(total, F.count(col)))


def summarize_attainment(
    df: DataFrame,
    by: Sequence[str],
    indicator: str = "indicador_alfabetizacao",
    target: str = "meta_alfabetizacao",
    reached: str = "atingiu_meta",
) -> DataFrame:
    """Per group: rows, unweighted mean indicator and target, and the count
    and share reaching the target (NULL indicators stay in the share's
    denominator). A mean of units, not a weighted rate."""
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("total_municipios"),
            mean2(indicator).alias("media_indicador"),
            mean2(target).alias("media_meta"),
            F.count(F.when(F.col(reached), F.lit(1))).alias("municipios_atingiram_meta"),
        )
        .withColumn(
            "percentual_atingiram_meta",
            ratio_percent("municipios_atingiram_meta", "total_municipios"),
        )
    )
