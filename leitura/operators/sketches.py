"""Approximate aggregates with stated error bounds (HyperLogLog++ distinct
counts and Greenwald-Khanna quantiles), both mergeable partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, by: Sequence[str], column: str, rsd: float = 0.005) -> DataFrame:
    """Per non-NULL group: exact row count ``linhas`` and an estimate of the
    distinct non-NULL values of ``column`` (``alunos_estimados``).

    ``rsd`` is the sketch's relative standard deviation; 0.005 keeps a 3%
    bound six deviations away. The estimate is capped by the row count,
    which the exact distinct count can never exceed.
    """
    keep = None
    for c in by:
        cond = F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    g = df.where(keep) if keep is not None else df
    return g.groupBy(*by).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.approx_count_distinct(column, rsd).alias("__est"),
    ).select(
        *by, "linhas",
        F.least(F.col("__est"), F.col("linhas")).cast("double").alias("alunos_estimados"),
    )


def quantiles_by(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    accuracy: int = 1_000,
) -> DataFrame:
    """Per group: exact count ``n`` and approximate quantiles of ``column``.

    With ``accuracy`` A the rank error is at most n / A: the default keeps
    it ten times inside 1% of n, while each map task's partial sketch stays
    small (its size grows with A) however many rows the group has.
    """
    names = list(probabilities)
    probs = [float(probabilities[k]) for k in names]
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, probs, accuracy).alias("__q"),
    )
    return agg.select(*by, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
