"""Sort keys used to pick one row per group with a total order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def best_score_first(score: str) -> list[Column]:
    """Highest score first; NaN below every number and NULL below NaN."""
    s = F.col(score)
    rank = F.when(s.isNull(), F.lit(2)).when(F.isnan(s), F.lit(1)).otherwise(F.lit(0))
    return [rank.asc(), s.desc()]


def asc_nulls_last_all(columns: Iterable[str]) -> list[Column]:
    """Ascending order on each column, NULLs last (text in code-point order)."""
    return [F.col(c).asc_nulls_last() for c in columns]
