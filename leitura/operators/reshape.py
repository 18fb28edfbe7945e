"""Wide-to-long reshaping of yearly columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_columns(df: DataFrame, prefix: str) -> list[tuple[str, int]]:
    """Columns named ``prefix`` + four-digit year, with their years, in order."""
    pat = re.compile(re.escape(prefix) + r"(\d{4})$")
    out = []
    for name in df.columns:
        m = pat.match(name)
        if m:
            out.append((name, int(m.group(1))))
    return out


def unpivot_years(
    df: DataFrame,
    ids: Sequence[Column | str],
    prefix: str,
    year_col: str,
    value_col: str,
) -> DataFrame:
    """One row per input row and per year column holding a non-NULL value.

    The year is parsed from the column name. Values are read as doubles.
    NULL cells yield no row, so a newer NULL never hides an older value.
    This is a narrow transformation (Expand + Filter): no shuffle.
    """
    cols = year_columns(df, prefix)
    if not cols:
        raise ValueError(f"no column named {prefix}YYYY")
    cells = F.array(
        *[
            F.struct(F.lit(year).cast("long").alias(year_col), F.col(name).cast("double").alias(value_col))
            for name, year in cols
        ]
    )
    id_cols = [F.col(c) if isinstance(c, str) else c for c in ids]
    return (
        df.select(*id_cols, F.inline(cells))
        .where(F.col(value_col).isNotNull())
    )
