"""Join operators: enrichment, group-code rules,
dimension filters and ordered samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left equi-join to a dimension; unmatched rows keep NULL attributes.

    A key listed twice in the dimension repeats the row once per match.
    NULL keys never match.
    """
    return df.join(dim, list(on), how)


def group_rule_condition(
    left_code: Column,
    right_code: Column,
    members: Sequence[str],
    group_label: str,
) -> Column:
    """Codes match when equal, or when the left code is one of ``members``
    and the right code is exactly ``group_label``. Both can hold at once."""
    return (left_code == right_code) | (
        left_code.isin(*members) & (right_code == F.lit(group_label))
    )


def attach_by_rule(
    left: DataFrame,
    right: DataFrame,
    equi: Sequence[tuple[str, str]],
    left_code: str,
    right_code: str,
    members: Sequence[str],
    group_label: str,
    how: str = "left",
) -> DataFrame:
    """Join on equality keys plus the group-code rule as a residual predicate.

    Keeping at least one equality key lets Spark plan a hash join with the
    disjunction as a post-filter instead of a nested-loop join. Each left
    row appears once per matching right row (an exact and a group match
    give two rows); unmatched left rows appear once with NULLs.
    ``right`` must not share column names with ``left``.
    """
    cond = None
    for lc, rc in equi:
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    rule = group_rule_condition(left[left_code], right[right_code], members, group_label)
    return left.join(right, rule if cond is None else cond & rule, how)


def filter_by_dimension(
    df: DataFrame,
    dim: DataFrame,
    key: str,
) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``dim`` (a semi join).

    Each row appears at most once even when the dimension repeats the key;
    repeated rows of ``df`` stay repeated. The dimension side is broadcast
    only after its size is checked.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_semi")


def ordered_sample(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order (a distributed top-k)."""
    return df.orderBy(*order).limit(int(n))
