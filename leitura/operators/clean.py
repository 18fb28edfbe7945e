"""Cleaning operators: typing, flags, one best row per key, distinct rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leitura.functions import at_least, code_is_one


def conform(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select ``types``' columns in order, each cast to its type.

    A value that cannot be read as the target type becomes NULL instead of
    failing the job. Columns that already have the type pass unchanged.
    """
    fields = dict(df.dtypes)
    cols = []
    for name, typ in types.items():
        c = F.col(name)
        cols.append((c if fields.get(name) == typ else c.try_cast(typ)).alias(name))
    return df.select(*cols)


def flag_valid(
    df: DataFrame,
    codes: Sequence[str],
    out: str = "registro_valido",
) -> DataFrame:
    """Turn each code column into "code is 1" (three-valued) and AND them.

    The code columns are replaced by booleans; no row is dropped. The
    conjunction is false when any flag is false, true when all are true and
    NULL otherwise.
    """
    flags = {c: code_is_one(c) for c in codes}
    df = df.withColumns(flags)
    both = None
    for c in codes:
        both = F.col(c) if both is None else both & F.col(c)
    return df.withColumn(out, both)


def flag_threshold(
    df: DataFrame,
    score: str,
    cutoff: float,
    out: str,
) -> DataFrame:
    """Add ``out`` = score >= cutoff (inclusive; NULL without a score, false on NaN)."""
    return df.withColumn(out, at_least(score, cutoff))


def official_flag(code: str) -> Column:
    """An official yes/no code read as a never-NULL boolean (code is 1)."""
    return F.coalesce(code_is_one(code), F.lit(False))


def keep_best(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    NULL key values form a group of their own. ``order`` should be total
    (ending in every column that can differ) so that the result does not
    depend on row order or partitioning. Catalyst plans ``row_number() = 1``
    as a partial top-1 before the shuffle and a final top-1 after it, so a
    hot key is reduced on the map side instead of landing whole in one task.

    A 64-bit hash of the keys leads the window partition spec. It does not
    change the groups (it is a function of the keys) but gives the sorts a
    discriminating 8-byte prefix: keys that share long common prefixes
    (student ids) would otherwise force a full row comparison each time.
    """
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def keep_best_of_many(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``keep_best`` for large tables whose keys seldom repeat.

    Cutting such a table down before the shuffle sorts whole input files and
    removes next to nothing. Here rows are dealt out by key as they come and
    sorted afterwards, in shares that shrink as the shuffle gets more
    partitions. Only rows that lack part of their key, which all fall into the
    same few groups, are cut down first.
    """
    complete = reduce(and_, [F.col(k).isNotNull() for k in keys])
    return keep_best(df.where(complete).repartition(*keys), keys, order).unionByName(keep_best(df.where(~complete), keys, order))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal. Keys are not made unique."""
    return df.distinct()
