"""Column expressions shared by the text operators. All of them run inside
Spark's own expression engine."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+"), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body``
    uses it (also inside its own lambdas)."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def overlap(items: Column, shift: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(items[i], items[i + shift])`` for every i where both exist."""

    def pairs(a: Column) -> Column:
        n = F.greatest(F.size(a) - shift, F.lit(0))
        return F.zip_with(F.slice(a, F.lit(1), n), F.slice(a, F.lit(1 + shift), n), combine)

    return let(items, pairs)


def widen(items: Column, width: int, target: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Values over windows of ``target`` items from values over windows of
    ``width``, for a ``combine`` under which windows may overlap. Each step at
    most doubles the width, so the cost is logarithmic in ``target``."""
    while width < target:
        shift = min(width, target - width)
        items = overlap(items, shift, combine)
        width += shift
    return items


def window_hashes(word_array: Column, size: int) -> Column:
    """One 64-bit hash for every ``size`` consecutive words."""
    return widen(F.transform(word_array, lambda w: F.xxhash64(w)), 1, size, lambda a, b: F.xxhash64(a, b))


def window_minima(values: Column, size: int) -> Column:
    """The least value in every ``size`` consecutive ones."""
    return widen(values, 1, size, lambda a, b: F.least(a, b))


def starts(lengths: Column) -> Column:
    """Where each piece begins when pieces of these lengths are laid end to
    end, from 0. Sums over blocks of 64 keep long arrays cheap."""
    zero = F.lit(0).cast("long")

    def total(part: Column) -> Column:
        return F.aggregate(part, zero, lambda acc, x: acc + x)

    def offsets(ln: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(ln) / 64).cast("int")),
            lambda b: total(F.slice(ln, F.lit(1), b * 64)),
        )
        return let(
            blocks,
            lambda before: F.transform(
                ln,
                lambda _, i: F.get(before, F.floor(i / 64).cast("int")) + total(F.slice(ln, i - i % 64 + 1, i % 64)),
            ),
        )

    return let(lengths, offsets)
