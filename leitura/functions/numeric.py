"""Numeric expressions: half-away-from-zero rounding, safe ratios, cut-offs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral as text: optional sign, digits with an optional fraction,
# optional exponent. JSON numbers always have this form.
_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to 2 decimals, half away from zero, never giving -0.0.

    Scaling by 100 first rounds the binary value itself rather than its
    shortest decimal rendering, so 1.005 (stored as 1.00499...) gives 1.0.
    """
    x = _col(c)
    return F.round(x * F.lit(100.0), 0) / F.lit(100.0) + F.lit(0.0)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    d = _col(den)
    return F.when(d != F.lit(0), _col(num) / d)


def ratio_percent(num: Column | str, den: Column | str) -> Column:
    """round2(100 * num / den), NULL when den is 0 or NULL."""
    return round2(F.lit(100.0) * safe_ratio(num, den))


def at_least(score: Column | str, cutoff: float) -> Column:
    """score >= cutoff; NULL when score is NULL and false when it is NaN.

    Spark orders NaN above every number, so the NaN guard is required.
    """
    s = _col(score)
    return F.when(F.isnan(s), F.lit(False)).otherwise(s >= F.lit(float(cutoff)))


def numeral_to_double(text: Column | str) -> Column:
    """Read a decimal numeral as double; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(_NUMERAL), t.try_cast("double"))
