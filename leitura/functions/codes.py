"""Text codes: whitespace stripping, integer code tests and label decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces, ...).
# Spark's own trim() only removes ASCII spaces.
_EDGE_WS = r"(?U)^\s+|\s+$"

# An integer numeral equal to one ("1", "+1", "001") and any integer numeral.
_ONE = r"^\+?0*1$"
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def code_is_one(c: Column | str) -> Column:
    """Three-valued test that a text code is the integer 1.

    True when the text, ignoring surrounding white space, is an integer
    numeral equal to 1; false for any other integer numeral; NULL for NULL
    and for text that is not an integer numeral ('x', '', '1.0').
    """
    raw = _col(c)
    t = strip_ws(raw)
    # Almost every value is exactly '1' or '0': decide those by equality and
    # leave the regular expressions to the rest.
    return (
        F.when(raw == F.lit("1"), F.lit(True))
        .when(raw == F.lit("0"), F.lit(False))
        .when(t.rlike(_ONE), F.lit(True))
        .when(t.rlike(_INTEGER), F.lit(False))
    )


def decode_label(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map labels to codes after trimming and lower-casing.

    ``mapping`` keys are lower-case labels. A label that is not a key is
    returned exactly as read (untrimmed, in its own case); NULL stays NULL.
    """
    raw = _col(c)
    key = F.lower(strip_ws(raw))
    out = None
    for label, code in mapping.items():
        cond = key == F.lit(label.lower())
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return raw if out is None else out.otherwise(raw)
