"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column`; nothing runs Python per
row, so every expression stays inside whole-stage code generation.
"""

from leitura.functions.codes import (
    code_is_one,
    decode_label,
    strip_ws,
)
from leitura.functions.numeric import (
    at_least,
    numeral_to_double,
    ratio_percent,
    round2,
    safe_ratio,
)
from leitura.functions.ordering import asc_nulls_last_all, best_score_first

__all__ = [
    "asc_nulls_last_all",
    "at_least",
    "best_score_first",
    "code_is_one",
    "decode_label",
    "numeral_to_double",
    "ratio_percent",
    "round2",
    "safe_ratio",
    "strip_ws",
]
