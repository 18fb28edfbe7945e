"""Column expressions on small made-up rows, odd values included."""

from __future__ import annotations

import math


from leitura.functions import at_least, code_is_one, decode_label, numeral_to_double, round2, strip_ws
from leitura.plans.literacy import NETWORK_LABELS


def test_code_is_one(spark):
    cases = [("1", True), (" 1\t", True), ("+1", True), ("01", True), (" 1", True),
             ("0", False), ("2", False), ("-1", False), ("10", False),
             ("x", None), ("", None), ("1.0", None), (None, None), ("1 1", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(code_is_one("c")).collect()]
    assert got == [e for _, e in cases]


def test_strip_ws_unicode(spark):
    df = spark.createDataFrame([(" sp ",), ("SP\t",), (" sp",), (" s p　",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["sp", "SP", "sp", "s p", None]


def test_round2_half_away_from_zero(spark):
    vals = [0.125, -0.125, 2.675, 1.005, -0.001, 50.015, 100.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got[0] == 0.13 and got[1] == -0.13
    assert got[3] == 1.0  # 1.005 is stored just below the tie
    assert got[4] == 0.0 and math.copysign(1, got[4]) == 1.0  # never -0.0
    assert got[6] == 100.0 and got[7] is None


def test_at_least_cutoff(spark):
    df = spark.createDataFrame([(743.0,), (742.75,), (float("nan"),), (None,), (800.0,)], "p double")
    assert [r[0] for r in df.select(at_least("p", 743)).collect()] == [True, False, False, None, True]


def test_decode_label_keeps_unknown(spark):
    labels = ["Municipal", " municipal ", "MUNICIPAL", "\tEstadual", "Privada", "Federal", "Pública", " Pública", "pública", None]
    df = spark.createDataFrame([(x,) for x in labels], "r string")
    got = [r[0] for r in df.select(decode_label("r", NETWORK_LABELS)).collect()]
    assert got == ["3", "3", "3", "2", "4", "1", "Pública", " Pública", "pública", None]


def test_numeral_to_double(spark):
    df = spark.createDataFrame([("742.250000000",), ("1e3",), ("-.5",), ("abc",), ("NaN",), (" 1",), (None,)], "t string")
    assert [r[0] for r in df.select(numeral_to_double("t")).collect()] == [742.25, 1000.0, -0.5, None, None, None, None]


def _expected_code(text):
    """The rule in plain Python: strip Unicode white space; an integer
    numeral equal to 1 is true, another integer numeral false, else unknown."""
    import re

    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[+-]?[0-9]+", t):
        return int(t) == 1
    return None


def test_code_is_one_matches_the_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Digits, signs, dots, letters and several kinds of white space.
    alphabet = "0123456789+-.x1 \t  　"
    texts = st.one_of(st.none(), st.text(alphabet=alphabet, max_size=5))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(texts, min_size=40, max_size=80))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "c string")
        got = [r[0] for r in df.select(code_is_one("c")).collect()]
        assert got == [_expected_code(v) for v in values]

    check()
