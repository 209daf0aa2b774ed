"""The text parsers agree with a direct reading of the accepted grammar on generated strings."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlake.functions import text as T

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
INTEGER = re.compile(r"[+-]?[0-9]+")
WS = " \t\n\r"


def expected_number(text: str | None):
    if text is None or text == "":
        return None
    body = text.strip(WS)
    if DECIMAL.fullmatch(body) or SPECIAL.fullmatch(body):
        return float(body)
    return None


def expected_integer(text: str | None):
    if text is None:
        return None
    body = text.strip(WS)
    if INTEGER.fullmatch(body):
        value = int(body)
        return value if -(2**63) <= value < 2**63 else None
    return None


pieces = st.sampled_from(
    ["", " ", "\t", "+", "-", ".", "e", "E", "0", "1", "7", "9", "12", "x", "d", "f", "nan", "NaN", "inf",
     "Infinity", "0x1p3", "99999999999999999999", "1_0", "٣"]
)
texts = st.lists(pieces, min_size=0, max_size=5).map("".join)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_number_and_integer_parsers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", T.parse_number(F.col("s")).alias("n"), T.parse_integer(F.col("s")).alias("i")).collect()
    for r in rows:
        assert _same(r.n, expected_number(r.s)), (r.s, r.n)
        assert _same(r.i, expected_integer(r.s)), (r.s, r.i)
