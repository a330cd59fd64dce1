"""Laws of the two address cleaners on random strings, and worked examples."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotmap.functions.text import address_display, address_query

# Commas, letters and several kinds of white space, including the no-break and em spaces.
ALPHABET = "AB ,\t   "


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=200, max_size=200))
def test_cleaners_change_only_commas_and_white_space(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    letters = lambda text: [c for c in text if c in "AB"]
    for r in df.select("a", address_display("a", "").alias("d"), address_query("a").alias("q")).collect():
        assert letters(r.d) == letters(r.q) == letters(r.a), repr(r.a)
        assert r.d == r.d.strip() and len(r.d) <= len(r.a) + 1, repr(r.a)
        assert not re.search(r"\s\s", r.q) and r.q[:1] != "," != r.q[-1:], repr(r.a)


@pytest.mark.parametrize(
    ("address", "display", "query"),
    [
        ("RUA A,  , 10", "RUA A,  10", "RUA A, 10"),
        ("RUA  A, , 10", "RUA A,  10", "RUA A, 10"),
        ("RUA  A  10", "RUA A  10", "RUA A 10"),
        (" RUA A,", "RUA A,", "RUA A"),
    ],
)
def test_worked_examples(spark, address, display, query):
    row = spark.createDataFrame([(address,)], "a string").select(address_display("a", ""), address_query("a")).first()
    assert tuple(row) == (display, query)
