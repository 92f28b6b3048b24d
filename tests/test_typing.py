"""Typing text values."""

from __future__ import annotations

from hospflow.functions.typing import parse_int


def test_integers_with_and_without_other_parts(spark):
    expected = {"12": 12, " 7 ": 7, "+5": 5, "-07": -7, "12.0": 12, "-3.9": -3, "12\n": 12, "2147483647": 2147483647, "2147483648": None,
                "12.": None, "\t12": None, "1 2": None, "NA": None, "+": None, "": None, "١٢": None}
    rows = spark.createDataFrame([(text,) for text in expected], "text string").select("text", parse_int("text").alias("value")).collect()
    assert {r.text: r.value for r in rows} == expected
