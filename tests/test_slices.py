"""Partitions replaced with nothing, and gold tables that follow silver without reading the rest of it."""

from __future__ import annotations

import glob

import pytest
from hospflow.sinks import tables as sinks


def test_replacing_with_nothing(spark, scratch_dir):
    path, schema = f"{scratch_dir}/table", "v int, UF string, ANO_CMPT string"
    cols = ["UF", "ANO_CMPT"]

    def replace(rows, named):
        sinks.replace_slices(spark.createDataFrame(rows, schema), path, cols, spark.createDataFrame(named, "UF string, ANO_CMPT string"))
        read = sinks.read_partitioned(spark, path, spark.createDataFrame([], schema).schema)
        return sorted(map(tuple, read.collect()), key=str)

    rows = [(1, "SP", "2010"), (2, "SP", "2011"), (3, None, "2010")]
    assert replace(rows, [r[1:] for r in rows]) == sorted(rows, key=str)
    assert replace([(4, "SP", "2011")], [("SP", "2010"), ("SP", "2011"), (None, "2010"), ("AC", "2010")]) == [(4, "SP", "2011")]
    assert replace([(5, None, "2010")], [(None, "2010")]) == [(4, "SP", "2011"), (5, None, "2010")]
    assert replace([], [("SP", "2011"), (None, "2010")]) == []
