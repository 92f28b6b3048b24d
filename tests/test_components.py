"""Connected groups on long chains, hubs and odd edges."""

from __future__ import annotations

from hospflow.operators.components import connected_components


def test_long_chain_with_unlucky_numbers(spark):
    order = [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(n, 0) for n in range(1000)}


def test_hub_loops_repeats_and_nulls(spark):
    edges = [(5, n) for n in range(6, 50)] + [(60, 61), (61, 60), (60, 61), (70, 70), (5, 5), (None, 5), (80, None)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{n: 5 for n in range(5, 50)}, 60: 60, 61: 60, 70: 70}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
