"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from hospflow.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree int"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: dict) -> str:
    values = [row[c] for c in COLUMNS]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _reduced(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per node the digests before and after it on every level."""
    paths, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 16, len(nodes)))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for place in run:
                sides = ("".join(nodes[i] for i in run if i < place), "".join(nodes[i] for i in run if i > place))
                for leaf in holders[place]:
                    paths[leaf].append(sides)
        holders = [[leaf for i in run for leaf in holders[i]] for run in runs]
        nodes = [_hash("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def _expected(rows: list[dict]) -> list[tuple]:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append((row["doc_id"] is not None, row["doc_id"], _leaf(row), _leaf({**row, "text": row["received"]})))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: sorted(by_source[name]) for name in names}
    subroots = {name: _reduced([leaf for *_, leaf, _ in trees[name]]) for name in names}
    root, above = _reduced([subroots[name][0] for name in names])
    out = []
    for name, further in zip(names, above, strict=True):
        for (_, doc_id, leaf, copy), path in zip(trees[name], subroots[name][1], strict=True):
            folded = copy
            for before, after in path + further:
                folded = _hash(before + folded + after)
            proof = _hash("".join(b + a for b, a in path + further))
            out.append((doc_id, leaf, subroots[name][0], root, proof, folded, folded == root))
    return out


def _row(doc_id, source, text, received=None, lang="en"):
    return {"doc_id": doc_id, "source": source, "lang": lang, "n_chars": None if text is None else len(text), "text": text,
            "received": text if received is None else received, "tree": 7}


CASES = {
    "many": [_row(i * 37 % 5003 * (-1) ** i << (i % 3) * 20, f"s{i % 19}" if i % 3 else "big", f"Text {i} é", f"text {i} é" if i % 5 == 0 else None) for i in range(1500)],
    # Null and empty values, ids that repeat or are missing, repeated rows, a source with one document and extreme ids.
    "odd": [_row(1, None, "a"), _row(1, None, "b"), _row(1, None, "a"), _row(None, None, "x"), _row(None, None, "x"), _row(2, "", ""), _row(2, "", None),
            _row(3, "é", "long " * 50000), _row(-1, "z", "A", "a"), _row((1 << 63) - 1, "z", "B"), _row(-(1 << 63), "z", "C", lang=None), _row(0, "z", "D")],
    "seventeen": [_row(i, "s", str(i)) for i in range(17)],
    "one": [_row(5, "s", "Only", "only")],
    "none": [],
}


@pytest.mark.parametrize("case", CASES)
def test_manifest(spark, case):
    rows = CASES[case]
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    found = [tuple(r) for r in manifest.verify_copies(docs, received="received").collect()]
    expected = _expected(rows) if rows else []
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert case != "many" or {ok for *_, ok in found} == {True, False}
