"""Spelling variants against a comparison of all words with one another."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hospflow.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(occurrences, shortest, least, ratio):
    counts = {w: n for w, n in Counter(o for o in occurrences if o is not None).items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if _one_apart(w, v)] for w in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while forms[root] is not None:
            root = forms[root]
        rows[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return rows


def _variants(spark, occurrences, **options):
    given = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(given, **options).collect()}


def test_all_neighbours(spark):
    chance = random.Random(5)
    alphabet = "aabéÿ"
    words = {"".join(chance.choices(alphabet, k=chance.randint(1, 7))) for _ in range(700)}
    occurrences = [w for w in sorted(words) for _ in range(chance.choice([1, 1, 2, 3, 9, 30]))]
    chance.shuffle(occurrences)
    expected = _expected(occurrences, 2, 2, 3)
    assert _variants(spark, occurrences, shortest=2, least=2, ratio=3) == expected
    assert max(near for _, _, _, near, _ in expected.values()) > 8


def test_chains_repeated_letters_and_long_words(spark):
    # Made-up words: a chain of ever more frequent forms, letters in a row, and a word of 30,000 letters.
    long = "ab" * 15000
    counts = {"aaaaaab": 1, "aaaaaabb": 6, "aaaaabbb": 36, "aaaabbbb": 216, "zzzzzz": 5, "zzzzzzz": 25, long: 1, long[1:]: 7, "short": 9}
    occurrences = [w for w, n in counts.items() for _ in range(n)] + [None, ""]
    found = _variants(spark, occurrences, shortest=6, least=1, ratio=5)
    assert found == _expected(occurrences, 6, 1, 5)
    assert found["aaaaaab"][1] == "aaaabbbb" and found[long][0] == long[1:]


def test_no_words(spark):
    assert _variants(spark, []) == {} == _variants(spark, [None, "tiny"])
    with pytest.raises(ValueError):
        _variants(spark, ["word"], ratio=1)


def test_letter_runs(spark):
    rows = spark.createDataFrame([("État-MAJOR x2abcdef×yz œuvre",), ("",), (None,)], "text string")
    found = [r[0] for r in rows.select(spelling.letter_runs(rows.text, shortest=2)).collect()]
    assert found == [["État", "major", "abcdef×yz", "uvre"], [], None]
