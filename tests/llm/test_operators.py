"""Corpus operators against brute force, on small tables with nulls, repeats, blank texts and clashing column names.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hospflow.llm import contamination, language_model, licenses, line_dedup, mixing, near_duplicates, personal_data, quality, token_counts, toxicity
from hospflow.llm.expressions import word_count
from hospflow.llm.license_texts import known_sentences
from hospflow.llm.text_statistics import text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, keep string, document string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdefghij") for _ in range(chosen.randint(2, 8))) for _ in range(size))


def _texts() -> list[str | None]:
    base = _prose(1, 200).split()
    near = [" ".join(w if i not in range(at, at + 3) else f"new{at}" for i, w in enumerate(base)) for at in range(0, 200, 20)]
    shared = [f"{_prose(n, 30)}\n  The SAME footer \n{_prose(n + 50, 5)}" for n in range(100, 112)]
    return [" ".join(base), *near, *shared, None, "", " \n\t\n", "one", "Äöü ß €5", _prose(7, 60_000), " ".join(base), *[_prose(n, 80) for n in range(200, 260)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, "x", "y", None) for n, text in enumerate(_texts())]
    rows += [rows[0], rows[12], (None, _prose(1, 200), None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_text_statistics(docs):
    for row in docs.select("text", text_statistics(F.col("text")).alias("s")).collect():
        text = row.text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(row.s) == (len(words), len(set(words)), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(repeated))


def test_repeated_passages(spark):
    text = "a b c d e f g h x a b c d e f g h y\n" + "z " * 12
    assert spark.range(1).select(text_statistics(F.lit(text))["n_repeat_words"]).first()[0] == 16 + 12


def test_quality_rejects_symbols_and_keeps_prose(spark, none):
    rows = [(n, _prose(n, 40 + n % 60), "en", "a", None, None, None) for n in range(200)] + [(1000 + n, " ".join(w + "###" for w in _prose(n, 60).split()), "en", "a", None, None, None) for n in range(30)]
    found = quality.describe(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", "source")
    kept = {row.doc_id: row.kept for row in quality.judge(found, quality.fit_peers(found)).collect()}
    assert all(kept[n] == (n < 1000) for n in kept) and len(kept) == 230
    empty = quality.describe(none, "doc_id", "lang", "source")
    assert quality.judge(empty, quality.fit_peers(empty)).count() == 0


def test_licenses(spark, none):
    texts = ["// SPDX-License-Identifier: Apache-2.0\nimport x", "Text.\nReleased under the MIT Licence.", "No license here.", None, ""]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "licenses int, text string")).collect()
    assert [row.licenses for row in found] == [["Apache-2.0"], ["MIT"], [], [], []]
    assert licenses.find_licenses(none).count() == 0


def test_quality_compares_rare_languages_with_one_another(spark):
    rows = [(n, _prose(n, 40 + n % 60), f"l{n % 40}", "a", None, None, None) for n in range(200)]
    rows += [(1000 + n, " ".join(w + "###" for w in _prose(n, 60).split()), f"l{n}", "a", None, None, None) for n in range(20)]
    found = quality.describe(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", "source")
    judged = quality.judge(found, quality.fit_peers(found)).collect()
    assert len(judged) == 220 and all(row.distance is not None and row.kept == (row.doc_id < 1000) for row in judged)


def _gnu(work: str, name: str, mark: str, comma: str, version: str) -> str:
    return (f"{work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the "
            f"Free Software Foundation{comma} {version}.\n\n{work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
            "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")


_LATER = "either version {} of the License, or (at your option) any later version"
_BSD = (
    "Copyright (c) 2020, Ann Example\n\nRedistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n")
_NOTICES = [
    ("MIT", "MIT License\n\nCopyright (c) 2020 Ann Example\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Copyright (c) 2020, Ann Example\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED \"AS IS\"."),
    ("BSD-3-Clause", _BSD + "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Copyright 2020 Ann Example\n\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or distribute this software."),
    ("GPL-2.0-or-later", _gnu("This program", "General", ";", ";", _LATER.format("2"))),
    ("GPL-2.0-only", _gnu("This program", "General", ";", ";", "version 2 of the License")),
    ("GPL-3.0-or-later", _gnu("This program", "General", ":", ",", _LATER.format("3"))),
    ("LGPL-2.0-or-later", _gnu("This library", "Library General", ";", ";", _LATER.format("2"))),
    ("LGPL-2.1-or-later", _gnu("This library", "Lesser General", ";", ";", _LATER.format("2.1"))),
    ("AGPL-3.0-or-later", _gnu("This program", "Affero General", ":", ",", _LATER.format("3"))),
]


@pytest.mark.parametrize("mark", ["", " * ", "# ", "-- "])
def test_licenses_of_wrapped_notices(spark, mark):
    def wrapped(notice):
        lines = [line for part in notice.split("\n") for line in textwrap.wrap(part, 70) or [""]]
        return "\n".join((mark + line).rstrip() for line in lines) + "\n\nimport x\n"

    rows = [(license_id, wrapped(notice)) for license_id, notice in _NOTICES]
    found = licenses.find_licenses(spark.createDataFrame(rows, "expected string, text string")).collect()
    assert {row.expected: row.licenses for row in found} == {license_id: [license_id] for license_id, _ in _NOTICES}


def test_every_known_license_sentence_is_found_alone(spark):
    known = known_sentences()
    found = licenses.find_licenses(spark.createDataFrame([(name, f"A license.\n\n{text}.\n") for name, text in known.items()], "name string, text string")).collect()
    assert {row.name: row.sentences for row in found} == {name: [name] for name in known}


def test_shared_lines(docs, none):
    rows = line_dedup.drop_shared_lines(docs, min_documents=10).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.text is None or "footer" not in row.text
    assert Counter(row.n_dropped for row in rows) == {0: len(rows) - 13, 1: 13}
    # Twelve documents have the line, one of them twice in the table: it counts once.
    assert sum(row.n_dropped for row in line_dedup.drop_shared_lines(docs, min_documents=13).collect()) == 0
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_near_duplicates(docs, none):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    rows = [(row.doc_id, shingles(row.text)) for row in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((doc for (doc, _), of in zip(rows, group, strict=True) if of == g and doc is not None), default=None) for g in group}
    expected = Counter((doc, len(tokens), names[g]) for (doc, tokens), g in zip(rows, group, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == expected
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_language_model_prefers_what_it_has_read(docs, none):
    model = language_model.train(docs, filter_mb=1)
    rows = language_model.score(docs, model).collect()
    words = Counter(word for row in docs.collect() for word in [*WORD.findall((row.text or "").lower()), ""])
    assert model.tokens == sum(words.values()) and model.distinct == len(words) and len(rows) == docs.count()
    assert all(row.n_known == row.n_tokens and row.score <= 0 for row in rows)
    original = next(row for row in rows if row.doc_id == 0)
    assert original.score > original.base_score
    small = language_model.train(docs, max_words=50, filter_mb=1)
    again = {row.doc_id: row for row in language_model.score(docs, small).collect()}
    assert all(abs(again[row.doc_id].base_score - row.base_score) < 1e-6 * (1 - row.base_score) for row in rows)
    assert language_model.score(none, language_model.train(none, filter_mb=1)).count() == 0


def test_language_model_knows_all_pairs_whatever_workers_hold(docs):
    texts = [[*WORD.findall((row.text or "").lower()), ""] for row in docs.collect()]
    words = Counter(word for text in texts for word in text)
    pairs = Counter(pair for text in texts for pair in zip(["", *text], text, strict=False))
    total = sum(words.values()) + len(words) + 1

    def exact(text):
        return sum(math.log10(0.8 * pairs[v, w] / words[v] + 0.2 * (words[w] + 1) / total) for v, w in zip(["", *text], text, strict=False))

    expected = sorted((len(text), exact(text)) for text in texts)
    for limits in ({}, {"max_words": 50}, {"max_words": 50, "filter_mb": 1 / 8}):
        found = sorted((row.n_tokens, row.score) for row in language_model.score(docs, language_model.train(docs, **limits)).collect())
        # About one pair in a hundred gets too high a count from the filter.
        assert all(n == m and abs(a - b) <= 0.02 * n + 0.7 for (n, a), (m, b) in zip(expected, found, strict=True)), limits


def test_toxicity_learns_sentences_from_documents(spark, none):
    rows = [(n, f"{_prose(n, 20)}. {'You are a zorbling. ' if n % 4 == 0 else ''}{_prose(n + 999, 20)}.") for n in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(frame, labels)
    for row in toxicity.score(frame, model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        assert all("zorbling" in row.text[one.start : one.end] for one in row.sentences)
    odd = toxicity.score(spark.createDataFrame([(None,), ("",), ("?!",)], "text string"), model).collect()
    assert all(row.score < 0.3 for row in odd)
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0


def test_benchmark_passages(spark, docs, none):
    item = _prose(1, 200).split()[50:70]
    benchmark = spark.createDataFrame([("b", " ".join(item).upper()), ("b", " ".join(item)), ("short", "ONE"), ("none", "?!"), (None, "x"), ("null", None)], "item_id string, text string")
    found = {row.doc_id: row for row in contamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found[0]["items"] == ["b"] and found[0].n_hit == 20
    assert found[0].text[found[0].passages[0].start : found[0].passages[0].end] == " ".join(item)
    assert [row["items"] for row in found.values() if row.text == "one"] == [["short"]]
    assert found[None]["items"] == ["b"] and found[12].n_hit == 0
    assert contamination.find_benchmark_passages(none, benchmark).count() == 0
    assert contamination.find_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_personal_data(spark, none):
    texts = ["é write a.b@c.example.org, 10.0.0.1 or 300.1.1.1", "pay 4539 5787 6362 1486 not 4539 5787 6362 1487", "call +1 (555) 010-9999", None, ""]
    texts += [f'{_prose(n, 5)} token = "{random.Random(n).getrandbits(160):040x}" and page 1234567890123' for n in range(20)]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    found = [[(one.kind, texts[row.doc_id][one.start : one.end]) for one in row.spans] for row in rows]
    assert found[:5] == [[("email", "a.b@c.example.org"), ("ip", "10.0.0.1")], [("card", "4539 5787 6362 1486")], [("phone", "+1 (555) 010-9999")], [], []]
    assert all([kind for kind, _ in spans if kind == "secret"] == ["secret"] and len(spans[-1][1]) == 40 for spans in found[5:])
    assert personal_data.find_personal_data(none).count() == 0


def test_mix_comes_near_its_targets(spark, docs, none):
    items = spark.range(3000).select(F.col("id").alias("item"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"), (F.col("id") * 7919 % 300).alias("size"))
    plan = mixing.plan_copies(items.unionByName(items.limit(5)))
    sums = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert plan.count() == 3005 and len(sums) == 5
    assert all(abs(row.taken - row.target) <= 5 and row.most <= 3 for row in sums)
    assert sorted(map(tuple, plan.collect()), key=str) == sorted(map(tuple, mixing.plan_copies(items.unionByName(items.limit(5))).collect()), key=str)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.where(word_count(F.col("text")) == 0).count() == 0
    assert mixing.mix(none).count() == 0


def test_one_long_document_does_not_spoil_the_mix(spark):
    items = spark.range(2000).select(F.col("id").alias("item"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"), F.when(F.col("id") < 8, 5000).otherwise(F.col("id") % 90 + 1).alias("size"))
    plan = mixing.plan_copies(items)
    sums = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(row.taken - row.target) < 0.02 * row.target and row.most <= 3 for row in sums), sums


def test_token_totals(spark, docs, none, scratch_dir):
    counts = token_counts.count_tokens(docs, {"v1": token_counts.tokenizer_file()})
    totals = token_counts.TokenTotals(spark, scratch_dir + "/totals")
    for _ in range(2):  # a repeated batch counts once
        totals.commit("all", counts.withColumn("sign", F.lit(1)))
    assert totals.totals().agg(F.sum("documents"), F.sum("tokens")).first() == counts.agg(F.count("*"), F.sum("tokens")).first()
    totals.commit("revised", counts.withColumn("sign", F.lit(-1)).unionByName(counts.withColumn("sign", F.lit(1)).withColumn("tokens", F.lit(2).cast("long"))))
    assert totals.totals().agg(F.sum("tokens")).first()[0] == 2 * counts.count()
    totals.commit("gone", counts.withColumn("tokens", F.lit(2).cast("long")).withColumn("sign", F.lit(-1)))
    assert totals.totals().count() == 0
    totals.commit("gone", counts.withColumn("sign", F.lit(-1)).limit(0))  # the batch is revised: nothing goes
    assert totals.totals().agg(F.sum("tokens")).first()[0] == 2 * counts.count()
    assert token_counts.count_tokens(none, {"v1": token_counts.tokenizer_file()}).count() == 0


def test_pipeline_stages_keep_columns(spark, docs, none, sf_small):
    for start in (docs, none):
        rows = start
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, sf_small)
            assert rows.columns == docs.columns
            rows = corpus_pipeline.stored(rows, "test-stage")
        assert (rows.count() > 0) == (start is docs)
