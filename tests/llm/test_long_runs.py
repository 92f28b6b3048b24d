"""Texts made of one character, or of very many matches, and ids that stand for several texts. All texts are made up."""

from __future__ import annotations

import base64
import re

import tiktoken

import corpus_pipeline
from hospflow.llm import licenses, personal_data, token_counts

LENGTH = 300_000


def test_long_runs_of_one_character(spark):
    runs = [c * LENGTH for c in "- .a1@+/#\n*"] + ["a@b" + ".c" * LENGTH, "1 " * LENGTH, "+1" + "-" * LENGTH, "1." * LENGTH]
    docs = spark.createDataFrame([(i, f"license {run} Copyright (c) 2020") for i, run in enumerate(runs)], "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert len(spans) == len(runs)
    assert [(s.kind, s.start, s.end) for s in spans[11]] == [("email", 8, 8 + 3 + 2 * LENGTH)]
    assert licenses.find_licenses(docs).count() == len(runs)


def test_many_matches_in_one_text(spark):
    text = "é ".join(f"user{i}@example{i % 7}.org" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "a@b.c"), (3, "")], "doc_id int, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "email"] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {1: [m.span() for m in re.finditer(r"user[0-9]+@example[0-9]\.org", text)], 2: [(0, 5)], 3: []}


def test_one_id_with_several_texts(spark):
    one, two = "a b c d e f g", "h i j k l m n"
    rows = [(1, one), (2, one), (2, two), (2, two), (None, two), (None, "o p q r s t u"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (2, two), (None, "o p q r s t u"), (3, None), (4, "")], key=str)


def test_white_space_beyond_the_pattern(spark):
    spaces = [" " * 20_000, "\n \t" * 7_000, "\u3000" * 12_345]
    texts = [f"{first}{space}{last}" for space in spaces for first in ("", "one") for last in ("", "two", "!", "\x1c")] + ["a".join(spaces), " " * 1_500_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = dict(token_counts.count_tokens(docs, {"v1": token_counts.tokenizer_file()}, keep=("doc_id",)).select("doc_id", "tokens").collect())
    with open(token_counts.tokenizer_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = tiktoken.Encoding("v1", pat_str=token_counts.PATTERN, special_tokens={}, mergeable_ranks=ranks)
    assert [found[i] for i in range(len(texts) - 1)] == [len(whole.encode_ordinary(text)) for text in texts[:-1]]
    assert found[len(texts) - 1] >= 1_500_000
