"""Language profiles: exact sums whatever the cuts, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np

from hospflow.llm import language_id, queries


def test_sums_do_not_depend_on_cuts(monkeypatch):
    texts = ["Één twee, drie 4 İx", "", None, "abcabc " * 50, "я" * 99]
    whole = language_id.bundle([0, 0, 1, 1, 2], texts, 4, 64)
    monkeypatch.setattr(language_id, "_BLOCK", 7)
    assert (language_id.bundle([0, 0, 1, 1, 2], texts, 4, 64) == whole).all()
    assert not whole[3].any()

    by_hand = np.zeros(64)
    text = " één twee  drie   i̇x "
    for before, letter, after in zip(text, text[1:], text[2:], strict=False):
        if letter.isalpha():
            code = [ord(c) if c.isalpha() else 0 for c in (before, letter, after)]
            by_hand += language_id._triple_vectors(np.array([code[0] << 42 | code[1] << 21 | code[2]], np.uint64), 64)[0]
    assert (whole[0] == by_hand).all()


def test_odd_rows(spark):
    # Made-up texts; repeated rows, columns with the names of the results, and labels without text.
    rows = [("the cat and the hat", "en", 1, "x"), ("the cat and the hat", "en", 1, "x"), ("der Hund und die Katze", "de", 1, None),
            ("", "fr", 1, None), (None, "es", 1, None), ("le chat", None, 1, None), ("12 !?", "it", 1, None)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int, lang_pred string")
    profiles = language_id.learn(docs)
    assert profiles.languages == ("de", "en")
    more = docs.unionByName(spark.createDataFrame([("und der Hund " * 100000, None, 2, None)], docs.schema))
    found = [(r.lang_pred, r.score > 0.5) for r in language_id.identify(more, profiles).collect()]
    assert found[:5] == [("en", True), ("en", True), ("de", True), ("und", False), ("und", False)]
    assert found[6:] == [("und", False), ("de", True)]
    nothing = language_id.learn(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), profiles).count() == 0


def test_held_out_accuracy(spark, sf_mid):
    found = queries.document_languages(spark, sf_mid)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_all_documents_get_a_language(spark, odd_dir):
    rows = queries.document_languages(spark, odd_dir).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(docs) and all(0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in docs[r.doc_id] or "")) for r in rows)
