"""Recognise licences from their sentences.

A text is cut into sentences, each is brought to a plain form and looked up among known licence sentences, and the
sequence of identifiers is matched against ordered rules. A rule uses up the sentences it matches, so the three-clause
licence is found before the two-clause one and not both. All of it is column expressions, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.llm.expressions import let
from hospflow.llm.license_texts import known_sentences, license_rules

#: Every known sentence has one of these words; other texts need no closer look.
_SIGNS = ("licen", "copyright", "permission", "warrant", "redistribut", "free software", "public domain", "unencumbered", "rights reserved")
#: What separates sentences (the full stop of "v. 2.0" does not), and what is mere layout between words. The latter gives
#: nothing back (`++`), since that would take stack for every character of a long rule or gap.
_END = r"(?<![^a-z0-9]v)[.!?:;]+(?:[\s\"')*#/]+|$)"
_LAYOUT = r"(?:[^a-z0-9.+-]|(?<![a-z0-9])[.+-]|[.+-](?![a-z0-9]))++"
#: Lines with nothing but comment marks, which end a paragraph.
_BLANK = r"\n[\s*#/;%|>-]*\n"
#: Lines that stand for themselves although the next one may follow without a full stop.
_OWN_LINE = r"(?m)^([^a-z0-9\n]*(?:spdx-license-identifier|copyright (?:\(c\)|©|[^\n]*[0-9]{4})|\(c\)|©)[^\n]*)"
#: The clause on endorsement names the holder, in words that differ from text to text.
_HOLDER = r"(?s)\bneither\W+the\W+names?\W+of\W.{1,200}?\Wnor\W+the\W+names\W+of\W+its\W+contributors\b"
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"


def _plain(sentence: str) -> str:
    return re.sub(_LAYOUT, " ", sentence.lower().replace("licence", "license")).strip()


def _plain_sentences(text: Column) -> Column:
    return F.transform(F.split(text, _END), lambda part: F.btrim(F.regexp_replace(part, _LAYOUT, " ")))


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences, in order; text is in lower case."""
    known = F.create_map(*[F.lit(x) for name, sentence in known_sentences().items() for x in (_plain(sentence), name)])
    return F.filter(F.transform(_plain_sentences(text), lambda sentence: F.try_element_at(known, sentence)), lambda name: name.isNotNull())


def _longer(one: Column, other: Column) -> Column:
    return let(F.struct(one.alias("one"), other.alias("other")), lambda both: F.when(F.size(both["other"]) > F.size(both["one"]), both["other"]).otherwise(both["one"]))


def _read(text: Column) -> Column:
    """Identifiers of the known sentences by the reading that knows most: each paragraph by lines or running on, or all running on."""
    paragraphs = F.split(F.regexp_replace(text, _OWN_LINE, "$1\n"), _BLANK)
    apart = F.flatten(F.transform(paragraphs, lambda part: _longer(_identifiers(F.replace(part, F.lit("\n"), F.lit(".\n"))), _identifiers(part))))
    return _longer(apart, _identifiers(text))


def _matched(names: Column) -> Column:
    """`licenses` found by the rules and `rest`, the identifiers that no rule used."""
    rules = F.array(*[F.struct(F.lit(rule[0]).alias("license"), F.lit("".join(f"<{name}>" for name in rule[1:])).alias("names")) for rule in license_rules()])
    start = F.struct(F.array_join(F.transform(names, lambda name: F.concat(F.lit("<"), name, F.lit(">"))), "").alias("rest"), F.array().cast("array<string>").alias("licenses"))
    return F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["rest"], rule["names"]),
        F.struct(F.replace(state["rest"], rule["names"], F.lit("|")).alias("rest"), F.array_append(state["licenses"], rule["license"]).alias("licenses"))).otherwise(state))


def find_licenses(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add `licenses`, `sentences` and `unmatched` to each document; columns of these names are replaced, the others stay.

    `licenses` holds the distinct licences as SPDX identifiers, `sentences` the identifiers of known licence sentences in
    order, and `unmatched` those that make no licence by themselves. A sentence may end with its line or run on over line
    breaks, also behind comment marks; the reading that knows more sentences counts. Null and empty texts have none.
    """
    names = [name for name in docs.columns if name.lower() not in ("licenses", "sentences", "unmatched") or name == text]
    lower = F.replace(F.replace(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("licence"), F.lit("license")), F.lit("spdx-license-identifier:"), F.lit("spdx-license-identifier"))
    none = F.array().cast("array<string>")

    def read(plain: Column) -> Column:
        suspicious = F.lit(False)
        for sign in _SIGNS:
            suspicious = suspicious | F.contains(plain, F.lit(sign))
        return F.when(suspicious, let(F.regexp_replace(plain, _HOLDER, _ANY_HOLDER), _read)).otherwise(none)

    def judge(found: Column) -> Column:
        matched = F.when(F.size(found) > 0, _matched(found)).otherwise(F.struct(F.lit("").alias("rest"), none.alias("licenses")))
        return let(matched, lambda out: F.struct(F.array_distinct(out["licenses"]).alias("licenses"), found.alias("sentences"), F.regexp_extract_all(out["rest"], F.lit("<([^>]+)>"), F.lit(1)).alias("unmatched")))

    return docs.select(*[f"`{name}`" for name in names], let(let(lower, read), judge).alias("found_licenses")).select(*[f"`{name}`" for name in names], "found_licenses.*")
