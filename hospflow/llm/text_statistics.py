"""Counts that tell prose from junk: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hospflow.llm.expressions import SPACE, let, words

WINDOW = 8


def _repeated_words(found: Column) -> Column:
    """Words inside any run of eight words that the text holds twice or more, the first time included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(found) - (WINDOW - 1)), lambda at: F.xxhash64(F.slice(found, at, WINDOW)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        """Places of the runs whose neighbour in hash order is equal."""
        def same(run: Column, other: Column) -> Column:
            return F.coalesce(F.get(ordered, other)["hash"] == run["hash"], F.lit(False))

        twice = F.filter(ordered, lambda run, i: same(run, i - 1) | same(run, i + 1))
        return F.array_sort(F.transform(twice, lambda run: run["at"]))

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(let(let(ordered, repeated), covered))

    return F.when(F.size(found) <= WINDOW, F.lit(0).cast("long")).otherwise(let(hashes, count))


def text_statistics(text: Column) -> Column:
    """A struct of longs: `n_words`, `n_distinct` (words), `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`; all 0 for null.

    `word_chars` counts code points in words, `n_symbols` those among #*$%&|<>, and `n_dup_lines` the lines with a word
    that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.size(F.array_distinct(found)).cast("long").alias("n_distinct"),
        F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(found).alias("n_repeat_words")))
