"""Spelling variants: words one letter apart, found through numbered nodes of two tries.

One trie holds the words, the other one the words read backwards. Its nodes have numbers, so a pair of integers, the node
before a place of a word and the node behind it, stands for all letters but those at that place:

* two words with the same pair around a skipped letter differ by that letter;
* a word whose two halves have the pair that another word has around a skipped letter lacks just that letter.

One grouping by pairs thus gives all neighbours exactly. A group holds at most one word per letter of the alphabet and one
shorter word, and a word of any length takes a few integers per letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.llm.expressions import let
from hospflow.llm.tables import stored

#: Each task numbers its trie nodes from a multiple of this on.
_PART = 1 << 40
# What a place of a word stands for. Leaving out one of several equal letters in a row gives the same word each time, so
# only the first of them counts against shorter words.
_BETWEEN, _LETTER, _SAME_LETTER = 0, 1, 2


def letter_runs(text: Column, *, shortest: int = 1) -> Column:
    """Maximal runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z lower-cased; null for null."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))


def _with_nodes(words: DataFrame, *, backwards: bool) -> DataFrame:
    """Add `nodes`: the trie nodes that a word passes, from the root to its last letter.

    In order, words visit the trie depth first, so a task numbers nodes by comparing each word with the one before. Only
    the nodes on the way to a task's first word may already have numbers, from the last word of an earlier task.
    """
    key = F.reverse("word") if backwards else F.col("word")
    ordered = words.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, path = "", [part * _PART]
        following = path[0] + 1
        for batch in batches:
            nodes = []
            for word in batch.column("key").to_pylist():
                shared = len(commonprefix([before, word])) + 1
                path = path[:shared] + list(range(following, following + len(word) + 1 - shared))
                following += len(word) + 1 - shared
                before = word
                nodes.append(path)
            columns = [*batch.columns, pa.array([part] * len(nodes), pa.int64()), pa.array(nodes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "nodes"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in ordered.schema.fields)
    rows = stored(ordered.mapInArrow(number, f"{columns}, part long, nodes array<long>"), "trie-nodes")
    ends = rows.groupBy("part").agg(F.min("key").alias("first"), F.max(F.struct("key", "nodes")).alias("last")).collect()
    before, path, known = "", [], []
    for end in sorted(ends):
        earlier = path[: len(commonprefix([before, end.first])) + 1]
        known.append((end.part, earlier))
        own = [end.part * _PART + depth for depth in range(len(earlier))]
        path = earlier[: len(commonprefix([own, end.last.nodes]))] + end.last.nodes[len(commonprefix([own, end.last.nodes])):]
        before = end.last.key
    # One row per task, with the nodes of a single word.
    numbers = words.sparkSession.createDataFrame(known, "part long, earlier array<long>")
    node = F.transform("nodes", lambda node, depth: F.when(node == F.col("part") * _PART + depth, F.coalesce(F.get("earlier", depth), node)).otherwise(node))
    return rows.join(F.broadcast(numbers), "part").withColumn("nodes", node).drop("part", "earlier", "key")


def _places(word: Column, ahead: Column, behind: Column) -> Column:
    """The pairs of nodes around every letter of a word and between its letters."""
    def around(letters: Column) -> Column:
        size = F.size(ahead) - 1
        skipped = F.transform(F.slice(ahead, F.lit(1), size), lambda node, at: F.struct(
            node.alias("before"), F.get(behind, size - 1 - at).alias("after"),
            F.when((at > 0) & (F.get(letters, at) == F.get(letters, at - 1)), _SAME_LETTER).otherwise(_LETTER).alias("place")))
        between = F.transform(ahead, lambda node, at: F.struct(node.alias("before"), F.get(behind, size - at).alias("after"), F.lit(_BETWEEN).alias("place")))
        return F.concat(skipped, between)

    return let(F.split(word, ""), around)


def neighbours(words: DataFrame) -> DataFrame:
    """Distinct words with their number `n`: adds `id`, `n_near` (words one letter apart) and `best`, the most frequent one.

    `id` follows the words' order by code points. `best` holds the `n` and the negative `id` of that neighbour, of equally
    frequent ones the first by code points; it is null without neighbours.
    """
    ahead = _with_nodes(words, backwards=False).withColumnRenamed("nodes", "ahead")
    behind = _with_nodes(words.select("word"), backwards=True).withColumnRenamed("nodes", "behind")
    numbered = stored(ahead.join(behind, "word").withColumn("id", F.element_at("ahead", -1)), "numbered-words")
    places = numbered.select("id", "n", F.inline(_places(F.col("word"), F.col("ahead"), F.col("behind"))))
    groups = places.groupBy("before", "after").agg(F.collect_list(F.struct("n", (-F.col("id")).alias("order"), "place")).alias("found")).where(F.size("found") > 1)

    def near(one: Column) -> Column:
        others = F.filter("found", lambda other: (other["order"] != one["order"]) & (F.abs(other["place"] - one["place"]) < _SAME_LETTER))
        return F.struct((-one["order"]).alias("id"), F.transform(others, lambda other: F.struct(other["n"], other["order"])).alias("others"))

    found = (groups.select(F.inline(F.transform("found", near))).where(F.size("others") > 0)
             .groupBy("id").agg(F.sum(F.size("others")).alias("n_near"), F.max(F.array_max("others")).alias("best")))
    return numbered.select("id", "word", "n").join(found, "id", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)).cast("long"))


def _roots(forms: DataFrame, ratio: float) -> DataFrame:
    """From rows of `id`, `form` and `form_n`: where each word ends up by following forms (`root`).

    Every form is `ratio` times as frequent as the one before, which bounds the steps by the largest count.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    ways = forms.select("id", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) if most > 1 else 0):
        further = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "word-roots")
    return ways


def spelling_variants(occurrences: DataFrame, *, shortest: int = 6, least: int = 5, ratio: float = 5) -> DataFrame:
    """Lead rare spellings to the frequent word that they are one letter away from.

    `occurrences` has one row per occurrence, with the word in `word`; nulls and other columns are left out. Words of
    `shortest` letters or more that occur `least` times or more count. A word's `form` is its most frequent neighbour if
    that one occurs `ratio` (above 1) times as often or more; following forms to the end gives its `root`, which is the
    word itself if it has no form. Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`, one row per word.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in circles")
    words = stored(occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "frequent-words")
    near = stored(neighbours(words), "near-words")
    forms = near.where(F.col("best.n") >= F.col("n") * ratio).select("id", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n"))
    names = near.select("id", "word")
    named = (forms.join(_roots(forms, ratio), "id")
             .join(names.withColumnsRenamed({"id": "form", "word": "form_word"}), "form")
             .join(names.withColumnsRenamed({"id": "root", "word": "root_word"}), "root"))
    return near.join(named.select("id", "form_word", "root_word", "form_n"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
