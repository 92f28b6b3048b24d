"""A Merkle tree over a dataset: one digest for all of it, and a short proof for every document.

Each document is a leaf. The leaves of a source, in order of their ids, and then the sources themselves are reduced by runs of
16 digests until one is left. To place a leaf, no document is sorted. A source's ids form a bitmap of 64-bit words, of which
only those with a bit exist. Directories over the words count the leaves before each: one entry adds up the entries before it
among at most 2^15 that share a parent, level by level, so that neither a large source nor scattered ids make a large group.
A leaf's place is the count before its word and the number of lower bits in the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospflow.llm.tables import stored
from hospflow.operators.ranking import global_position

RUN = 16
#: Bits by which each level of the directories is coarser than the one below, and the levels that 64-bit ids need.
_STEP, _LEVELS = 15, 4
#: The word of documents without an id, before all others.
_NO_ID = -(1 << 57) - 1


def digest_of(*columns: Column) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text, or as a dash if null."""
    parts = [F.coalesce(F.concat(F.octet_length(column.cast("string")).cast("string"), F.lit(":"), column.cast("string")), F.lit("-")) for column in columns]
    return F.sha2(F.concat(*parts), 256)


def _directory(words: DataFrame) -> DataFrame:
    """Rows of `tree`, `word` and `n` get `before` (leaves of the tree in earlier words) and `total` (all leaves of the tree)."""
    levels = [words.select("tree", F.col("word").alias("at"), "n")]
    for _ in range(_LEVELS - 1):
        levels.append(levels[-1].groupBy("tree", F.shiftright("at", _STEP).alias("at")).agg(F.sum("n").alias("n")))
    known = None
    for level in reversed(levels):
        parent = F.lit(0).cast("long") if known is None else F.shiftright("at", _STEP)
        among = Window.partitionBy("tree", "parent")
        rows = level.withColumn("parent", parent).withColumn("before", F.coalesce(F.sum("n").over(among.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        if known is None:
            rows = rows.withColumn("total", F.sum("n").over(among))
        else:
            rows = rows.join(known, ["tree", "parent"]).withColumn("before", F.col("before") + F.col("offset"))
        known = rows.select("tree", F.col("at").alias("parent"), F.col("before").alias("offset"), "total")
    return known.withColumnsRenamed({"parent": "word", "offset": "before"})


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add `at`, a leaf's place among those of its `tree` in order of `id` (null first), and `total`, their number.

    Leaves that share an id, or have none, follow each other by digest; only these are sorted.
    """
    leaves = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(_NO_ID)))
    one = F.expr("shiftleft(1L, cast(id & 63 as int))")
    bitmap = stored(leaves.groupBy("tree", "word").agg(F.coalesce(F.bit_or(one), F.lit(0)).alias("bits"), F.count("*").alias("n")), "id-bitmap")
    words = stored(bitmap.join(_directory(bitmap), ["tree", "word"]), "id-directory")
    distinct = F.bit_count("bits") == F.col("n")
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    in_turn = F.row_number().over(Window.partitionBy("tree", "word").orderBy(F.asc_nulls_first("id"), "digest", F.to_json("item"))) - 1
    columns = ["tree", "total", "digest", "item"]
    plain = leaves.join(words.where(distinct), ["tree", "word"]).select(*columns, (F.col("before") + lower).alias("at"))
    shared = leaves.join(words.where(~distinct), ["tree", "word"]).select(*columns, (F.col("before") + in_turn).alias("at"))
    return plain.unionByName(shared)


def _reduce(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of nodes, level by level, and each tree's root (`tree`, `digest`).

    Nodes have `tree`, `at`, `digest`, `total` (nodes of the tree on this level) and `item`. A run is one row with its nodes by
    slot, at most 16 of them. The only node of a tree stays as it is.
    """
    levels, roots = [], None
    while True:
        slots = F.array_sort(F.collect_list(F.struct(F.pmod("at", F.lit(RUN)).cast("int").alias("slot"), "digest", "item")))
        runs = nodes.groupBy("tree", F.floor(F.col("at") / RUN).alias("at"), "total").agg(slots.alias("nodes"))
        joined = F.array_join("nodes.digest", "")
        runs = stored(runs.withColumn("digest", F.when(F.col("total") == 1, joined).otherwise(F.sha2(joined, 256))), "manifest-level")
        levels.append(runs)
        done = runs.where(F.col("total") <= RUN).select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        rest = runs.where(F.col("total") > RUN)
        if rest.isEmpty():
            return levels, roots
        nodes = rest.select("tree", "at", "digest", F.ceil(F.col("total") / RUN).alias("total"), F.lit(None).cast("string").alias("item"))


def _paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """From the roots' paths (`tree`, `path`, `subroot`) down to those of the lowest nodes, with their `digest` and `item`.

    A path has an entry per level, lowest first: the digests before and after the node in its run.
    """
    digests = F.transform("nodes", lambda node: node["digest"])

    def lengthened(node: Column, place: Column) -> Column:
        sides = F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("before"),
                         F.array_join(F.slice(digests, place + 2, F.lit(RUN)), "").alias("after"))
        path = F.when(F.col("total") == 1, F.col("path")).otherwise(F.concat(F.array(sides), F.col("path")))
        return F.struct((F.col("at") * RUN + node["slot"]).alias("at"), node["digest"].alias("digest"), node["item"].alias("item"), path.alias("path"))

    above = None
    for level in reversed(levels):
        level = level.drop("digest")
        found = level.where(F.col("total") <= RUN).join(roots, "tree")
        if above is not None:
            found = found.unionByName(level.where(F.col("total") > RUN).join(above.select("tree", "at", "path", "subroot"), ["tree", "at"]))
        above = found.select("tree", "subroot", F.inline(F.transform("nodes", lengthened)))
    return above


def verify_copies(docs: DataFrame, *, received: str, text: str = "text", content: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Build the tree over documents, and check the copy of each text in column `received` against its root.

    Returns per document `doc_id`, its `leaf`, the `subroot` of its source, the `root`, `proof_sha256` (a digest of the sibling
    digests that prove it), `folded_root` (what the copy and those siblings lead to) and `verified` (whether that is the
    root). Each row is a leaf, repeated ones and those without text, source or id too. `doc_id` must be an integer. Columns
    outside `content` don't count. An empty table gives an empty result.
    """
    original = digest_of(*[F.col(f"`{name}`") for name in content])
    copied = digest_of(*[F.col(f"`{received if name == text else name}`") for name in content])
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null before all names, the empty one too
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), original.alias("digest"),
                         F.when(~F.col(f"`{text}`").eqNullSafe(F.col(f"`{received}`")), copied).alias("copy"))
    leaves = stored(leaves.select("tree", "id", "digest", F.struct("id", "copy").alias("item")), "manifest-leaves")

    levels, subroots = _reduce(place_leaves(leaves))
    ranked = global_position(subroots, [F.col("tree")], "place")
    sources, top = _reduce(ranked.select(F.lit("").alias("tree"), (F.col("place") - 1).cast("long").alias("at"), "digest",
                                         F.lit(subroots.count()).cast("long").alias("total"), F.col("tree").alias("item")))
    start = top.select("tree", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"), F.lit(None).cast("string").alias("subroot"))
    of_sources = _paths(sources, start).select(F.col("item").alias("tree"), "path", F.col("digest").alias("subroot"))
    root = top.first()

    proved = _paths(levels, stored(of_sources, "manifest-sources"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = F.aggregate("path", F.coalesce("item.copy", "digest"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    return (proved.select(F.col("item.id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
                          F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
