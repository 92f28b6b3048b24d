"""Groups of near-duplicate documents: an exact Jaccard join on word shingles, filtered under several token orders.

Two sets that overlap enough must share a token among the first few of each, in whatever order all tokens are put. Only
tokens that two different sets share can do so, and most documents have too few of those to be similar to any other.

1. The tokens with the smallest hashes of every set, about a quarter of them, show which sets share too little to link.
2. For the sets left, all tokens are counted. A set's own tokens come first in every order. Behind them the orders differ:
   rarest first, by hash, and by falling hash. Sets that share a rare prefix token are candidates, and they are dropped
   unless their prefixes in the other two orders meet as well.
3. Within a prefix token's bucket every set is first compared with one hub, the set with the fewest tokens of its own.
   Sets that hubs connect need no further comparison. The other pairs of a bucket are then compared as far as the
   tokens before the common one leave them a chance, so a large group of near copies never yields all its pairs.

Sets are named by a 64-bit fingerprint, so exact copies are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.llm.bits import build_filter, has_keys
from hospflow.llm.line_dedup import document_key
from hospflow.llm.tables import stored
from hospflow.llm.words import hash_runs, hashed_words, mix
from hospflow.operators.components import connected_components

#: Per cent of a set's tokens that its head holds beyond those that a similar set may lack.
_SPARE = 5
_FILTER_BYTES, _PROBES = 1 << 23, 4
#: Sets from which on a token counts as just very frequent; so many rows of a token wait in memory at most.
_VERY_FREQUENT = 1 << 16


def _shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words; a shorter text is one run."""
    for hashes, offsets in hashed_words(texts):
        for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(hash_runs(hashes[begin:end], min(width, max(1, end - begin))))


def _fingerprint(tokens: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(tokens), keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _spare(n):
    return n * _SPARE // 100 + 1


def _may_lack(n, percent: int):
    """Tokens of a set of n that a linked set may lack."""
    return n * (100 - percent) // 100


def _token_rows(sets: list[int], tokens: list[np.ndarray]) -> pa.RecordBatch:
    sizes = [len(part) for part in tokens]
    flat = np.concatenate(tokens) if tokens else np.empty(0, np.uint64)
    return pa.RecordBatch.from_pydict({"token": flat.view(np.int64), "set": np.repeat(np.array(sets, np.int64), sizes)})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token and set, those of tokens that two or more sets have, with the number of sets."""
    tokens, sets = np.empty(0, np.int64), np.empty(0, np.int64)  # of the token being read
    frequent = last = None

    def out(keep: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"set": sets[keep], "token": tokens[keep], "sets": np.minimum(counts[keep], _VERY_FREQUENT).astype(np.int32)})

    for batch in batches:
        if not len(batch):
            continue
        new, of = batch.column("token").to_numpy(), batch.column("set").to_numpy()
        fresh = np.concatenate([[(new[0], of[0]) != last], (new[1:] != new[:-1]) | (of[1:] != of[:-1])])
        last = (new[-1], of[-1])
        tokens, sets = np.concatenate([tokens, new[fresh]]), np.concatenate([sets, of[fresh]])
        if not len(tokens):
            continue
        begins = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        sizes = np.diff(np.append(begins, len(tokens)))
        counts = np.repeat(sizes, sizes)
        counts[tokens == frequent] = _VERY_FREQUENT
        if sizes[-1] >= _VERY_FREQUENT or tokens[-1] == frequent:
            frequent, done = tokens[-1], len(tokens)
            counts[begins[-1] :] = _VERY_FREQUENT
        else:
            done = begins[-1]
        yield out(np.flatnonzero(counts[:done] > 1), counts)
        tokens, sets = tokens[done:], sets[done:]
    if len(tokens) > 1:
        yield out(np.arange(len(tokens)), np.full(len(tokens), len(tokens)))


def _shared_tokens(rows: DataFrame) -> DataFrame:
    return rows.repartition("token").sortWithinPartitions("token", "set").mapInArrow(_shared, "set long, token long, sets int")


def _compare(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose prefixes meet in the other orders and whose overlap is large enough."""
    one, two = (profiles.select(F.col("set").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "prefix", "tokens")]) for x in "ab")

    def ends_meet(side) -> Column:
        return F.arrays_overlap(side("a"), side("b"))

    return (
        pairs.join(one, "a").join(two, "b")
        .where(ends_meet(lambda x: F.slice(f"tokens_{x}", F.lit(1), F.col(f"prefix_{x}"))))
        .where(ends_meet(lambda x: F.slice(F.reverse(f"tokens_{x}"), F.lit(1), F.col(f"prefix_{x}"))))
        .where(F.size(F.array_intersect("tokens_a", "tokens_b")) * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        .select("a", "b"))


def _possible(percent: int) -> Column:
    """Whether a pair can link if the bucket's token is the first that both have.

    Then nothing before it is common. For a later common token this holds less often, so a pair that can link comes up in
    its first bucket and rarely in more.
    """
    common = F.least(F.col("n_a") - F.col("before_a"), F.col("n_b") - F.col("before_b"))
    apart = F.col("before_a") + F.col("before_b")
    return (common * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent) & (common * (100 - percent) >= apart * percent)


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of linked sets that connect every group."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens for tokens in _shingles(batch.column("text"), width) if len(tokens)]
            yield _token_rows([_fingerprint(x) for x in found], [x[: _may_lack(len(x), percent) + _spare(len(x))] for x in found])

    met = _shared_tokens(docs.select("text").mapInArrow(heads, "token long, set long")).groupBy("set").agg(F.count("*").alias("met"))
    smallest_partner = F.ceil(F.col("n") * percent / 100)
    distinct = sets.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.min("document").alias("document"))
    left = stored(distinct.join(met, "set").where(F.col("met") >= F.floor(smallest_partner * _SPARE / 100) + 1).select("set", "n", "document"), "similar-sets")

    context = docs.sparkSession.sparkContext
    sent = context.broadcast(build_filter(left.select("document"), lambda batch: batch.column(0).to_numpy().view(np.uint64), n_bytes=_FILTER_BYTES, probes=_PROBES))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(has_keys(sent.value, batch.column("document").to_numpy().view(np.uint64), _PROBES)))
            found = [tokens for tokens in _shingles(chosen.column("text"), width) if len(tokens)]
            yield _token_rows([_fingerprint(x) for x in found], found)

    tokens = _shared_tokens(docs.select("document", "text").mapInArrow(whole, "token long, set long"))
    lists = tokens.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("rare"))
    own = F.col("n") - F.size("rare")
    profiles = stored(
        left.join(lists, "set").withColumn("own", own).withColumn("prefix", _floor_share("n", 100 - percent) + 1 - F.col("own")).where("prefix > 0")
        .select("set", "n", "own", "prefix", F.slice("rare.token", F.lit(1), F.col("prefix")).alias("first"), F.sort_array("rare.token").alias("tokens")),
        "token-profiles")

    buckets = profiles.select("set", "n", "own", F.posexplode("first").alias("place", "token")).withColumn("before", F.col("own") + F.col("place"))
    hubs = buckets.groupBy("token").agg(F.min(F.struct("own", "set", "n", "before")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    beside = buckets.join(hubs, "token").select(
        "token", "size", F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("before").alias("before_a"),
        F.col("hub.set").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.before").alias("before_b"))
    tried = stored(beside.where("a != b").where(_possible(percent)).select("a", "b").distinct(), "hub-pairs")
    linked = stored(_compare(tried, profiles, percent), "hub-links")

    groups = stored(connected_components(linked), "hub-groups")
    more = _pairs_between_groups(beside, groups, percent)
    both_ways = tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = _compare(more.join(both_ways, ["a", "b"], "left_anti"), profiles, percent)
    return groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links)


def _pairs_between_groups(beside: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, may link, and belong to different groups so far.

    One of such a pair is in another group than its bucket's hub. It meets the others of the bucket by how many tokens
    they have before the common one, in powers of two, so that only those with few enough are read.
    """
    of = groups.withColumnRenamed("root", "group")
    named = (
        beside.where("size > 2").join(of.withColumnRenamed("node", "a"), "a", "left")
        .join(of.select(F.col("node").alias("b"), F.col("group").alias("hub_group")), "b", "left")
        .withColumn("group", F.coalesce("group", "a")).withColumn("hub_group", F.coalesce("hub_group", "b")))
    room = F.floor((F.col("n_a") - F.col("before_a")) * (100 - percent) / percent) - F.col("before_a")
    apart = named.where("group != hub_group").where(room >= 0).select("token", "a", "n_a", "before_a", "group", F.explode(F.sequence(F.lit(0), _level(F.greatest(room, F.lit(0))))).alias("level"))
    others = named.select("token", F.col("a").alias("other"), F.col("n_a").alias("n_b"), F.col("before_a").alias("before_b"), F.col("group").alias("other_group"), _level(F.col("before_a")).alias("level"))
    return (
        apart.join(others, ["token", "level"]).where("group != other_group").where(_possible(percent))
        .select(F.greatest("a", "other").alias("a"), F.least("a", "other").alias("b")).distinct())


def _floor_share(column: str, percent: int) -> Column:
    return F.floor(F.col(column) * percent / 100).cast("int")


def _level(count: Column) -> Column:
    """Binary digits of a count: 0, 1, 2-3, 4-7, ..."""
    return F.ceil(F.log2(count + 1)).cast("int")


def near_duplicate_groups(docs: DataFrame, *, document: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`, the smallest id among all it is linked with.

    A document's set holds its distinct runs of `width` words, lower-cased in A-Z; a shorter text is one run. Two documents
    link when their sets share `percent` per cent of their union or more, and links carry on through others. Null, empty
    and blank texts have an empty set and link with nothing. Repeated rows are linked like any copies. A null id never
    names a group, unless a group has no other.
    """
    rows = docs.select(F.col(document).alias("id"), document_key(document, text).alias("document"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_fingerprint(tokens), len(tokens)) for tokens in _shingles(batch.column("text"), width)]
            marks, sizes = (np.array(part, np.int64) for part in (zip(*found, strict=True) if found else ([], [])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("document"), pa.array(marks), pa.array(sizes)], names=["id", "document", "set", "n"])

    kind = rows.schema["id"].dataType.simpleString()
    sets = stored(rows.mapInArrow(describe, f"id {kind}, document long, set long, n long"), "shingle-sets")
    roots = stored(connected_components(_links(rows, sets, width, percent)), "set-groups").withColumnRenamed("node", "set")
    known = sets.where("n > 0").groupBy("set").agg(F.min("id").alias("least")).join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    names = known.join(known.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set", "component_id")
    named = sets.where("n > 0").join(names, "set").select("id", "n", "component_id")
    return named.unionByName(sets.where("n = 0").select("id", "n", F.col("id").alias("component_id"))).select(F.col("id").alias(document), F.col("n").alias("n_shingles"), "component_id")
