"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

The filter holds, for a word pair seen c times, the entries (pair, 0) to (pair, floor(log2 c)), and one for each further
binary digit of c that is set. Probing entries until one is missing gives the count's power of two, and probing the digits
below it the rest. The filter grows with the pairs. It consists of slots that pairs are dealt to by hash; when it is more
than workers can hold, slots are sent in several parts, and each part goes over the texts in turn. The most frequent words
go to every worker with it. Counts of all other words stay in a table and are joined.

With c(v, w) the pair's count and c(v) the count of v, a word's probability after v is

    0.8 * c(v, w) / c(v) + 0.2 * (c(w) + 1) / (N + V + 1)

where N counts the training tokens and V the distinct ones. Summed over all words, one unknown word included, this gives 1,
but for the rare pairs that the filter reports without having seen them. After an unknown word the last fraction stands alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.llm.tables import schema_with, stored
from hospflow.llm.words import hashed_words, mix

#: Stands for the end of a text among the word hashes, and as the word before its first.
END = np.uint64(0x5AFE5AFE5AFE5AFE)
PAIR_SHARE = 0.8
PROBES = 4
BITS_PER_ENTRY = 10
SLOTS = 4096
#: Tokens that a task counts before it passes the counts on.
_CHUNK = 1 << 21
_OPEN = "array<struct<before: long, before_count: long, word: long, word_count: long, seen: long>>"


@dataclass
class LanguageModel:
    """What scoring needs; `rare` is a table of the words that are not among `words`, with their counts."""

    words: Broadcast  # sorted hashes and counts of the most frequent words
    rare: DataFrame
    pairs: DataFrame  # hashes and counts of all word pairs
    entries: int  # of all pairs in the filter
    filter_bytes: int  # most that one filter may take
    tokens: int
    distinct: int


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes with an end after each text, and where each text begins."""
    for hashes, offsets in hashed_words(texts):
        yield np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def _find(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Place of each token among the sorted words, or -1."""
    at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
    return np.where(words[at] == tokens, at, -1) if len(words) else np.full(len(tokens), -1)


def _previous(places: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    out = np.concatenate([[end], places[:-1]])
    out[offsets[:-1]] = end
    return out


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _counted_words(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate([tokens for tokens, _ in parts]), return_counts=True)
    return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "count": counts.astype(np.int64)})


def _counted_pairs(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    before = np.concatenate([_previous(tokens, offsets, END) for tokens, offsets in parts])
    keys, counts = np.unique(_pair_keys(before, np.concatenate([tokens for tokens, _ in parts])), return_counts=True)
    return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "count": counts.astype(np.int64)})


def _counts(texts: DataFrame, counted: Callable[[list[tuple[np.ndarray, ...]]], pa.RecordBatch]) -> DataFrame:
    """Counts of the keys that `counted` makes from tokens and offsets, added up within tasks only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for tokens, offsets in _tokens(batch.column(0)):
                parts.append((tokens, offsets))
                size += len(tokens)
                if size > _CHUNK:
                    yield counted(parts)
                    parts, size = [], 0
        if parts:
            yield counted(parts)

    return texts.mapInArrow(count, "key long, count long")


def _entry_keys(pairs: np.ndarray, number: int) -> np.ndarray:
    return mix(pairs + np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1))


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs & np.uint64(SLOTS - 1)).astype(np.int64)


def _place(entries: np.ndarray, probe: int, slot_bytes: int) -> np.ndarray:
    """Bit within the slot."""
    half = mix(entries + np.uint64(probe)) >> np.uint64(32)
    return (half * np.uint64(8 * slot_bytes) >> np.uint64(32)).astype(np.int64)


def _filter(pairs: DataFrame, slots: range, slot_bytes: int) -> np.ndarray:
    """Bits of these slots. The pairs of a slot lie together in the table, so hardly any slot is sent by two tasks."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, met = np.zeros(len(slots) * slot_bytes, np.uint8), np.zeros(len(slots), bool)
        for batch in batches:
            keys, counts = batch.column("key").to_numpy().view(np.uint64), batch.column("count").to_numpy()
            owners = _slots(keys) - slots.start
            met[owners] = True
            for number in range(int(counts.max(initial=0)).bit_length()):
                for chosen, name in ((counts >> number > 0, number), ((counts >> number & 1 == 1) & (counts >> number > 1), 64 + number)):
                    entries, base = _entry_keys(keys[chosen], name), owners[chosen] * slot_bytes
                    for probe in range(PROBES):
                        places = _place(entries, probe, slot_bytes)
                        np.bitwise_or.at(bits, base + (places >> 3), np.left_shift(1, places & 7).astype(np.uint8))
        for slot in np.flatnonzero(met):
            yield pa.RecordBatch.from_pydict({"slot": np.array([slot], np.int32), "bits": [bits[slot * slot_bytes : (slot + 1) * slot_bytes].tobytes()]})

    out = np.zeros((len(slots), slot_bytes), np.uint8)
    chosen = pairs.where(F.col("key").bitwiseAND(SLOTS - 1).between(slots.start, slots.stop - 1))
    for slot, bits in chosen.mapInArrow(fill, "slot int, bits binary").toLocalIterator():
        out[slot] |= np.frombuffer(bits, np.uint8)
    return out.ravel()


def _pair_counts(bits: np.ndarray, pairs: np.ndarray, first_slot: int, slot_bytes: int) -> np.ndarray:
    """Count of each pair, 0 if the filter doesn't have it."""
    base = (_slots(pairs) - first_slot) * slot_bytes

    def holds(asked: np.ndarray, number: int) -> np.ndarray:
        entries = _entry_keys(pairs[asked], number)
        for probe in range(PROBES):
            places = _place(entries, probe, slot_bytes)
            there = bits[base[asked] + (places >> 3)] >> (places & 7).astype(np.uint8) & 1 == 1
            asked, entries = asked[there], entries[there]
        return asked

    found = np.zeros(len(pairs), np.int64)
    live, level = holds(np.arange(len(pairs)), 0), 0
    while len(live):
        found[live] = 1 << level
        level += 1
        live = holds(live, level)
    top = found.copy()
    for digit in range(level - 1):
        found[holds(np.flatnonzero(top >> digit > 1), 64 + digit)] += 1 << digit
    return found


def train(texts: DataFrame, *, text: str = "text", max_words: int = 1 << 18, filter_mb: float = 128) -> LanguageModel:
    """Count words and word pairs over all the texts.

    `max_words` and `filter_mb` bound what a worker holds at a time, not what the model knows: counts of
    further words are joined, and further pairs go into further parts of the filter. Null and empty texts are an end alone. Without any
    text every word is unknown.
    """
    texts = texts.select(text)
    total = F.sum("count").alias("count")
    slotted = _counts(texts, _counted_pairs).withColumn("slot", F.col("key").bitwiseAND(SLOTS - 1)).repartition("slot")
    pairs = stored(slotted.groupBy("slot", "key").agg(total).drop("slot"), "pair-counts")
    octave = F.floor(F.log2("count") * 8).cast("int")
    table = stored(_counts(texts, _counted_words).groupBy("key").agg(total).withColumn("octave", octave), "word-counts")
    sizes = {row["octave"]: row for row in table.groupBy("octave").agg(F.count("*").alias("n"), F.sum("count").alias("tokens")).collect()}
    tokens, distinct = sum(row["tokens"] for row in sizes.values()), sum(row["n"] for row in sizes.values())
    lowest, kept = 64 * 8, 0
    for step in sorted(sizes, reverse=True):
        kept += sizes[step]["n"]
        if kept > max_words:
            break
        lowest = step
    frequent = table.where(F.col("octave") >= lowest).drop("octave").toArrow()
    words, counts = (frequent.column(name).to_numpy() for name in ("key", "count"))
    order = np.argsort(words.view(np.uint64))
    sent = texts.sparkSession.sparkContext.broadcast((words.view(np.uint64)[order], counts[order]))
    entries = pairs.agg(F.sum(F.floor(F.log2("count")) + F.bit_count("count"))).first()[0] or 0
    return LanguageModel(sent, table.where(F.col("octave") < lowest).drop("octave"), pairs, entries, int(filter_mb * (1 << 20)), tokens, distinct)


def _measure(rows: DataFrame, model: LanguageModel, bits: Broadcast, slots: range, slot_bytes: int) -> DataFrame:
    """Sums over the tokens of each text whose pair belongs to these slots.

    `open` lists the tokens that need a count from the table, their own or that of the word before. The words that need none
    have the pair's hash instead of their own, so that no frequent word gathers rows in the join.
    """
    schema = schema_with(rows.drop("text"), f"n_tokens long, n_known long, word_sum double, model_sum double, open {_OPEN}")
    total, sent = model.tokens + model.distinct + 1, model.words

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = sent.value
        end = int(_find(words, np.array([END]))[0])
        for batch in batches:
            if not len(batch):
                continue
            sums: list[list[np.ndarray]] = [[], [], [], []]
            opened: list[list[np.ndarray]] = [[] for _ in range(5)]
            sizes = [np.zeros(1, np.int64)]
            for tokens, offsets in _tokens(batch.column("text")):
                previous = _previous(tokens, offsets, END)
                keys = _pair_keys(previous, tokens)
                places = _find(words, tokens)
                before = _previous(places, offsets, end)
                mine = (_slots(keys) >= slots.start) & (_slots(keys) < slots.stop)
                seen = np.zeros(len(keys), np.int64)
                seen[mine] = _pair_counts(bits.value, keys[mine], slots.start, slot_bytes)
                known = mine & (places >= 0)
                single, joint = np.zeros(len(tokens)), np.zeros(len(tokens))
                single[known] = np.log10(counts[places[known]] + 1)
                closed = known & (before >= 0)
                v, w = before[closed], places[closed]
                share = PAIR_SHARE * np.minimum(seen[closed] / counts[v], 1)
                joint[closed] = np.log10(share * total + (1 - PAIR_SHARE) * (counts[w] + 1))
                for column, values in zip(sums, (mine.astype(np.int64), known.astype(np.int64), single, joint), strict=True):
                    column.append(np.add.reduceat(values, offsets[:-1]))
                rest = mine & ~closed
                sizes.append(np.add.reduceat(rest.astype(np.int64), offsets[:-1]))
                v, w, key = before[rest], places[rest], keys[rest]
                has_v, has_w = v >= 0, w >= 0
                count_v, count_w = np.zeros(len(v), np.int64), np.zeros(len(w), np.int64)
                count_v[has_v], count_w[has_w] = counts[v[has_v]], counts[w[has_w]]
                values = np.where(has_v, key, previous[rest]).view(np.int64), count_v, np.where(has_w, key, tokens[rest]).view(np.int64), count_w, seen[rest]
                for column, value in zip(opened, values, strict=True):
                    column.append(value)
            fields = pa.StructArray.from_arrays([pa.array(np.concatenate(column)) for column in opened], names=["before", "before_count", "word", "word_count", "seen"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), fields)
            arrays = [pa.array(np.concatenate(column)) for column in sums]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), batch.column("row"), *arrays, lists], names=["kept", "row", "n_tokens", "n_known", "word_sum", "model_sum", "open"])

    return rows.mapInArrow(measure, schema)


def score(docs: DataFrame, model: LanguageModel, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with the columns in `keep`, `n_tokens`, `n_known`, `base_score` and `score`.

    Both scores are log10 probabilities of the whole text with its end: `base_score` from single words with one added to
    each count, `score` from the model. `n_known` counts the tokens met in training. A null text counts as empty.
    Repeated rows are scored each for itself.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    slot_bytes = max(64, -(-model.entries * BITS_PER_ENTRY // (8 * SLOTS)))
    step = min(SLOTS, max(1, model.filter_bytes // slot_bytes))
    parts = [range(start, min(start + step, SLOTS)) for start in range(0, SLOTS, step)]
    if len(parts) > 1:  # each part must meet the same row numbers
        rows = stored(rows, "texts-to-score")
    found = []
    for slots in parts:
        bits = docs.sparkSession.sparkContext.broadcast(_filter(model.pairs, slots, slot_bytes))
        found.append(stored(_measure(rows, model, bits, slots, slot_bytes), "text-scores"))
        bits.destroy()
    measured = reduce(DataFrame.unionByName, found)

    total = model.tokens + model.distinct + 1
    words = model.rare.select(F.col("key").alias("word"), F.col("count").alias("rare_word_count"))
    befores = model.rare.select(F.col("key").alias("before"), F.col("count").alias("rare_before_count"))
    opened = measured.select("row", F.inline("open")).join(words, "word", "left").join(befores, "before", "left")
    is_rare = F.col("word_count") == 0
    count = F.when(is_rare, F.coalesce("rare_word_count", F.lit(0))).otherwise(F.col("word_count"))
    before_count = F.when(F.col("before_count") == 0, F.col("rare_before_count")).otherwise(F.col("before_count"))
    pair_share = F.when(count > 0, PAIR_SHARE * F.least(F.col("seen") / before_count, F.lit(1.0))).otherwise(0.0)
    joint = F.when(before_count.isNull(), count + 1).otherwise(pair_share * total + (1 - PAIR_SHARE) * (count + 1))
    rare = opened.groupBy("row").agg(
        F.count_if(is_rare & (count > 0)).alias("rare_known"), F.sum(F.when(is_rare, F.log10(count + 1)).otherwise(0.0)).alias("rare_sum"),
        F.sum(F.log10(joint)).alias("open_sum"))
    sums = measured.drop("open")
    if len(parts) > 1:
        sums = sums.groupBy("row").agg(F.first("kept").alias("kept"), *[F.sum(name).alias(name) for name in ("n_tokens", "n_known", "word_sum", "model_sum")])
    unknown = F.col("n_tokens") * math.log10(total)
    return sums.join(rare, "row", "left").select(
        "kept.*", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("word_sum") + F.coalesce("rare_sum", F.lit(0.0)) - unknown).alias("base_score"),
        (F.col("model_sum") + F.coalesce("open_sum", F.lit(0.0)) - unknown).alias("score"))
