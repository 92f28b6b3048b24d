"""Find passages of benchmark items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.llm.tables import schema_with
from hospflow.llm.words import ALPHANUMERIC

#: Texts are compared as lower-case words with one space between them; every other ASCII byte separates words.
_NORMAL = bytes((b + 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b] else 32 for b in range(256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split(b" ") if text else []


def _normal_words(text: str | None) -> list[bytes]:
    return [word for word in _words(text) if word]


def _automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Each window of an item's words, with a space at both ends so that only whole words match."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _normal_words(text)
        for first in range(max(1, len(words) - window + 1) if words else 0):
            part = words[first : first + window]
            found.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), set()))[1].add(item)
    machine = ahocorasick.Automaton()
    for passage, value in found.items():
        machine.add_word(passage, value)
    if found:
        machine.make_automaton()
    return machine


def _original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Code-point ranges of the text from the first to the last word of each run of hit words."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ALPHANUMERIC[data], [False]])
    begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    return [{"start": int(points[begins[a]]), "end": int(points[ends[b - 1]])} for a, b in edge.reshape(-1, 2)]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10, max_benchmark_mb: int = 64
) -> DataFrame:
    """Add to each document what it shares with the benchmark; every document column stays.

    A passage is `window` successive words of an item, or all words of a shorter item. Words are digits, letters and
    characters beyond ASCII, in lower case. The new columns: `n_words`, `n_hit` (words inside any passage), `items`
    (sorted ids as text of the items met) and `passages` (ranges of the original text, in code points). They replace
    document columns of the same names. Null and empty texts have no words; items without an id or words match nothing;
    repeated items count once.

    The benchmark is sent to every worker, so its texts may not be larger than `max_benchmark_mb`; give a larger one in
    parts.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("words")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0]
    if size > max_benchmark_mb << 20:
        raise ValueError(f"the benchmark holds {size >> 20} MB of text; give it in parts of at most {max_benchmark_mb} MB")
    known = [tuple(row) for row in items.distinct().collect()]
    new = ["n_words", "n_hit", "items", "passages"]
    kept = docs.select(*[f"`{name}`" for name in docs.columns if name.lower() not in new or name == text])
    schema = schema_with(kept, "n_words long, n_hit long, items array<string>, passages array<struct<start:int,end:int>>")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(known, window)
        for batch in batches:
            n_words, n_hit, ids, spans = [], [], [], []
            for value in batch.column(text):
                original = value.as_py()
                words = _normal_words(original)
                n_words.append(len(words))
                met: set[str] = set()
                change = None
                if words and len(machine):
                    normal = f" {b' '.join(words).decode('latin-1')} "
                    for end, (length, owners) in machine.iter(normal):
                        if change is None:
                            change = np.zeros(len(words) + 1, np.int64)
                            last = np.cumsum([len(word) + 1 for word in words])  # where the space after each word is
                        place = int(np.searchsorted(last, end)) + 1
                        change[place - length] += 1
                        change[place] -= 1
                        met |= owners
                hit = None if change is None else (np.cumsum(change[:-1]) > 0).astype(np.int8)
                n_hit.append(0 if hit is None else int(hit.sum()))
                ids.append(sorted(met))
                spans.append([] if hit is None else _original_spans(original, hit))
            columns = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *new])

    return kept.mapInArrow(scan, schema)
