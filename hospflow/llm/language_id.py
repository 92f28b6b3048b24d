"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Shifting the vectors of three successive letters by their places and multiplying
them gives a vector for the three; those of unrelated triples are nearly at right angles. A text is the sum over its triples,
a language the sum over its texts, and a text is taken for the language whose vector points most nearly the same way.
Profiles thus have a fixed size however many letters, triples and texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.llm.tables import schema_with
from hospflow.llm.words import mix

UNKNOWN = "und"
#: Letters of the texts that are looked at together.
_BLOCK = 1 << 19


@dataclass(frozen=True)
class Profiles:
    """Languages and their vectors, one row each, of length 1."""

    languages: tuple[str, ...]
    vectors: np.ndarray


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _triples(text: str, start: int) -> np.ndarray:
    """For each letter from `start` on, as far as a block goes: the code points before, at and behind it, 0 for what is no letter."""
    first = max(0, start - 1)
    piece = np.frombuffer(text[first: start + _BLOCK + 1].encode("utf-32-le"), np.uint32)
    codes = np.zeros(len(piece) + 2, np.uint64)
    codes[1:-1] = np.where(_is_letter()[piece], piece, 0)
    begin = start - first + 1
    middle = np.flatnonzero(codes[begin: begin + min(_BLOCK, len(text) - start)]) + begin
    return codes[middle - 1] << np.uint64(42) | codes[middle] << np.uint64(21) | codes[middle + 1]


def _triple_vectors(triples: np.ndarray, size: int) -> np.ndarray:
    """One row of +1 and -1 per triple of code points, each packed into 21 bits."""
    columns = np.arange(size, dtype=np.uint64) * np.uint64(1 << 21)
    out = None
    for place in range(3):
        codes, which = np.unique(triples >> np.uint64(21 * place) & np.uint64((1 << 21) - 1), return_inverse=True)
        # The sign is a bit of a hash, so every task gives a letter the same vector.
        vectors = np.where(mix(columns + codes[:, None]) & np.uint64(1 << 40), np.float32(1), np.float32(-1))
        shifted = np.roll(vectors, place, axis=1)[which]
        out = shifted if out is None else out * shifted
    return out


def _add(out: np.ndarray, of: list[np.ndarray], found: list[np.ndarray]) -> None:
    """Add the vectors of triples to the rows that they belong to."""
    triples, which = np.unique(np.concatenate(found), return_inverse=True)
    present, rows = np.unique(np.concatenate(of), return_inverse=True)
    times = np.bincount(rows * len(triples) + which, minlength=len(present) * len(triples)).reshape(len(present), -1)
    out[present] += times.astype(np.float32) @ _triple_vectors(triples, out.shape[1])


def bundle(owners: list[int], texts: list[str | None], count: int, size: int) -> np.ndarray:
    """For each of `count` owners, the sum of the vectors of all triples in its texts; whole numbers."""
    out = np.zeros((count, size))
    of, found, held = [], [], 0
    for owner, text in zip(owners, texts, strict=True):
        text = (text or "").lower()
        for start in range(0, len(text), _BLOCK):
            triples = _triples(text, start)
            if len(triples):
                found.append(triples)
                of.append(np.full(len(triples), owner))
                held += len(triples)
            if held >= _BLOCK:
                _add(out, of, found)
                of, found, held = [], [], 0
    if held:
        _add(out, of, found)
    return out


def learn(docs: DataFrame, *, text: str = "text", lang: str = "lang", size: int = 1024) -> Profiles:
    """Vectors of the languages that texts are labelled with; rows without text, letters or label teach nothing.

    Each task adds up its texts per language, so a frequent language costs no more than a rare one. What reaches the driver
    is one vector per language.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            order = sorted(set(names))
            places = {name: at for at, name in enumerate(order)}
            for name, vector in zip(order, bundle([places[name] for name in names], batch.column("text").to_pylist(), len(order), size), strict=True):
                sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "vector": pa.array([vector.astype(np.int64)], pa.list_(pa.int64()))})

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (rows.mapInArrow(add_up, "lang string, vector array<long>").select("lang", F.posexplode("vector").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("vector")).orderBy("lang").collect())
    known = [(row.lang, np.array(row.vector, float)) for row in sums if any(row.vector)]
    vectors = np.array([vector / np.linalg.norm(vector) for _, vector in known]).reshape(-1, size)
    return Profiles(tuple(name for name, _ in known), vectors)


def identify(docs: DataFrame, profiles: Profiles, *, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the cosine between a text and that language, 0 if they point apart.

    A text that is null or has no letter is of language `und` with score 0, and so is every text if there is no profile. Of
    equally near languages the first by name is taken. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            vectors = bundle(list(range(len(texts))), texts, len(texts), profiles.vectors.shape[1])
            lengths = np.linalg.norm(vectors, axis=1)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if profiles.languages:
                cosines = vectors @ profiles.vectors.T / np.maximum(lengths, 1)[:, None]
                names = np.where(lengths > 0, np.array(profiles.languages, object)[cosines.argmax(axis=1)], names)
                scores = np.clip(cosines.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(compare, schema_with(docs, "lang_pred string, score double"))
