"""Find toxic documents and the sentences that make them so, learning from labels of whole documents only.

This is multiple-instance learning: a document is toxic if any of its sentences is. With p(s) the chance that sentence s is
toxic, and a small chance p0 that a document is toxic without a sign, the document's score is the noisy-or

    1 - (1 - p0) * product of (1 - p(s)) over its sentences.

p(s) is a logistic function of signs in the sentence: words and beginnings of words that toxic documents hold far more often
than others. A sentence without any sign counts as clean, so a long text is not suspicious for its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.llm.tables import schema_with, stored

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
#: Lengths of the beginnings of words that may be signs.
_BEGINNINGS = range(3, 9)
#: A sign must be this unlikely to come about by chance: log-likelihood ratio of its counts in toxic and other documents.
_LEAST_EVIDENCE = 30.0
_MOST_CANDIDATES = 50_000
#: Different signs that a task counts, and words that it remembers, before it starts afresh.
_CHUNK = 200_000


@dataclass
class ToxicityModel:
    """Weight of each sign, the bias of a sentence that has any, and p0."""

    weights: dict[str, float]
    bias: float
    base: float


def _signs(word: str) -> list[str]:
    return [word, *(f"{word[:size]}*" for size in _BEGINNINGS if len(word) > size)]


def _count_signs(sample: DataFrame, known: frozenset[str] | None = None) -> DataFrame:
    """In how many documents of the sample each sign stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                signs = {sign for word in set(_WORD.findall(text.as_py().lower())) for sign in _signs(word)}
                found.update(signs if known is None else signs & known)
                if len(found) > _CHUNK:
                    yield pa.RecordBatch.from_pydict({"sign": list(found), "documents": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["sign", "documents"])

    return sample.select("text").mapInArrow(count, "sign string, documents long").groupBy("sign").agg(F.sum("documents").alias("documents"))


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of each sign's counts against equal shares; 0 for signs that clean documents have more often."""
    share = (toxic + clean) / (n_toxic + n_clean)
    cells = ((toxic, n_toxic * share), (clean, n_clean * share), (n_toxic - toxic, n_toxic * (1 - share)), (n_clean - clean, n_clean * (1 - share)))
    total = sum(seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)) for seen, expected in cells)
    return np.where(toxic * n_clean > clean * n_toxic, 2 * total, 0.0)


def _fit(documents: list[tuple[int, list[list[int]]]], n_signs: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Weights, bias and base chance of the noisy-or that explains the document labels best, by Adam."""
    labels = np.array([label for label, _ in documents], float)
    owner = np.array([at for at, (_, sentences) in enumerate(documents) for _ in sentences], int)
    sentences = [signs for _, found in documents for signs in found]
    row = np.repeat(np.arange(len(sentences)), [len(signs) for signs in sentences]).astype(int)
    sign = np.array([one for signs in sentences for one in signs], int)
    values = np.concatenate([np.zeros(n_signs), [-2.0, -3.0]])  # weights, bias, log odds of the base chance
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        odds = np.bincount(row, values[sign], len(sentences)) + values[-2]
        chance, base = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-values[-1]))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(documents))) * (1 - base)
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_sentence = pull[owner] * chance
        slope = np.concatenate([np.bincount(sign, by_sentence[row], n_signs), [by_sentence.sum(), pull.sum() * base]])
        slope[:n_signs] += 0.1 * values[:n_signs]
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:n_signs], float(values[-2]), float(1 / (1 + np.exp(-values[-1])))


def train(docs: DataFrame, labels: DataFrame, *, document: str = "doc_id", text: str = "text", label: str = "toxic", max_documents: int = 20_000, max_signs: int = 2_000) -> ToxicityModel:
    """Fit the model on the documents that `labels` marks 0 or 1.

    At most about `max_documents` labelled documents are used, chosen by a hash of their id; that bounds what reaches the
    driver. Null ids, labels and texts are left out; a document labelled more than once is toxic if any label says so;
    texts that occur repeatedly count once. Without toxic documents nothing is a sign and every score is near 0.
    """
    marked = labels.select(F.col(document).alias("id"), F.col(label).cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    share = min(1.0, max_documents / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(document).alias("id"), F.col(text).alias("text")).dropna()
    sample = stored(texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("label").alias("label")), "labelled-texts")
    sizes = dict(sample.groupBy("label").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    often = _count_signs(sample.where("label = 1")).where("documents > 3").orderBy(F.desc("documents"), "sign").limit(_MOST_CANDIDATES)
    toxic = dict(often.collect())
    clean = dict(_count_signs(sample.where("label = 0"), frozenset(toxic)).collect())
    names = sorted(toxic)
    evidence = _evidence(np.array([toxic[x] for x in names], float), np.array([clean.get(x, 0) for x in names], float), n_toxic, n_clean)
    signs = [names[at] for at in np.argsort(-evidence, kind="stable")[:max_signs] if evidence[at] >= _LEAST_EVIDENCE]
    place = {sign: at for at, sign in enumerate(signs)}

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[ids for words in _sentence_words(value.as_py()) if (ids := sorted({place[x] for word in words for x in _signs(word) if x in place}))] for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.list_(pa.int32())))], names=["label", "sentences"])

    table = sample.mapInArrow(sentences, "label int, sentences array<array<int>>").toArrow()
    weights, bias, base = _fit(list(zip(table["label"].to_pylist(), table["sentences"].to_pylist(), strict=True)), len(signs))
    return ToxicityModel(dict(zip(signs, weights.tolist(), strict=True)), bias, base if n_toxic else 0.0)


def _sentence_words(text: str) -> Iterator[set[str]]:
    for sentence in _SENTENCE.findall(text):
        yield set(_WORD.findall(sentence.lower()))


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text", locate: float = 0.5) -> DataFrame:
    """Add `score` (0 to 1) and `sentences` to each document; columns of these names are replaced, the others stay.

    `sentences` lists those whose own chance is `locate` or more, as ranges of the text in code points, with that chance.
    Null, empty and blank texts have no sentence and get the base chance.
    """
    names = [name for name in docs.columns if name.lower() not in ("score", "sentences") or name == text]
    rows = docs.select(F.struct(*[f"`{name}`" for name in names]).alias("row"), F.col(text).alias("text"))
    schema = schema_with(rows.select("row"), "score double, sentences array<struct<start:int,end:int,score:double>>")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs_of: dict[str, tuple[str, ...]] = {}

        def known(word: str) -> tuple[str, ...]:
            if (found := signs_of.get(word)) is None:
                if len(signs_of) > _CHUNK:
                    signs_of.clear()
                found = signs_of[word] = tuple(sign for sign in _signs(word) if sign in model.weights)
            return found

        for batch in batches:
            scores, places = [], []
            for value in batch.column("text"):
                original, clean, here = value.as_py() or "", 1 - model.base, []
                if any(map(known, _WORD.findall(original.lower()))):
                    for sentence in _SENTENCE.finditer(original):
                        if signs := {sign for word in _WORD.findall(sentence[0].lower()) for sign in known(word)}:
                            chance = float(1 / (1 + np.exp(-model.bias - sum(model.weights[sign] for sign in signs))))
                            clean *= 1 - chance
                            if chance >= locate:
                                here.append({"start": sentence.start(), "end": sentence.end(), "score": chance})
                scores.append(1 - clean)
                places.append(here)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64()), pa.array(places, kind)], names=["row", "score", "sentences"])

    return rows.mapInArrow(read, schema).select("row.*", "score", "sentences")
