"""Bloom filters of a fixed size that Spark fills in parts and Python workers look up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hospflow.llm.words import mix

#: Bytes of a filter that one task assembles at a time.
_PART = 1 << 18


def _places(keys: np.ndarray, probe: int, n_bytes: int) -> np.ndarray:
    return mix(keys + np.uint64((probe + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1)) & np.uint64(8 * n_bytes - 1)


def build_filter(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], *, n_bytes: int, probes: int) -> np.ndarray:
    """Bits set for every key that `keys_of` makes from the rows; `n_bytes` is a power of two and all that reaches the driver.

    Tasks send bit positions grouped by part of the filter, so no task holds more than a few parts.
    """
    part = min(_PART, n_bytes)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = keys_of(batch)
            places = np.unique(np.concatenate([_places(keys, probe, n_bytes) for probe in range(probes)]))
            where = places // np.uint64(8 * part)
            cuts = np.flatnonzero(np.diff(where, prepend=np.uint64(1 << 63)))
            if len(places):
                inside = (places % np.uint64(8 * part)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({"part": where[cuts].astype(np.int32), "bits": [piece.tobytes() for piece in np.split(inside, cuts[1:])]})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            for where, places in zip(batch.column("part").to_pylist(), batch.column("bits"), strict=True):
                marks = np.frombuffer(places.as_buffer(), np.uint32)
                bits = made.setdefault(where, np.zeros(part, np.uint8))
                np.bitwise_or.at(bits, marks >> 3, np.left_shift(1, marks & 7).astype(np.uint8))
        for where, bits in made.items():
            yield pa.RecordBatch.from_pydict({"part": np.array([where], np.int32), "bits": [bits.tobytes()]})

    out = np.zeros(n_bytes, np.uint8)
    sent = rows.mapInArrow(positions, "part int, bits binary").repartition("part").mapInArrow(assemble, "part int, bits binary")
    for where, bits in sent.toLocalIterator():
        out[where * part : (where + 1) * part] |= np.frombuffer(bits, np.uint8)
    return out


def has_keys(bits: np.ndarray, keys: np.ndarray, probes: int) -> np.ndarray:
    """Which keys may have been added; a key that was added is always found."""
    found = np.arange(len(keys))
    for probe in range(probes):
        places = _places(keys[found], probe, len(bits))
        found = found[(bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    out = np.zeros(len(keys), bool)
    out[found] = True
    return out
