"""Words of whole text columns as 64-bit hashes, computed with numpy over Arrow buffers.

A word is a maximal run of bytes that a word table marks; A-Z count as a-z. Work goes in blocks of some hundred
kilobytes, so memory stays small however long a text is; a longer text is cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18

_bytes = np.arange(256)
#: Bytes of words between white space, and bytes of words made of digits, letters and everything beyond ASCII.
SPACED = ~np.isin(_bytes, list(b" \t\n\x0b\x0c\r"))
ALPHANUMERIC = np.isin(_bytes, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")) | (_bytes > 127)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs keep different outputs."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_STEP = 0x9E3779B97F4A7C15
_letters = _bytes + 32 * ((_bytes >= 65) & (_bytes <= 90))
_VALUES = mix(_letters.astype(np.uint64) + np.uint64(1))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, 2 * BLOCK), _powers(pow(_STEP, -1, 1 << 64), 2 * BLOCK)


def _hash_block(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in texts that lie one after another, and where each text's words begin among them."""
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = inside[edges]
    begins = np.flatnonzero(starts)
    if not len(begins):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_STEP, len(data)), _powers(pow(_STEP, -1, 1 << 64), len(data)))
    terms = _VALUES[data] * up[: len(data)]
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, begins) * down[begins]), np.searchsorted(begins, bounds)


def _pieces(data: np.ndarray, word_bytes: np.ndarray) -> Iterator[np.ndarray]:
    """One long text cut between words; only a single word longer than a block makes a longer piece."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and word_bytes[data[end - 1]]:
            gap = np.flatnonzero(~word_bytes[data[end : end + BLOCK]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + BLOCK, len(data))
        yield data[at:end]
        at = end


def hashed_words(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For successive groups of texts: the word hashes, and offsets with one more entry than there are texts.

    A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1)
        block = data[offsets[row] : offsets[stop]]
        if len(block) > BLOCK:
            parts = [_hash_block(piece, np.array([0, len(piece)]), word_bytes)[0] for piece in _pieces(block, word_bytes)]
            hashes = np.concatenate(parts)
            yield hashes, np.array([0, len(hashes)])
        else:
            yield _hash_block(block, offsets[row : stop + 1] - offsets[row], word_bytes)
        row = stop


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` successive words; empty if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, width, np.uint64)
    for place, factor in enumerate(_powers(_STEP, width + 1)[1:]):
        total += hashes[place : place + count] * factor
    return mix(total)
