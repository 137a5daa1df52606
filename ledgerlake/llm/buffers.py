"""Texts as one byte buffer: the vectorised work inside Arrow tasks.

A column of texts becomes an array of bytes and an array of offsets, so that
words, hashes and counts of many documents come from a few numpy passes. A
null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled in one numpy pass; a longer text makes a pass of its own.
SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[32, *range(9, 14)]] = False


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column back to back, and the n + 1 offsets between them."""
    raw = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(raw) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = raw.buffers()
    at = np.frombuffer(offsets, np.int64)[raw.offset:raw.offset + len(raw) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about ``max_bytes`` of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


class RollingHash:
    """Hashes of any byte range of a buffer from one prefix sum."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(RollingHash._powers) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * RollingHash._powers[:n - 1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [start, end); equal bytes give equal hashes."""
        raw = (self._sums[ends] - self._sums[starts]) * RollingHash._inverses[starts]
        return mix64(raw + (ends - starts).astype(np.uint64) * _BASE)


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) of all
    texts, and the n + 1 offsets of each text's words among them."""
    inside = _WORD_BYTE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[edges] = inside[edges]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word with A-Z in lower case, and each text's offsets."""
    starts, ends, at = word_ranges(data, offsets)
    return RollingHash(_LOWER[data]).of(starts, ends), at


def shingle_sets(data: np.ndarray, offsets: np.ndarray,
                 words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted hashes, and their offsets.

    A text of fewer words than a shingle has its whole word sequence as its
    only member; a text without words has none.
    """
    hashes, at = word_hashes(data, offsets)
    counts = np.diff(at)
    total = np.zeros(len(hashes), np.uint64)
    for j in range(min(words, len(hashes))):
        factor = np.uint64(pow(int(_BASE), j + 1, 1 << 64))
        total[:len(hashes) - j] += hashes[j:] * factor
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out_at = np.concatenate([[0], np.cumsum(sizes)])
    picked = np.repeat(at[:-1] - out_at[:-1], sizes) + np.arange(out_at[-1])
    out = mix64(total[picked]) if len(picked) else np.zeros(0, np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        value = counts[i:i + 1].astype(np.uint64)
        for j in range(at[i], at[i + 1]):
            value = mix64(value * _BASE + hashes[j])
        out[out_at[i]] = value[0]
    for a, b in zip(out_at[:-1].tolist(), out_at[1:].tolist()):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[out_at[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[out_at]
