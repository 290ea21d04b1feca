"""Words and lines of Arrow text columns as numpy arrays of positions and 64-bit keys.

Text is handled as UTF-8 bytes. Every separator used here is an ASCII byte, and no byte of a
multi-byte character is ASCII, so byte positions cut exactly where code-point rules would.
Equal strings have equal keys; different strings share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(0x80) if not (chr(b).isdigit() or chr(b).isalpha()))

# Text bytes worked on at once; a longer single text is worked on alone.
CHUNK_BYTES = 2 << 20

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits (a bijection)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers modulo 2^64 of an odd base, and of its inverse."""
    up, down = _powers.get(which, (np.empty(0, np.uint64),) * 2)
    if len(up) < n:
        base = _BASES[which]
        up, down = (np.cumprod(np.full(n, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        if n <= 2 * CHUNK_BYTES:
            _powers[which] = up, down
    return up[:n], down[:n]


def span_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
    """A key for each span ``values[start:end]``; equal spans have equal keys."""
    up, down = powers(len(values) + 1, which)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def byte_codes(which: int = 0) -> np.ndarray:
    return mixed(np.arange(1 + 256 * which, 257 + 256 * which, dtype=np.uint64))


@dataclass
class Texts:
    """UTF-8 bytes of some rows, one after another; row i is ``data[offset[i]:offset[i + 1]]``."""

    data: np.ndarray
    offset: np.ndarray


@dataclass
class Words:
    """Words of some rows; those of row i are ``first[i]`` up to ``first[i + 1]``."""

    key: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a text column; null is taken as empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offset = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(data[offset[0] : offset[-1]], offset - offset[0])


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, cut so that their texts together stay near ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def words_of(texts: Texts, separators: bytes = SPACES, lower: bool = True) -> Words:
    """The words between ``separators``, keyed; ``lower`` turns A-Z into a-z first."""
    data, offset = texts.data, texts.offset
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = np.concatenate([[False], inside[data], [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    full = np.flatnonzero(np.diff(offset))
    begins[offset[full]] = inside[offset[full] + 1]
    ends[offset[full + 1] - 1] = inside[offset[full + 1]]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = byte_codes()[_LOWER] if lower else byte_codes()
    return Words(span_keys(codes[data], start, end), np.searchsorted(start, offset))


def windows_of(words: Words, size: int, which: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all windows of ``size`` words inside one row, and their keys."""
    if len(words.key) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    start = np.arange(len(words.key))
    start = start[start <= last]
    return start, span_keys(words.key, start, start + size, which)


def lines_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every line; an empty text is one empty line."""
    data, offset = texts.data, texts.offset
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offset[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, offset[1:]]), kind="stable")
    lines = np.diff(np.searchsorted(breaks, offset)) + 1
    return np.repeat(np.arange(len(lines)), lines), start, end


def lower_codes(texts: Texts, which: int = 0) -> np.ndarray:
    return byte_codes(which)[_LOWER][texts.data]
