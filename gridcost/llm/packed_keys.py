"""Moving very many small (key, owner) pairs through a shuffle as few packed rows.

A task packs the pairs of some texts into one row for each part of the key space: 40 bits of each
key, the owners, and how many keys each of them has. ``source``, the first owner of the texts packed
together, tells where results for them can be gathered again. Grouping the rows by part brings equal keys
together, at six or seven bytes a pair instead of a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "part int, source long, owners binary, counts binary, low binary, high binary"
# Pairs that meet in one part on average; a part is worked on in memory.
PART_PAIRS = 1_500_000


def pack(key: np.ndarray, owner: np.ndarray, owners: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows for the pairs ``(key[i], owners[owner[i]])``."""
    if not len(key):
        return
    part = ((key >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part.astype(np.int64) * len(owners) + owner)
    part, key, owner = part[order], key[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    columns: dict[str, list] = {c.split()[0]: [] for c in SCHEMA.split(", ")}
    for a, b in zip(start, [*start[1:], len(part)], strict=True):
        used, counts = np.unique(owner[a:b], return_counts=True)
        columns["part"].append(int(part[a]))
        columns["source"].append(int(owners[0]))
        columns["owners"].append(owners[used].astype(np.int64).tobytes())
        columns["counts"].append(counts.astype(np.uint16 if counts.max() < 1 << 16 else np.uint32).tobytes())
        columns["low"].append(key[a:b].astype(np.uint32).tobytes())
        columns["high"].append((key[a:b] >> np.uint64(32)).astype(np.uint8).tobytes())
    types = [pa.int32(), pa.int64(), *[pa.binary()] * (len(columns) - 2)]
    yield pa.record_batch([pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], names=list(columns))


def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys (the 40 bits kept of them) and owners of all pairs in ``rows``."""
    keys, owners = [], []
    for ids, counts, low, high in zip(*(rows.column(c) for c in ("owners", "counts", "low", "high")), strict=True):
        ids, counts = np.frombuffer(ids.as_buffer(), np.int64), counts.as_buffer()
        counts = np.frombuffer(counts, np.uint16 if counts.size == 2 * len(ids) else np.uint32)
        owners.append(np.repeat(ids, counts))
        low, high = np.frombuffer(low.as_buffer(), np.uint32), np.frombuffer(high.as_buffer(), np.uint8)
        keys.append(low | high.astype(np.uint64) << np.uint64(32))
    return np.concatenate(keys), np.concatenate(owners)
