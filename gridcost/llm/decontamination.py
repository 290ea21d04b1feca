"""Finding benchmark passages in documents with a Wu-Manber multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark items. A table indexed by the
hash of the last two words under the search position says how far the search may move on without
passing an occurrence; where it says zero, the patterns that end in those two words are compared
word by word. Many stretches of text are searched side by side, one numpy lane each.

The benchmark is taken in blocks of bounded size, each sent to the executors and searched for in
every document; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.llm.text_arrays import PUNCTUATION, Words, chunks, texts_of, windows_of, words_of

# Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 16_000_000
LANE = 1024

_FOUND = (
    "doc long",
    "text string",
    "n_words long",
    "hit_from array<int>",
    "hit_to array<int>",
    "items array<string>",
)


def _block_keys(key: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before it."""
    out = key.copy()
    out[1:] += key[:-1] * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


@dataclass
class Patterns:
    """Distinct patterns of one length, sorted by their last block; and whose items they are."""

    words: np.ndarray
    block: np.ndarray
    shift: np.ndarray
    item_first: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        distinct, inverse = np.unique(words, axis=0, return_inverse=True)
        size = distinct.shape[1]
        depth = min(2, size)
        ends = distinct[:, -1].copy() if depth == 1 else _block_keys(distinct[:, -2:].ravel())[1::2]
        order = np.argsort(ends, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        pairs = np.unique(np.column_stack([rank[inverse.ravel()], items]), axis=0)
        bits = max(12, int(distinct.size * 16).bit_length())
        shift = np.full(1 << bits, size - depth + 1, np.int64)
        for last in range(depth - 1, size):
            block = distinct[:, last] if depth == 1 else _block_keys(distinct[:, last - 1 : last + 1].ravel())[1::2]
            np.minimum.at(shift, (block >> np.uint64(64 - bits)).astype(np.int64), size - 1 - last)
        first = np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))
        return cls(distinct[order], ends[order], shift, first, pairs[:, 1])

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start position and pattern of every occurrence."""
        n, size = len(words.key), self.words.shape[1]
        block = words.key if size == 1 else _block_keys(words.key)
        slot = np.uint64(64 - int(len(self.shift)).bit_length() + 1)
        at = np.arange(0, n, LANE)
        end = np.minimum(at + LANE, n)
        at = np.maximum(at, size - 1)
        stops = []
        while len(at := at[live := at < end]):
            end = end[live]
            step = self.shift[(block[at] >> slot).astype(np.int64)]
            stops.append(at[step == 0])
            at = at + np.maximum(step, 1)
        stop = np.concatenate(stops) if stops else np.empty(0, np.int64)
        low, high = (np.searchsorted(self.block, block[stop], side) for side in ("left", "right"))
        many = high - low
        begin = np.repeat(stop - size + 1, many)
        pattern = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        for k in range(size):
            same = words.key[begin + k] == self.words[pattern, k]
            begin, pattern = begin[same], pattern[same]
        row_end = words.first[np.searchsorted(words.first, begin, "right")]
        inside = begin + size <= row_end
        return begin[inside], pattern[inside]


def patterns_of(texts: pa.Array, size: int) -> list[Patterns]:
    """Windows of ``size`` words of each text; one of fewer words is a window by itself."""
    words = words_of(texts_of(texts), PUNCTUATION)
    count = np.diff(words.first)
    out = []
    for n in np.unique(np.minimum(count, size)):
        if n:
            own = np.minimum(count, size) == n
            start, _ = windows_of(words, int(n))
            item = np.searchsorted(words.first, start, "right") - 1
            start, item = start[own[item]], item[own[item]]
            out.append(Patterns.build(words.key[start[:, None] + np.arange(n)], item))
    return out


def _search(batch: pa.RecordBatch, patterns: list[Patterns], names: list[str]) -> pa.RecordBatch:
    """The hits of one block of items, merged with those found before."""
    words = words_of(texts_of(batch.column("text")), PUNCTUATION)
    n, rows = len(words.key), batch.num_rows
    edge = np.zeros(n + 1, np.int64)
    for side, by in (("hit_from", 1), ("hit_to", -1)):
        old = batch.column(side)
        counts = np.diff(old.offsets.to_numpy())
        np.add.at(edge, old.flatten().to_numpy() + np.repeat(words.first[:-1], counts), by)
    found = []
    for p in patterns:
        begin, pattern = p.search(words)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + p.words.shape[1], -1)
        many = np.diff(p.item_first)[pattern]
        at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(p.item_first[pattern], many)
        row = np.searchsorted(words.first, np.repeat(begin, many), "right") - 1
        found.append(np.unique(np.column_stack([row, p.items[at]]), axis=0))
    hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
    row_start = np.zeros(n + 2, bool)
    row_start[words.first] = True
    change = (hit[1:] != hit[:-1]) | (row_start[:-1] & hit[1:] & hit[:-1])
    begin = np.flatnonzero(change & hit[1:])
    end = np.flatnonzero((change | row_start[:-1]) & hit[:-1])
    first = np.searchsorted(begin, words.first)
    base = np.repeat(words.first[:-1], np.diff(first))
    spans = [pa.ListArray.from_arrays(first.astype(np.int32), (x - base).astype(np.int32)) for x in (begin, end)]
    items = batch.column("items").to_pylist()
    for row, item in np.concatenate([np.empty((0, 2), np.int64), *found]).tolist():
        items[row].append(names[item])
    counts = pa.array(np.diff(words.first).astype(np.int64))
    out = [batch.column("doc"), batch.column("text"), counts, *spans, pa.array(items, pa.list_(pa.string()))]
    assert len(out[3]) == rows
    return pa.record_batch(out, names=["doc", "text", "n_words", "hit_from", "hit_to", "items"])


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """For every document: ``doc``, ``n_words``, the stretches of words that occur in benchmark
    items (``hit_from`` up to ``hit_to``, exclusive) and the distinct ids of those items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. An item
    counts where ``size`` of its consecutive words occur, or all of them if it has fewer. Null
    texts have no words; items without an id, a text or a word are not searched for.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text") + 100)).first()[0] or 0
    blocks = -(-chars // block_chars)
    none = F.array().cast("array<int>")
    found = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        none.alias("hit_from"),
        none.alias("hit_to"),
        F.array().cast("array<string>").alias("items"),
    )
    sc = docs.sparkSession.sparkContext
    for block in range(max(1, blocks)):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(1, blocks))) == block).collect()
        patterns = patterns_of(pa.array([r.text for r in rows], pa.string()), size)
        sent = sc.broadcast((patterns, [r.item for r in rows]))

        last = block >= blocks - 1
        columns = [x for x in _FOUND if not (last and x.startswith("text "))]

        def search(batches: Iterator[pa.RecordBatch], sent=sent, columns=columns) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch):
                    yield _search(part, *sent.value).select([x.split()[0] for x in columns])

        found = found.mapInArrow(search, ", ".join(columns))
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))
