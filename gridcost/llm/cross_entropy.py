"""Cross-entropy difference: is a text more like the target documents or like all documents?

Two bigram models with the same vocabulary and smoothing are counted, one from the target
documents and one from the whole corpus, whose counts are scaled to the target's size. A document
scores the difference of both models' losses per word, without its own share in the counts.

With add-alpha smoothing the logarithm of P(w | h) is a term of the pair (h, w) less a term of h.
So every n-gram is dealt, once for each document, to the task that owns its key; it adds up the
counts, and the terms for each document. Only n-grams in very many documents stay where the texts
are: their totals are counted first and sent to all tasks, so no task has to hold all their documents.

What moves is small: documents of one task are packed together as a source, whose n-grams name them
by short numbers (each the distance from the one before). The terms of all parts go back to the source, which turns numbers into ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.llm.packed_keys import PART_PAIRS
from gridcost.llm.text_arrays import chunks, mixed, texts_of, windows_of, words_of

ALPHA = 0.1
# Share of the bigram model; the rest is the unigram model's.
BIGRAM_WEIGHT = 0.5
# N-grams of the texts that are packed together, or those of one text if it has more.
SOURCE_PAIRS = 1_500_000
# N-grams in so many documents, or in one of 10,000 if that is more, count as common.
COMMON_DOCS = 100_000
# Common n-grams are looked for in one of so many documents.
DOC_SAMPLE = 64

_ONE, _U = np.uint64(1), np.uint64
_END = _U(0xC2B2AE3D27D4EB4F)
# What a source keeps of its documents: ids, numbers of words, and terms known before the n-grams move.
_HEAD = {"docs": np.int64, "n_words": np.int64, "known": np.float64}
_PACKED = "part int, source long, owner binary, low binary, high binary, times binary, docs binary, n_words binary, known binary"
_SUMS = "source long, owner binary, gain binary, docs binary, n_words binary, known binary"


@dataclass
class Corpus:
    """Numbers of words and documents, and the totals of common n-grams (everywhere, in the target)."""

    vocabulary: int
    words: int
    wanted: int
    docs: int
    common: np.ndarray
    totals: np.ndarray

    def log_ratio(self, everywhere: np.ndarray, wanted: np.ndarray, smoothing: float) -> np.ndarray:
        """Logarithm of a target count over a background count, which is scaled to the target's size."""
        return np.log(wanted + smoothing) - np.log(everywhere * (self.wanted / self.words) + smoothing)

    def terms(self, key: np.ndarray, own: np.ndarray, target: np.ndarray, everywhere: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """log P(target) - log P(background) of n-grams, times their number ``own`` in a document."""
        everywhere, wanted = everywhere - own, wanted - own * target
        log = self.log_ratio(everywhere, wanted, ALPHA)
        context = self.log_ratio(everywhere, wanted, ALPHA * self.vocabulary)
        pair = (key & _ONE).astype(bool)
        return own * np.where(pair, BIGRAM_WEIGHT * log, (1 - BIGRAM_WEIGHT) * log - BIGRAM_WEIGHT * context)


def _vocabulary(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The distinct words of some texts, and a row without a word for their totals."""
    words = words_of(texts_of(batch.column("text")))
    target = batch.column("target").to_numpy()
    distinct = np.unique(words.key).view(np.int64)
    n_words = np.diff(words.first)
    columns = [pa.array([None, *distinct.tolist()], pa.int64())]
    for total in (n_words.sum(), n_words @ target, batch.num_rows):
        columns.append(pa.array(np.append(total, np.zeros(len(distinct), np.int64))))
    return pa.record_batch(columns, names=["word", "words", "wanted", "docs"])


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, rows and numbers of the n-grams of some texts, each once for every row it is in.

    Words have the lowest bit 0, pairs of words 1; the last word is paired with the end of the text.
    """
    words = words_of(texts_of(batch.column("text")))
    start, pair = windows_of(words, 2)
    row = words.row()
    full = np.flatnonzero(np.diff(words.first))
    last = mixed(words.key[words.first[full + 1] - 1] ^ _END)
    key = np.concatenate([words.key & ~_ONE, pair | _ONE, last | _ONE])
    row = np.concatenate([row, row[start], full])
    order = np.lexsort((row, key))
    key, row = key[order], row[order]
    fresh = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])])[: len(key)])
    return key[fresh], row[fresh], np.diff(np.append(fresh, len(key)))


def _known(key: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the sorted array ``common``, and where these are in it."""
    at = np.searchsorted(common, key)
    known = np.append(common, _U(0))[at] == key
    known &= at < len(common)
    return known, at[known]


def _sources(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and target marks of documents that are packed together; keys, rows and numbers of their n-grams."""
    held: list[tuple[np.ndarray, ...]] = []
    rows = pairs = 0
    for batch in (c for b in batches for c in chunks(b)):
        key, row, times = _grams(batch)
        held.append((*(batch.column(c).to_numpy() for c in ("doc", "target")), key, (row + rows).astype(np.int32), times.astype(np.int32)))
        rows, pairs = rows + batch.num_rows, pairs + len(key)
        if pairs >= size:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, rows, pairs = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _narrow(x: np.ndarray) -> bytes:
    """Whole numbers from 0 at one, two or four bytes each, whatever the largest needs."""
    return x.astype(np.min_scalar_type(x.max(initial=0))).tobytes()


def _wide(x: pa.Scalar, n: int) -> np.ndarray:
    x = x.as_buffer()
    return np.frombuffer(x, f"u{x.size // n}" if n else np.uint8).astype(np.int64)


def _packed(source: int, texts: tuple[np.ndarray, ...], parts: int, corpus: Corpus) -> pa.RecordBatch:
    """A row for each part that n-grams of a source belong to; the first one has the source's documents.

    Terms of common n-grams, and of the single words' total, are known here and don't move.
    """
    docs, target, key, row, times = texts
    word = key & _ONE == 0
    n_words = np.bincount(row[word], times[word], len(docs)).astype(np.int64)
    total = corpus.log_ratio(corpus.words - n_words, corpus.wanted - n_words * target, ALPHA * corpus.vocabulary)
    often, at = _known(key, corpus.common)
    terms = corpus.terms(key[often], times[often], target[row[often]], corpus.totals[0][at], corpus.totals[1][at])
    known = np.bincount(row[often], terms, len(docs)) - (1 - BIGRAM_WEIGHT) * n_words * total
    key, row, times = key[~often], row[~often], times[~often]
    part = ((key >> _U(40)) % _U(parts)).astype(np.int64)
    order = np.argsort(part * len(docs) + row)
    part, key, times = part[order], key[order], times[order]
    owner = row[order].astype(np.int64) * 2 + target[row[order]]
    start = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else np.zeros(1, np.int64)
    spans = [slice(a, b) for a, b in zip(start, [*start[1:], len(part)], strict=True)]
    head = [x.astype(kind).tobytes() for x, kind in zip((docs, n_words, known), _HEAD.values(), strict=True)]
    columns = [
        pa.array(part[start] if len(part) else [0], pa.int32()),
        pa.array([source] * len(spans), pa.int64()),
        pa.array([_narrow(np.diff(owner[s], prepend=0)) for s in spans], pa.binary()),
        pa.array([key[s].astype(np.uint32).tobytes() for s in spans], pa.binary()),
        pa.array([(key[s] >> _U(32)).astype(np.uint8).tobytes() for s in spans], pa.binary()),
        pa.array([_narrow(times[s]) for s in spans], pa.binary()),
        *(pa.array([x] + [None] * (len(spans) - 1), pa.binary()) for x in head),
    ]
    return pa.record_batch(columns, names=[c.split()[0] for c in _PACKED.split(", ")])


def _common_grams(rows: DataFrame, n_docs: int) -> np.ndarray:
    """Sorted keys of the n-grams in so many documents that one task could not hold them all.

    They are found in a sample of the documents. That only decides where an n-gram is counted.
    """
    least = max(COMMON_DOCS, n_docs // 10_000)
    if n_docs < least:
        return np.empty(0, np.uint64)
    sample = rows.where(F.pmod(F.xxhash64("doc"), F.lit(DOC_SAMPLE)) == 0)
    keys = sample.mapInArrow(
        lambda it: (_frequencies(c) for b in it for c in chunks(b)), "gram long, n long"
    )
    often = keys.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least / DOC_SAMPLE)
    return np.sort(np.array([r["gram"] for r in often.select("gram").collect()], np.int64).view(np.uint64))


def _frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """In how many of some texts each n-gram is."""
    key, n = np.unique(_grams(batch)[0], return_counts=True)
    return pa.record_batch([pa.array(key.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])


def _common_totals(rows: DataFrame, common: np.ndarray) -> np.ndarray:
    """How often each common n-gram is in all documents (first row) and in the target's (second)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(common)))
        for batch in (c for b in batches for c in chunks(b)):
            key, row, times = _grams(batch)
            known, at = _known(key, common)
            target = batch.column("target").to_numpy()[row[known]]
            sums += [np.bincount(at, n, len(common)) for n in (times[known], times[known] * target)]
        columns = [pa.array(np.arange(len(common))), *(pa.array(n.astype(np.int64)) for n in sums)]
        yield pa.record_batch(columns, names=["gram", "everywhere", "wanted"])

    totals = rows.mapInArrow(count, "gram long, everywhere long, wanted long").groupBy("gram")
    found = totals.agg(F.sum("everywhere"), F.sum("wanted")).orderBy("gram").collect()
    return np.array([r[1:] for r in found], np.int64).T


def _terms(rows: pa.Table, corpus: Corpus) -> pa.Table:
    """Each document's sum of terms over the n-grams of one part, a row for each source.

    An n-gram that no other document has adds nothing, so most documents are left out of most parts.
    """
    sizes = [x.as_buffer().size for x in rows.column("high")]
    join = lambda arrays, kind: np.concatenate([np.asarray(a, kind) for a in arrays])
    low, high = (join((np.frombuffer(x.as_buffer(), t) for x in rows.column(c)), np.uint64) for c, t in (("low", np.uint32), ("high", np.uint8)))
    owner = join((np.cumsum(_wide(x, n)) for x, n in zip(rows.column("owner"), sizes, strict=True)), np.int64)
    own = join((_wide(x, n) for x, n in zip(rows.column("times"), sizes, strict=True)), np.int64)
    key, gram = np.unique(low | high << _U(32), return_inverse=True)
    target = owner & 1
    everywhere, wanted = np.bincount(gram, own)[gram], np.bincount(gram, own * target)[gram]
    terms = corpus.terms(key[gram], own, target, everywhere, wanted)
    out: dict[str, list] = {"owner": [], "gain": []}
    end = np.cumsum(sizes)
    for a, b in zip(end - sizes, end, strict=True):
        some = a + np.flatnonzero(terms[a:b])
        who, at = np.unique(owner[some] >> 1, return_inverse=True)
        out["owner"].append(_narrow(np.diff(who, prepend=0)))
        out["gain"].append(np.bincount(at, terms[some]).astype(np.float32).tobytes())
    sums = {k: pa.array(v, pa.binary()) for k, v in out.items()}
    return pa.table({"source": rows.column("source"), **sums, **{c: rows.column(c) for c in _HEAD}})


def _scores(rows: pa.Table) -> pa.Table:
    """The documents of one source with their terms of all parts added up."""
    docs, n_words, gain = (
        np.frombuffer(rows.column(c).drop_null()[0].as_buffer(), kind).copy() for c, kind in _HEAD.items()
    )
    for owner, terms in zip(rows.column("owner"), rows.column("gain"), strict=True):
        terms = np.frombuffer(terms.as_buffer(), np.float32)
        gain[np.cumsum(_wide(owner, len(terms)))] += terms
    empty = n_words == 0
    return pa.table({"doc": docs, "n_words": n_words, "loss_difference": pa.array(-gain / np.maximum(n_words, 1), mask=empty)})


def loss_differences(docs: DataFrame, target: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``n_words`` and ``loss_difference`` of every document; lower is nearer the target.

    ``target`` is an SQL condition on ``docs`` that marks the target documents; null means no.
    Words lie between white space, A-Z lower-cased. Texts without words, null ones included, have
    a null difference, as has everything if no target document has words. Rows that share an id are
    documents of their own, so a copy counts as another document. Rows without an id are left out.

    A task that runs again must get its rows in the same order, as it does from files and sorted
    joins, but not from hash joins that move the texts.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.expr(target), F.lit(False)).cast("long").alias("target"),
    ).where("doc is not null")
    found = rows.mapInArrow(
        lambda it: (_vocabulary(c) for b in it for c in chunks(b)), "word long, words long, wanted long, docs long"
    )
    sums = [F.sum(c).alias(c) for c in ("words", "wanted", "docs")]
    vocabulary, *numbers = found.groupBy("word").agg(*sums).agg(F.count("word"), *[F.sum(c) for c in ("words", "wanted", "docs")]).first()
    n_words, wanted, n_docs = (n or 0 for n in numbers)
    common = _common_grams(rows, n_docs)
    totals = _common_totals(rows, common) if len(common) else np.empty((2, 0), np.int64)
    # Without words in the target there is no model of it, and all differences are made null below.
    corpus = Corpus(max(1, vocabulary), max(1, n_words), wanted or 1, n_docs, common, totals)
    parts = 1 + 2 * n_words // PART_PAIRS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, texts in enumerate(_sources(batches, SOURCE_PAIRS)):
            yield _packed(first + i, texts, parts, corpus)

    sizes = replace(corpus, common=common[:0], totals=totals[:, :0])
    terms = rows.mapInArrow(pack, _PACKED).groupBy("part").applyInArrow(lambda t: _terms(t, sizes), _SUMS)
    scores = terms.groupBy("source").applyInArrow(_scores, "doc long, n_words long, loss_difference double")
    return scores if wanted else scores.withColumn("loss_difference", F.lit(None).cast("double"))
