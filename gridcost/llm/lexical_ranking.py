"""Ranked lexical search: the best documents for each of many queries, by sorted reads alone.

Documents are read once for the terms of the queries; what is found is kept as packed rows beside the
counts that term weights need. Then each task turns its documents into one list per term, sorted by
impact, and answers every query from these lists without random access (NRA): it reads them from the top,
keeps for each document the score so far and what it may still gain, and goes on until it is certain which
documents are best, how ties end and what each score is. Only a few rows per query and task are left to merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridcost.llm.text_arrays import PUNCTUATION, chunks, texts_of, words_of
from gridcost.session import new_run_dir

# Characters of queries answered in one pass over the documents.
BLOCK_CHARS = 8_000_000
# Places of terms that one task sorts into lists at once.
LIST_PLACES = 3_000_000
# Entries of each list that are read first; each further read doubles what has been read.
FIRST_READ = 1024

_PACKED = "docs binary, sizes binary, terms binary, of binary, times binary, df array<long>, n_docs long, n_terms long"
_NAMES = [c.split()[0] for c in _PACKED.split(", ")]
_TYPES = [*[pa.binary()] * 5, pa.list_(pa.int64()), pa.int64(), pa.int64()]


def _packed(**values) -> pa.RecordBatch:
    return pa.record_batch([pa.array([values.get(c)], t) for c, t in zip(_NAMES, _TYPES, strict=True)], names=_NAMES)


def _read_terms(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Where the ``wanted`` terms (sorted keys) occur, a row for each piece of text, then the task's counts."""
    df, n_docs, n_terms = np.zeros(len(wanted), np.int64), 0, 0
    for batch in batches:
        for part in chunks(batch):
            words = words_of(texts_of(part.column("text")), PUNCTUATION)
            sizes = np.diff(words.first)
            n_docs, n_terms = n_docs + int(np.count_nonzero(sizes)), n_terms + len(words.key)
            at = np.minimum(np.searchsorted(wanted, words.key), len(wanted) - 1)
            hit = wanted[at] == words.key
            pair, times = np.unique(words.row()[hit] * len(wanted) + at[hit], return_counts=True)
            row, term = np.divmod(pair, len(wanted))
            df += np.bincount(term, minlength=len(wanted))
            used, of = np.unique(row, return_inverse=True)
            if len(used):
                docs = part.column("doc").to_numpy(zero_copy_only=False)[used]
                yield _packed(
                    docs=docs.astype(np.int64).tobytes(),
                    sizes=sizes[used].astype(np.int64).tobytes(),
                    terms=term.astype(np.int32).tobytes(),
                    of=of.astype(np.int32).tobytes(),
                    times=times.astype(np.int32).tobytes(),
                )
    yield _packed(df=df, n_docs=n_docs, n_terms=n_terms)


class ImpactLists:
    """For each term the documents that hold it, those of the greatest impact first."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, row: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.row, self.impact = doc, row[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that reach ``least``, ties by smaller id, and their scores."""
        lower = np.zeros(len(self.doc), np.int64)
        seen = np.zeros((len(terms), len(self.doc)), bool)
        alive, read, depth = np.arange(len(self.doc)), 0, FIRST_READ
        while True:
            ahead = []
            for i, (t, w) in enumerate(zip(terms, weights, strict=True)):
                begin, end = self.first[t], self.first[t + 1]
                part = slice(min(begin + read, end), min(begin + depth, end))
                lower[self.row[part]] += w * self.impact[part]
                seen[i, self.row[part]] = True
                ahead.append(w * self.impact[begin + depth] if begin + depth < end else 0)
            low = lower[alive]
            upper = low.copy()
            for i, most in enumerate(ahead):
                if most:
                    upper += most * ~seen[i, alive]
            bar = max(least, np.partition(low, -k)[-k]) if len(low) >= k else least
            open_ = upper >= bar
            alive, low, upper = alive[open_], low[open_], upper[open_]
            if np.array_equal(low, upper):
                order = np.lexsort((self.doc[alive], -low))[:k]
                return self.doc[alive[order]], low[order]
            read, depth = depth, 2 * depth


def _impacts(times: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int, b: int) -> np.ndarray:
    """Millionths that ``times`` occurrences in a document of so many terms bring of a term's weight."""
    norm = 100 - b + (b * sizes * n_docs) // n_terms
    return (1_000_000_000 * times) // (1000 * times + 8 * norm)


def _lists(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int, b: int, vocabulary: int) -> Iterator[ImpactLists]:
    held, places, base = [], 0, 0

    def build() -> ImpactLists:
        doc, size, term, row, times = (np.concatenate(c) for c in zip(*held, strict=True))
        times = times.astype(np.int64)
        return ImpactLists(doc, term, row, _impacts(times, size[row], n_docs, n_terms, b), vocabulary)

    for batch in batches:
        for docs, sizes, terms, of, times in zip(*(batch.column(c) for c in _NAMES[:5]), strict=True):
            if not docs.is_valid:
                continue
            docs, sizes = (np.frombuffer(x.as_buffer(), np.int64) for x in (docs, sizes))
            terms, of, times = (np.frombuffer(x.as_buffer(), np.int32) for x in (terms, of, times))
            if held and places + len(terms) > LIST_PLACES:
                yield build()
                held, places, base = [], 0, 0
            held.append((docs, sizes, terms, of + np.int64(base), times))
            places, base = places + len(terms), base + len(docs)
    if held:
        yield build()


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    b: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    query_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``item``, ``rank``, ``doc`` and ``score``: the ``k`` best documents of each query with a score above 0.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A term's weight
    falls with the number of documents that hold it; in a document it counts more the more often it occurs
    and the shorter the document is, in percent ``b`` of its length. Equal scores go by smaller ``doc``.

    Null and empty texts have no terms: they are no result, have no results, and don't count as documents.
    Rows without an id take no part. Every row is a document, so repeated rows appear as often. Different
    texts under one query id form one query. Other columns are ignored.
    """
    spark, sc = docs.sparkSession, docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("doc is not null")
    asked = queries.select(F.col(item_col).alias("item"), F.col(query_col).cast("string").alias("text"))
    asked = asked.where("item is not null and text is not null").groupBy("item")
    asked = asked.agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    kind = asked.schema["item"].dataType
    out = f"item {kind.simpleString()}, doc long, score long"
    blocks = max(1, -(-(asked.agg(F.sum(F.length("text") + 100)).first()[0] or 0) // block_chars))
    place, found = new_run_dir(spark, "lexical_ranking"), []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        words = words_of(texts_of(pa.array([r.text for r in some], pa.string())), PUNCTUATION)
        vocabulary, term = np.unique(words.key, return_inverse=True)
        if not len(vocabulary):
            continue
        sent = sc.broadcast(vocabulary)
        read = rows.mapInArrow(lambda batches, sent=sent: _read_terms(batches, sent.value), _PACKED)
        read.write.option("compression", "zstd").parquet(f"{place}/{block}")
        packed = spark.read.parquet(f"{place}/{block}")
        n_docs, n_terms = packed.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not n_terms:
            continue
        df = np.zeros(len(vocabulary), np.int64)
        for t, n in packed.select(F.posexplode("df").alias("t", "n")).groupBy("t").agg(F.sum("n")).where("t >= 0").collect():
            df[t] = n
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        items = []
        for r, a, z in zip(some, words.first, words.first[1:], strict=False):
            terms, many = np.unique(term[a:z], return_counts=True)
            items.append((r.item, terms, many * weight[terms]))
        asked_for = sc.broadcast(items)

        def answer(
            batches: Iterator[pa.RecordBatch], sent=asked_for, n_docs=n_docs, n_terms=n_terms, vocabulary=len(vocabulary)
        ) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(sent.value)
            for lists in _lists(batches, n_docs, n_terms, b, vocabulary):
                for i, (_, terms, weights) in enumerate(sent.value):
                    doc, score = best[i]
                    new = lists.best(terms, weights, k, score[-1] if len(score) == k else 1)
                    doc, score = np.concatenate([doc, new[0]]), np.concatenate([score, new[1]])
                    order = np.lexsort((doc, -score))[:k]
                    best[i] = doc[order], score[order]
            ids = [item for (item, _, _), (doc, _) in zip(sent.value, best, strict=True) for _ in doc]
            columns = [np.concatenate([x[i] for x in best]) for i in (0, 1)] if best else [[], []]
            yield pa.record_batch([pa.array(ids, to_arrow_type(kind)), *map(pa.array, columns)], names=["item", "doc", "score"])

        found.append(packed.select(*_NAMES[:5]).where("docs is not null").mapInArrow(answer, out))
    if not found:
        return spark.createDataFrame([], f"item {kind.simpleString()}, rank int, doc long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc", "score")
