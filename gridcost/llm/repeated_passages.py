"""Removing passages that occur more than once anywhere in the corpus.

Every window of consecutive words is reduced to a key. Keys are packed and dealt by a second hash,
so equal windows meet in one task, which tells the documents the starts of their repeated windows.
A key has 64 bits besides those of the second hash, whose number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridcost.llm.sized_joins import beside_texts
from gridcost.llm.text_arrays import chunks, texts_of, windows_of, words_of
from gridcost.session import new_run_dir

WINDOW_WORDS = 35
# Windows that meet in one task on average, and about the bytes of text with so many.
PART_WINDOWS = 2_000_000
PART_BYTES = 6 * PART_WINDOWS

_SCHEMA = "part int, source long, docs binary, first binary, steps binary, keys binary"


def _dealt(batch: pa.RecordBatch, size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """A row for each part: its windows' keys and places, as steps through the batch's words."""
    words = words_of(texts_of(batch.column("text")), lower=False)
    start, key = windows_of(words, size)
    if not len(start):
        return
    part = (windows_of(words, size, 2)[1] % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, start, key = part[order], start[order], key[order]
    cuts = [*np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])), len(part)]
    docs = batch.column("doc").to_numpy()
    columns: dict[str, list] = {c.split()[0]: [] for c in _SCHEMA.split(", ")}
    for a, b in zip(cuts, cuts[1:], strict=False):
        rows = np.unique(np.searchsorted(words.first, start[a:b], "right") - 1)
        steps = np.diff(start[a:b], prepend=0)
        columns["part"].append(int(part[a]))
        columns["source"].append(int(docs[0]))
        columns["docs"].append(docs[rows].tobytes())
        columns["first"].append(words.first[rows].astype(np.uint32).tobytes())
        columns["steps"].append(steps.astype(np.uint16 if steps.max() < 1 << 16 else np.uint32).tobytes())
        columns["keys"].append(key[a:b].tobytes())
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
    yield pa.record_batch([pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], names=list(columns))


def _repeated(rows: pa.Table) -> pa.Table:
    """Of each row, the windows whose key is in the part twice: documents and first words."""
    keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in rows.column("keys")])
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    del order, equal
    out: dict[str, list] = {"source": [], "docs": [], "starts": []}
    at = 0
    for source, own, first, steps, key in zip(*(rows.column(c) for c in rows.column_names[1:]), strict=True):
        n = key.as_buffer().size // 8
        some = np.flatnonzero(twice[at : at + n])
        at += n
        if len(some):
            steps = steps.as_buffer()
            place = np.cumsum(np.frombuffer(steps, np.uint16 if steps.size == 2 * n else np.uint32).astype(np.int64))[some]
            own, first = np.frombuffer(own.as_buffer(), np.int64), np.frombuffer(first.as_buffer(), np.uint32)
            row = np.searchsorted(first, place, "right") - 1
            out["source"].append(source.as_py())
            out["docs"].append(own[row].tobytes())
            out["starts"].append((place - first[row]).astype(np.uint32).tobytes())
    return pa.table([pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=list(out))


def _spans(rows: pa.Table, size: int) -> pa.Table:
    """The repeated windows of some texts that were dealt together, as stretches of words."""
    doc, start = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in rows.column(c)]) for c, t in (("docs", np.int64), ("starts", np.uint32)))
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int64)
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    begins = first | np.concatenate([[True], start[1:] > start[:-1] + size])
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(start)) - 1
    spans = np.column_stack([start[begin], start[end] + size]).astype(np.uint32)
    cuts = np.append(np.flatnonzero(first[begin]), len(begin))
    parts = [spans[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.table({"doc": doc[begin][cuts[:-1]], "spans": pa.array(parts, pa.binary())})


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``doc`` and ``spans`` (32-bit first and past-the-end word numbers) of repeated passages.

    A word is in one if a window of ``window_words`` words covers it whose words also start
    anywhere else, in the same document or another. Only documents with such words have a row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("doc is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    dealt = rows.mapInArrow(
        lambda it: (x for b in it for c in chunks(b) for x in _dealt(c, window_words, parts)), _SCHEMA
    )
    found = dealt.groupBy("part").applyInArrow(_repeated, "source long, docs binary, starts binary")
    spans = found.groupBy("source").applyInArrow(lambda t: _spans(t, window_words), "doc long, spans binary")
    return spans.dropDuplicates(["doc"])


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    count_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """``docs`` with the words outside repeated passages, joined by single spaces.

    Words lie between white space and are compared as they are. Every occurrence of a repeated
    passage goes. A null text stays null; one without words becomes empty. ``count_cols`` names
    two further columns, for the number of words before and of those taken out. Documents without
    an id are left as they are and repeat nothing.
    """
    place = new_run_dir(docs.sparkSession, "repeated_passages")
    repeated_spans(docs, id_col, text_col, window_words).write.parquet(place)
    spans = beside_texts(docs.sparkSession.read.parquet(place), "spans")
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    columns = plain.columns
    id_at, text_at = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    plain = plain.withColumn(text_at, F.col(text_at).cast("string"))
    joined = plain.join(spans, F.col(id_at).cast("long") == F.col("doc"), "left").drop("doc")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, cut in zip(batch.column(text_at).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                # Splits at the six ASCII white-space characters, unlike the method of str.
                words = (text or "").encode().split()
                counts.append(len(words))
                for a, b in np.frombuffer(cut or b"", np.uint32).reshape(-1, 2)[::-1].tolist():
                    del words[a:b]
                gone.append(counts[-1] - len(words))
                texts.append(None if text is None else b" ".join(words).decode())
            at = batch.schema.get_field_index(text_at)
            out = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type)).select(columns)
            extra = [pa.array(x, pa.int64()) for x in (counts, gone)]
            yield pa.RecordBatch.from_arrays([*out.columns, *extra], names=[*columns, "n", "gone"])

    schema = StructType([*plain.schema.fields, StructField("n", LongType()), StructField("gone", LongType())])
    out = joined.mapInArrow(apply, schema)
    return out.toDF(*names, *count_cols) if count_cols else out.drop("n", "gone").toDF(*names)
