"""Removing lines that many documents share, keeping them in one document.

Lines are reduced to 128-bit keys, range-partitioned by key and document and sorted, so each
task streams the occurrences of a line with the document that keeps it in front. A line held by
very many documents is cut over several tasks; what those tasks saw of it is added up from one
summary row for each end of a task. The outcome is a compressed bitmap of kept lines for each
document that loses some; texts are read again only to apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridcost.llm.sized_joins import beside_texts
from gridcost.llm.text_arrays import SPACES, chunks, lines_of, lower_codes, span_keys, texts_of
from gridcost.session import new_run_dir

_OCCURRENCE = "hi long, lo long, doc long, pos int"
_MARK = "hi long, lo long, doc long, pos int, kind int"
DROP, OPEN, SUMMARY = 0, 1, 2


def _occurrences(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """Keys of the lines with at least ``min_chars`` code points once outer spaces are cut."""
    texts = texts_of(batch.column("text"))
    data = texts.data
    row, start, end = lines_of(texts)
    pos = np.arange(len(row)) - np.searchsorted(row, row)
    solid = np.ones(256, bool)
    solid[list(SPACES)] = False
    at = np.flatnonzero(solid[data])
    a, b = np.searchsorted(at, start), np.searchsorted(at, end)
    row, pos, a, b = (x[b > a] for x in (row, pos, a, b))
    start, end = at[a], at[b - 1] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[end] - points[start] >= min_chars
    row, pos, start, end = (x[long] for x in (row, pos, start, end))
    keys = [span_keys(lower_codes(texts, k), start, end, k).view(np.int64) for k in (0, 1)]
    doc = batch.column("doc").to_numpy(zero_copy_only=False)[row]
    return pa.record_batch([*keys, doc.astype(np.int64), pos.astype(np.int32)], names=["hi", "lo", "doc", "pos"])


class _Runs:
    """Decides the occurrences of each line in one sorted partition, batch by batch.

    A line that the partition's first row belongs to may have begun in an earlier partition, so
    its occurrences leave undecided (OPEN). Others are held until ``min_docs`` documents are
    seen; from then on all but the first document's are dropped. Whatever touches either end of
    the partition also leaves a SUMMARY (doc: the keeping document, pos: number of documents).
    """

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.held = np.empty((0, 4), np.int64)
        self.run: tuple | None = None  # key, documents, keeping document, last document, open

    def _summary(self) -> np.ndarray:
        (hi, lo), n, keeper, _, _ = self.run
        return np.array([[hi, lo, keeper, min(n, 2**31 - 1), SUMMARY]], np.int64)

    def add(self, rows: np.ndarray, first: bool) -> list[np.ndarray]:
        out = []
        rows = np.concatenate([self.held, rows])
        key, doc = rows[:, :2], rows[:, 2]
        begins = np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)])
        fresh = begins.copy()
        fresh[1:] |= doc[1:] != doc[:-1]
        start = np.flatnonzero(begins)
        run = np.cumsum(begins) - 1
        before, keeper, opened = np.zeros(len(start), np.int64), doc[start].copy(), np.zeros(len(start), bool)
        opened[0] = first
        if self.run:
            if tuple(key[0]) == self.run[0]:
                _, before[0], keeper[0], last, opened[0] = self.run
                fresh[0] = doc[0] != last
            elif self.run[4]:
                out.append(self._summary())
        n = before + np.add.reduceat(fresh.astype(np.int64), start)
        ended = np.arange(len(start)) < len(start) - 1
        kind = np.where(opened[run], OPEN, DROP)
        leave = opened[run] | ((n >= self.min_docs)[run] & (doc != keeper[run]))
        out.append(np.column_stack([rows, kind])[leave])
        if (done := ended & opened).any():
            out.append(np.column_stack([key[start], keeper, np.minimum(n, 2**31 - 1), np.full(len(start), SUMMARY)])[done])
        if opened[-1] or n[-1] >= self.min_docs:
            self.held = rows[:0]
            self.run = (tuple(key[-1]), int(n[-1]), int(keeper[-1]), int(doc[-1]), bool(opened[-1]))
        else:
            self.held, self.run = rows[start[-1] :], None
        return out

    def end(self) -> list[np.ndarray]:
        if self.run:
            return [self._summary()]
        if not len(self.held):
            return []
        docs = np.unique(self.held[:, 2])
        self.run = (tuple(self.held[0, :2]), len(docs), int(docs[-1]), 0, True)
        return [np.column_stack([self.held, np.full(len(self.held), OPEN)]), self._summary()]


def _stream(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    def batch_of(parts: list[np.ndarray]) -> pa.RecordBatch:
        x = np.concatenate([np.empty((0, 5), np.int64), *parts])
        return pa.record_batch(
            [x[:, 0], x[:, 1], x[:, 2], x[:, 3].astype(np.int32), x[:, 4].astype(np.int32)],
            names=["hi", "lo", "doc", "pos", "kind"],
        )

    runs, first = _Runs(min_docs), True
    for batch in batches:
        if batch.num_rows:
            columns = [batch.column(c).to_numpy().astype(np.int64) for c in ("hi", "lo", "doc", "pos")]
            yield batch_of(runs.add(np.column_stack(columns), first))
            first = False
    yield batch_of(runs.end())


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for drop in batch.column("drop").to_pylist():
            keep = np.ones((max(drop) // 8 + 1) * 8, np.uint8)
            keep[drop] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.record_batch([batch.column("doc"), pa.array(maps, pa.binary())], names=["doc", "keep_lines"])


def shared_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``doc`` and ``keep_lines`` of each document that loses lines.

    Lines are equal when they are so without outer white space and with A-Z lower-cased. One of
    at least ``min_chars`` code points found in at least ``min_docs`` documents stays only in the
    document with the largest id, there at every place. ``keep_lines`` is a zlib-compressed
    bitmap with a bit for each line up to the last dropped one, filled up to whole bytes with ones;
    later lines stay. Documents
    without an id lose nothing and count for nothing; repeated rows of a document count once.
    """
    spark = docs.sparkSession
    place = new_run_dir(spark, "line_dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows.where("doc is not null and text is not null").mapInArrow(
        lambda it: (_occurrences(c, min_chars) for b in it for c in chunks(b)), _OCCURRENCE
    ).write.parquet(f"{place}/occurrences")
    found = spark.read.parquet(f"{place}/occurrences")
    ordered = found.repartitionByRange("hi", "lo", F.desc("doc")).sortWithinPartitions("hi", "lo", F.desc("doc"), "pos")
    ordered.mapInArrow(lambda it: _stream(it, min_docs), _MARK).write.parquet(f"{place}/marks")
    marks = spark.read.parquet(f"{place}/marks")
    # At most two summaries for each task of the sort, whatever the number of rows.
    totals = marks.where(F.col("kind") == SUMMARY).groupBy("hi", "lo").agg(
        F.sum(F.col("pos").cast("long")).alias("n_docs"), F.max("doc").alias("keeper")
    )
    late = (
        marks.where(F.col("kind") == OPEN)
        .join(F.broadcast(totals.where(F.col("n_docs") >= min_docs)), ["hi", "lo"])
        .where("doc <> keeper")
    )
    dropped = marks.where(F.col("kind") == DROP).select("doc", "pos").union(late.select("doc", "pos"))
    return dropped.groupBy("doc").agg(F.collect_set("pos").alias("drop")).mapInArrow(
        _bitmaps, "doc long, keep_lines binary"
    )


def _kept(text: str | None, bitmap: bytes | None) -> tuple[str | None, int]:
    if text is None or bitmap is None:
        return text, 0
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    lines = text.split("\n")
    kept = [x for i, x in enumerate(lines) if i >= len(keep) or keep[i]]
    return "\n".join(kept), len(lines) - len(kept)


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    count_col: str | None = None,
) -> DataFrame:
    """``docs`` without the lines that :func:`shared_line_bitmaps` takes out; columns stay.

    Null texts stay null. A document whose every line goes keeps an empty text. ``count_col``
    names a further column for the number of lines taken out.
    """
    place = new_run_dir(docs.sparkSession, "line_bitmaps")
    shared_line_bitmaps(docs, id_col, text_col, min_chars, min_docs).write.parquet(place)
    bitmaps = beside_texts(docs.sparkSession.read.parquet(place), "keep_lines")
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    columns = plain.columns
    id_at, text_at = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    plain = plain.withColumn(text_at, F.col(text_at).cast("string"))
    joined = plain.join(bitmaps, F.col(id_at).cast("long") == F.col("doc"), "left").drop("doc")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_at)
            texts, maps, gone = batch.column(at), batch.column("keep_lines"), pa.repeat(0, batch.num_rows)
            if maps.null_count < len(maps):
                kept = [_kept(t, m) for t, m in zip(texts.to_pylist(), maps.to_pylist(), strict=True)]
                texts, gone = pa.array([t for t, _ in kept], texts.type), pa.array([n for _, n in kept], pa.int64())
            batch = batch.set_column(at, batch.schema.field(at), texts).select(columns)
            yield pa.RecordBatch.from_arrays([*batch.columns, gone], names=[*columns, "gone"])

    schema = StructType([*plain.schema.fields, StructField("gone", LongType())])
    out = joined.mapInArrow(apply, schema)
    return out.toDF(*names, count_col) if count_col else out.drop("gone").toDF(*names)
