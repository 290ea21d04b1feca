"""Writing and reading Zstandard-compressed WARC archives.

An archive begins with a skippable frame that holds the dictionary its records are compressed
with; every record is a frame of its own. Archives are rows of a table (``name``, ``content``), so
they can be kept in any store that Spark writes to. Archives kept as files have the same form when
read with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.llm.sized_joins import beside_texts
from gridcost.session import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
# Payloads that an archive's dictionary is trained on, and compressed bytes that fill an archive.
SAMPLE_BYTES = 1_000_000
ARCHIVE_BYTES = 4_000_000
LEVEL = 3

_RECORD = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)
_TYPES = [pa.string()] * 6 + [pa.int64(), pa.binary(), pa.string()]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers and leaves the payload to the one it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        head["WARC-Refers-To"] = f"<{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http if refers_to else http + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _archives(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """Archives of the partition's records, each with a dictionary trained on its first ones."""
    part, number = TaskContext.get().partitionId(), 0
    waiting: list[bytes] = []
    size, packer, frames, filled = 0, None, [], 0

    def packed() -> zstandard.ZstdCompressor:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, waiting)
        except zstandard.ZstdError:  # too few or too uniform records
            return zstandard.ZstdCompressor(level=LEVEL)
        data = trained.as_bytes()
        frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)

    def archive() -> pa.RecordBatch:
        name, content = f"part-{part:05d}-{number:05d}.warc.zst", b"".join(frames)
        return pa.record_batch([pa.array([name]), pa.array([content], pa.binary())], names=["name", "content"])

    for batch in batches:
        for record_id, uri, refers_to, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            record = _record(record_id, uri, refers_to, payload, date)
            if packer is None:
                waiting.append(record)
                size += len(record)
                if size < SAMPLE_BYTES:
                    continue
                packer = packed()
                new, waiting, size = [packer.compress(r) for r in waiting], [], 0
            else:
                new = [packer.compress(record)]
            frames += new
            filled += sum(map(len, new))
            if filled >= ARCHIVE_BYTES:
                yield archive()
                packer, frames, filled, number = None, [], 0, number + 1
    if waiting:
        packer = packed()
        frames += [packer.compress(r) for r in waiting]
    if frames:
        yield archive()


def archive_pages(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archives (``name``, ``content``) with a record for each row of ``pages``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is a
    response and the others revisit it; smaller payloads are responses. A null payload is empty.
    Records are called ``urn:page:<id>``; a row without a URL has that name for its target too.
    """
    spark = pages.sparkSession
    place = new_run_dir(spark, "warc")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20]+", "%20").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    digest = F.sha1("payload")
    equal = rows.where(F.octet_length("payload") >= min_bytes).groupBy(digest.alias("digest"))
    equal.agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(place)
    first = beside_texts(spark.read.parquet(place))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    named = rows.join(first, digest == F.col("digest"), "left").select(
        name("id").alias("record_id"),
        F.coalesce("url", name("id")).alias("uri"),
        F.when(F.col("first") != F.col("id"), name("first")).alias("refers_to"),
        "payload",
    )
    return named.mapInArrow(lambda it: _archives(it, date), "name string, content binary")


def _frames(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame after another; raises ValueError where one is damaged."""
    dictionary, at = None, 0
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", content, 4)[0]
        data = content[8:at]
        if data[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        dictionary = zstandard.ZstdCompressionDict(data)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(content):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last frame is cut off")
            try:
                parts.append(frame.decompress(content[at : at + 65_536]))
            except zstandard.ZstdError as e:
                raise ValueError(f"damaged frame: {e}") from e
            at = min(at + 65_536, len(content)) - len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parsed(record: bytes) -> tuple:
    """Columns of a record after checking its version, headers, lengths and digest."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not blank or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _fields(head)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not length.isdigit() or rest[int(length) :] != b"\r\n\r\n":
        raise ValueError("Content-Length doesn't match the record")
    http, _, payload = rest[: int(length)].partition(b"\r\n\r\n")
    size = _fields(http).get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (size != str(len(payload)) or digest != _digest(payload)):
        raise ValueError("the payload doesn't match its length or digest")
    named = (fields["warc-record-id"], fields.get("warc-refers-to"))
    record_id, refers_to = (x and x.strip("<>") for x in named)
    size = int(size) if size.isdigit() else None
    return record_id, fields["warc-type"], fields.get("warc-target-uri"), refers_to, digest, size, None if revisit else payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=names)

    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1), strict=True):
            name, rows, size = name.as_py(), [], 0
            try:
                for record in _frames(content.as_py() or b""):
                    try:
                        rows.append((name, *_parsed(record), None))
                    except ValueError as e:
                        rows.append((name, *[None] * 7, str(e)))
                    size += len(record)
                    if size > 8_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
            except ValueError as e:
                rows.append((name, *[None] * 7, str(e)))
            if rows:
                yield batch_of(rows)


def read_archives(archives: DataFrame, name_col: str = "name", content_col: str = "content") -> DataFrame:
    """A row for each record; what can't be read has its reason in ``error`` and no other values.

    After a damaged frame the rest of an archive is lost; a bad record costs only itself.
    """
    return archives.select(F.col(name_col).cast("string"), F.col(content_col)).mapInArrow(_read, _RECORD)
