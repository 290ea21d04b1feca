"""Notice files as delivered: decoding, folders with unusable files, locked archives, resumed extraction.

All file contents and archives here are made up for the tests; damaged ones are damaged on purpose."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile

import pytest

from gridcost.plans import archives as PA
from gridcost.sources import tables as T
from gridcost.streaming import archives as SA
from tests.test_archives_csv import ARCHIVE_SCHEMA, CSV, _zip

# Made up, like the locked archives of the test tables that it opens.
PASSWORD = "lampe-verte-41"


def _unlocked(content: bytes):
    """Members of a locked archive, read one by one: name and bytes, or None if it can't be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    out = {}
    for info in archive.infolist():
        try:
            out[info.filename] = archive.read(info, pwd=PASSWORD.encode())
        except Exception:
            out[info.filename] = None
    return out


def _archive_tables(spark, folder, count=6):
    rows = [(f"A{i}-ENEDIS_M-6_{i}.zip", _zip({f"ENEDIS_M-6_{i}.csv": CSV + f"{i};;;\n"})) for i in range(count)]
    data = [(n, dt.datetime(2025, 1, 5), len(c), c) for n, c in [*rows, ("B-ENEDIS_bad.zip", b"no zip")]]
    spark.createDataFrame(data, ARCHIVE_SCHEMA).write.parquet(f"{folder}/notice_archives.parquet")
    spark.createDataFrame([("ENEDIS_M-6_0.csv", None)], "file_name string, extracted_at timestamp_ntz").write.parquet(
        f"{folder}/extracted_files.parquet"
    )


def test_stopped_extraction_goes_on_where_it_was(spark, scratch, monkeypatch):
    _archive_tables(spark, scratch)
    write, calls = PA.write_files, []

    def stops_at_the_third_group(*args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        write(*args)

    monkeypatch.setattr(PA, "write_files", stops_at_the_third_group)
    with pytest.raises(KeyboardInterrupt):
        PA.archive_ingest(spark, scratch, f"{scratch}/state", group_bytes=300)
    done = {r.file_name for r in spark.read.parquet(f"{scratch}/state/ingested").collect()}
    monkeypatch.setattr(PA, "write_files", write)
    status = {r.archive_name: r.status for r in PA.archive_ingest(spark, scratch, f"{scratch}/state").collect()}
    assert {f"ENEDIS_M-6_{i}.csv" for i in range(6) if status[f"A{i}-ENEDIS_M-6_{i}.zip"] == "skipped"} == done | {"ENEDIS_M-6_0.csv"}
    assert status["B-ENEDIS_bad.zip"] == "failed" and len(status) == 7
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/state/files") for f in names if f.endswith(".csv") and f[0] != "."]
    texts = {os.path.basename(f): open(f, encoding="utf-8").read() for f in files}
    assert texts == {f"ENEDIS_M-6_{i}.csv": CSV + f"{i};;;\n" for i in range(1, 6)} and len(files) == 5


def test_stream_rejects_each_archive_once_across_restarts(spark, scratch):
    good = _zip({"ENEDIS_M-6_x.csv": CSV, "b.csv": CSV})
    damaged = bytearray(good)
    damaged[good.index(b"ENEDIS_M-6_x.csv") + 20] ^= 0xFF
    archives = {"ok": good, "cut": good[:90], "bad": bytes(damaged), "none": _zip({}), "void": b""}
    for i, (name, data) in enumerate(archives.items()):
        row = [(name, dt.datetime(2025, 1, i + 1), len(data), data, name == "bad")]
        spark.createDataFrame(row, SA.ARCHIVE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        SA.start_archive_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/at").awaitTermination()
    rejects = [tuple(r) for r in SA.stream_rejects(spark, f"{scratch}/out").collect()]
    assert sorted(rejects) == [
        ("bad", True, dt.datetime(2025, 1, 3), len(damaged), "member_failed", ["ENEDIS_M-6_x.csv"]),
        ("cut", False, dt.datetime(2025, 1, 2), 90, "not_a_zip", []),
        ("void", False, dt.datetime(2025, 1, 5), 0, "not_a_zip", []),
    ]
    assert {r.archive_name for r in SA.stream_rows(spark, f"{scratch}/out").collect()} == {"ok"}
