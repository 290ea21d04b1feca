"""Archives, CSV notice files and monthly exports, on inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from gridcost.operators import archives as A

ARCHIVE_SCHEMA = "archive_name string, received_at timestamp_ntz, size_bytes bigint, content binary"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def _flag_encrypted(data: bytes) -> bytes:
    """Set the 'encrypted' bit in every header of a ZIP (an archive a plain reader cannot open)."""
    b = bytearray(data)
    for sig, off in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        i = b.find(sig)
        while i >= 0:
            b[i + off] |= 0x01
            i = b.find(sig, i + 4)
    return bytes(b)


CSV = "PRM;DATE_BASCULE;SEGMENT;NOUVEAU_TARIF\n01000000000001;2025-01-02;C4;BTSUPCU\n01000000000002;2025-01-03;C5;BTINFLU\n"


@pytest.fixture()
def archives(spark):
    good = _zip({"ENEDIS_M-6_A_20250101000000.csv": CSV})
    other = _zip({"ENEDIS_M-6_B_other.csv": CSV})
    done = _zip({"ENEDIS_M-6_C_20250102000000.csv": CSV})
    rows = [
        ("AAAA0001-ENEDIS_M-6_A_20250101000000.zip", good),
        ("AAAA0002-ENEDIS_M-6_B_20250101000000.zip", other),
        ("AAAA0003-ENEDIS_M-6_C_20250102000000.zip", done),
        ("AAAA0004-ENEDIS_M-6_D_20250103000000.zip", good[: len(good) // 2]),
        ("AAAA0005-ENEDIS_M-6_E_20250104000000.zip", _flag_encrypted(good)),
        ("AAAA0006-ENEDIS_M-6_F_20250105000000.zip",
         _flag_encrypted(_zip({"ENEDIS_M-6_F_20250105000000.csv": CSV}))),
    ]
    data = [(n, dt.datetime(2025, 1, 5), len(c), c) for n, c in rows]
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


def test_archive_members(spark, archives):
    rows = {r["archive_name"][:8]: r for r in A.archive_members(archives).collect()}
    assert rows["AAAA0001"]["status"] == "ok" and rows["AAAA0001"]["content"].decode() == CSV
    assert rows["AAAA0001"]["expected_csv"] == "ENEDIS_M-6_A_20250101000000.csv"
    assert rows["AAAA0002"]["member"] == "ENEDIS_M-6_B_other.csv"
    for k in ("AAAA0004", "AAAA0005", "AAAA0006"):
        assert rows[k]["status"] == "failed" and rows[k]["member"] is None and rows[k]["reason"]
    assert "password" not in (rows["AAAA0005"]["reason"] or "").lower() or "needs" in rows["AAAA0005"]["reason"]


def test_ingest_new_skipped_failed_and_rerun(spark, archives):
    manifest = spark.createDataFrame([("ENEDIS_M-6_C_20250102000000.csv",)], "file_name string")
    results, extracted = A.ingest(archives, manifest)
    status = {r["archive_name"][:8]: (r["status"], r["csv_found"], r["members"]) for r in results.collect()}
    assert status == {
        "AAAA0001": ("extracted", True, 1),
        "AAAA0002": ("extracted", False, 1),
        "AAAA0003": ("skipped", None, 0),
        "AAAA0004": ("failed", False, 0),
        "AAAA0005": ("failed", False, 0),
        "AAAA0006": ("failed", False, 0),
    }
    names = [r["file_name"] for r in extracted.collect()]
    again, _ = A.ingest(archives, manifest.unionByName(spark.createDataFrame([(n,) for n in names], "file_name string")))
    after = {r["archive_name"][:8]: r["status"] for r in again.collect()}
    assert after["AAAA0001"] == "skipped" and after["AAAA0002"] == "extracted"
    summary = {r["status"]: r["archives"] for r in A.ingest_summary(results).collect()}
    assert summary == {"extracted": 2, "skipped": 1, "failed": 3}


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
