"""Identifiers and file names: meter ids, notice file lineage, archive member names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METER_ID_LEN = 14
NO_STAMP = "0" * 14
STAMP_PATTERN = r"([0-9]{14})\.csv$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def normalize_meter_id(raw: str | Column) -> Column:
    """Trimmed meter id; all-digit ids shorter than 14 characters get their leading zeros back."""
    t = F.trim(_col(raw))
    return F.when(t.rlike(r"^[0-9]+$") & (F.length(t) < METER_ID_LEN), F.lpad(t, METER_ID_LEN, "0")).otherwise(t)


def is_well_formed_meter_id(meter_id: str | Column) -> Column:
    return F.coalesce(_col(meter_id).rlike(r"^[0-9]{14}$"), F.lit(False))


def file_stamp(file_name: str | Column) -> Column:
    """The 14 digits just before ``.csv``, or fourteen zeros when the name has none."""
    s = F.regexp_extract(_col(file_name), STAMP_PATTERN, 1)
    return F.when(s == "", F.lit(NO_STAMP)).otherwise(s)


def notice_feed(file_name: str | Column) -> Column:
    """``M-6`` when the name contains it, else ``M-2``."""
    return F.when(_col(file_name).contains("M-6"), F.lit("M-6")).otherwise(F.lit("M-2"))


def is_notice_file(file_name: str | Column) -> Column:
    """Names of grid-operator notice files: ``ENEDIS_*.csv`` naming a feed (M-2 or M-6)."""
    c = _col(file_name)
    return F.coalesce(
        c.startswith("ENEDIS_") & c.endswith(".csv") & (c.contains("M-2") | c.contains("M-6")),
        F.lit(False),
    )


def strict_date(text: str | Column) -> Column:
    """A real ``yyyy-MM-dd`` date, else null (other layouts such as ``dd/MM/yyyy`` give null)."""
    c = _col(text)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def expected_csv(archive_name: str | Column) -> Column:
    """Expected member of an archive: ``.zip`` becomes ``.csv``, the text up to and including
    the first ``-ENEDIS_`` is dropped and ``ENEDIS_`` is put in front."""
    c = F.regexp_replace(_col(archive_name), r"\.zip$", ".csv")
    return F.concat(F.lit("ENEDIS_"), F.regexp_replace(c, r"^.*?-ENEDIS_", ""))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
