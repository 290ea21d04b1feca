"""Incremental extraction of notice archives.

An archive is *pending* while the CSV it is expected to hold is not in the manifest of extracted
files. Extraction unpacks only pending archives; the names of the members it has written extend the
manifest, so a rerun skips every archive whose expected CSV was extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.functions.ids import expected_csv
from gridcost.sources.archives import inspect_archives

STATUSES = ("extracted", "skipped", "failed")


def with_expected_csv(archives: DataFrame) -> DataFrame:
    return archives.withColumn("expected_csv", expected_csv("archive_name"))


def archive_members(archives: DataFrame, password: str | None = None) -> DataFrame:
    """One row per member of each readable archive; one ``failed`` row for an unreadable one."""
    nothing = F.array(F.lit(None).cast("struct<member:string,content:binary>"))
    members = F.explode(F.when(F.col("readable"), F.col("good")).otherwise(nothing)).alias("m")
    return inspect_archives(archives, password).select("archive_name", "readable", "reason", members).select(
        "archive_name",
        expected_csv("archive_name").alias("expected_csv"),
        "m.member",
        "m.content",
        F.when(F.col("readable"), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "reason",
    )


def pending_archives(archives: DataFrame, manifest_names: DataFrame) -> DataFrame:
    """Archives whose expected CSV is not (exactly) a file name of the manifest."""
    names = manifest_names.select(F.col("file_name").alias("expected_csv")).distinct()
    return with_expected_csv(archives.select("archive_name")).join(names, "expected_csv", "left_anti").select(
        "archive_name", "expected_csv"
    )


def ingest(archives: DataFrame, manifest_names: DataFrame, password: str | None = None, persist=None):
    """``(results, extracted)`` of one extraction run.

    ``results``: one row per archive - ``archive_name, expected_csv, status, csv_found, members``;
    ``csv_found`` tells whether the expected CSV was decompressed, not only listed.
    ``extracted``: the members to store - ``file_name, archive_name, content``.
    ``persist`` (for example a write to the run folder and a read back) is applied to the
    unpacked archives, so both outputs come from one decompression of each archive.
    """
    pending = pending_archives(archives, manifest_names)
    to_open = archives.join(pending, "archive_name", "left_semi")
    ins = inspect_archives(to_open, password).withColumn("expected_csv", expected_csv("archive_name"))
    produced = F.exists("good", lambda m: m["member"] == F.col("expected_csv"))
    extracted_ok = F.col("readable") | produced
    opened = ins.select(
        "archive_name",
        "expected_csv",
        F.when(extracted_ok, F.lit("extracted")).otherwise(F.lit("failed")).alias("status"),
        F.coalesce(produced, F.lit(False)).alias("csv_found"),
        F.when(extracted_ok, F.size("good")).otherwise(F.lit(0)).cast("int").alias("members"),
        extracted_ok.alias("_ok"),
        "good",
    )
    if persist is not None:
        opened = persist(opened)
    skipped = with_expected_csv(archives.select("archive_name")).join(pending, "archive_name", "left_anti").select(
        "archive_name",
        "expected_csv",
        F.lit("skipped").alias("status"),
        F.lit(None).cast("boolean").alias("csv_found"),
        F.lit(0).alias("members"),
    )
    results = opened.select("archive_name", "expected_csv", "status", "csv_found", "members").unionByName(skipped)
    extracted = opened.where("_ok").select("archive_name", F.explode("good").alias("m")).select(
        F.col("m.member").alias("file_name"), "archive_name", F.col("m.content").alias("content")
    )
    return results, extracted


def ingest_summary(results: DataFrame) -> DataFrame:
    """Archives per status; every status appears, with 0 when no archive has it."""
    counts = results.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return counts.unpivot([], list(STATUSES), "status", "archives").select(
        "status", F.col("archives").cast("long")
    )
