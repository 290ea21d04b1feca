"""Archive extraction jobs over the ``notice_archives`` table and the extracted-files manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcost.operators import archives as A
from gridcost.session import new_run_dir, run_id
from gridcost.sources import tables as T
from gridcost.sources.csv import write_files
from gridcost.sources.tables import write_and_read

INGESTED = "ingested"
# Bytes of archives unpacked before the next commit.
GROUP_BYTES = 4 << 30


def archive_members(spark: SparkSession, tables_dir: str, password: str | None = None) -> DataFrame:
    return A.archive_members(T.notice_archives(spark, tables_dir), password)


def pending_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.pending_archives(T.notice_archives(spark, tables_dir), T.extracted_files(spark, tables_dir))


def _manifest(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """File names already extracted: the given manifest plus every committed run of this state."""
    names = T.extracted_files(spark, tables_dir).select("file_name")
    path = f"{state_dir}/{INGESTED}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and any(st.getPath().getName().startswith("run=") for st in fs.listStatus(p)):
        names = names.unionByName(spark.read.parquet(path).select("file_name"))
    return names


def archive_ingest(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    password: str | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Unpack only archives whose expected CSV is not extracted yet, and write their files.

    Archives are worked on in groups of about ``group_bytes``. Each group writes its files under
    ``<state_dir>/files`` and then, in one commit, their names to the manifest (``ingested``). A run that is stopped
    loses at most its current group: the next one with the same ``state_dir`` skips what the manifest holds.
    Returns one row per archive.
    """
    state = state_dir or new_run_dir(spark, "archive_ingest")
    run = run_id()
    archives = T.notice_archives(spark, tables_dir)
    manifest = write_and_read(_manifest(spark, tables_dir, state), f"{state}/runs/{run}/manifest_before")
    pending = archives.join(A.pending_archives(archives, manifest).select("archive_name"), "archive_name", "left_semi")
    size = pending.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    for group in range(groups):
        place = f"{state}/runs/{run}/group-{group}"
        some = archives.where(F.pmod(F.xxhash64("archive_name"), F.lit(groups)) == group)
        results, extracted = A.ingest(some, manifest, password, persist=lambda df: write_and_read(df, f"{place}/inspected"))
        write_files(extracted, f"{state}/files/{run}/{group}")
        results.write.parquet(f"{place}/results")
        stored = extracted.select("file_name", "archive_name", F.current_timestamp().cast("timestamp_ntz").alias("extracted_at"))
        stored.withColumn("run", F.lit(f"{run}-{group}")).write.mode("append").partitionBy("run").parquet(f"{state}/{INGESTED}")
    return spark.read.parquet(*[f"{state}/runs/{run}/group-{group}/results" for group in range(groups)])


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ingest_summary(archive_ingest(spark, tables_dir))
