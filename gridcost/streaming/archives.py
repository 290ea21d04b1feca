"""Streaming extraction: archives arriving in a stream are unpacked once and their CSV lines
parsed into notice rows.

The stream unpacks each archive once in a Python worker (``mapInPandas``), turns every
readable archive into its data lines and every unreadable one into a reject (one array per
archive, exploded once), and appends both to one parquet file sink partitioned by ``kind``. The file sink and the checkpoint make each archive
contribute exactly once, even when the query restarts: rows and rejects are committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcost.sources.archives import inspect_archives

# ``locked`` tells archives that were delivered with a password; files may lack the column.
ARCHIVE_SCHEMA = "archive_name string, received_at timestamp_ntz, size_bytes bigint, content binary, locked boolean"
DELIVERY_COLS = ("received_at", "size_bytes", "locked")
REJECT_COLS = ("archive_name", "locked", "received_at", "size_bytes", "reason", "failed_members")
# CSV header names of the notice files and the output columns they bind to.
FIELDS = {"PRM": "prm", "DATE_BASCULE": "date_bascule", "SEGMENT": "segment", "NOUVEAU_TARIF": "new_tariff"}
ROW_COLS = ("archive_name", "member", "line_no", *FIELDS.values())


def _member_rows(m):
    """Data lines of one member as structs, fields bound by the member's own header.

    The member is split once: its lines are the argument of a function, not an expression that
    every line would work out again.
    """
    lines = F.split(F.regexp_replace(m["content"].cast("string"), "\r", ""), "\n", -1)
    return F.flatten(F.transform(F.array(lines), lambda lines: _line_rows(m["member"], lines)))


def _line_rows(member, lines):
    header = F.split(F.element_at(lines, 1), ";", -1)

    def row(line, i):
        fields = F.split(line, ";", -1)

        def bind(name):
            idx = F.array_position(header, F.lit(name)).cast("int")
            return F.when(idx > 0, F.try_element_at(fields, idx))

        columns = [bind(h).alias(c) for h, c in FIELDS.items()]
        return F.struct(member.alias("member"), i.cast("int").alias("line_no"), line.alias("line"), *columns)

    return F.filter(F.transform(lines, row), lambda r: (r["line_no"] > 0) & (r["line"] != ""))


def archive_outputs(inspected: DataFrame) -> DataFrame:
    """Rows of readable archives and rejects of unreadable ones from one pass over the unpacked
    archives: each archive becomes an array of output rows, exploded once."""
    rows = F.flatten(F.transform("good", _member_rows))
    as_rows = F.transform(
        rows,
        lambda r: F.struct(
            F.lit("row").alias("kind"),
            r["member"].alias("member"),
            r["line_no"].alias("line_no"),
            *[r[c].alias(c) for c in FIELDS.values()],
            F.lit(None).cast("string").alias("reason"),
            F.lit(None).cast("array<string>").alias("failed_members"),
        ),
    )
    reject = F.array(
        F.struct(
            F.lit("reject").alias("kind"),
            F.lit(None).cast("string").alias("member"),
            F.lit(None).cast("int").alias("line_no"),
            *[F.lit(None).cast("string").alias(c) for c in FIELDS.values()],
            F.when(F.col("failed").isNull(), "not_a_zip").otherwise("member_failed").alias("reason"),
            F.coalesce("failed", F.array().cast("array<string>")).alias("failed_members"),
        )
    )
    # An archive without any file is in order; it only has no rows.
    in_order = F.coalesce(F.size("failed") == 0, F.lit(False))
    out = inspected.select("archive_name", *DELIVERY_COLS, F.explode(F.when(in_order, as_rows).otherwise(reject)).alias("o"))
    return out.select("archive_name", *DELIVERY_COLS, "o.*")


def start_archive_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    password: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start unpacking archives (parquet rows of ``ARCHIVE_SCHEMA``) arriving in ``landing_dir``."""
    stream = (
        spark.readStream.schema(ARCHIVE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    out = archive_outputs(inspect_archives(stream, password, DELIVERY_COLS))
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("kind") == "row").select(*ROW_COLS)


def stream_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Archives that could not be read in full: ``reason`` is ``not_a_zip`` when their files can't be listed,
    else ``member_failed`` with the names of these files."""
    rejects = spark.read.parquet(out_dir).where(F.col("kind") == "reject")
    return rejects.withColumn("locked", F.coalesce("locked", F.lit(False))).select(*REJECT_COLS)
