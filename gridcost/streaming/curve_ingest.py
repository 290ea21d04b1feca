"""Streaming ingestion of delivered load-curve rows into a clean readings table.

Each micro-batch (``foreachBatch``):

* quarantines its invalid rows with their reasons (every copy once);
* reduces its valid rows to distinct readings with their earliest arrival time, and in the same
  aggregate drops readings already stored by earlier batches - comparing only the months the
  batch touches (the clean table is partitioned by batch and month), so the check reads a small
  slice of the table however large it grows;
* appends the new readings.

Writes are idempotent by batch id: each attempt writes to a staging folder of its own, which is
then renamed to the batch's folder. A batch's folder thus exists only when whole, and is skipped when
the query restarts and replays it, so a restart neither loses nor duplicates readings, and streams
over the table see whole batches only. The output folder must be in a store that renames folders
atomically. Late readings are never dropped (there is no watermark).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcost.functions import readings as R
from gridcost.operators.readings import copies_together, reading_validation, valid_rows

RAW_SCHEMA = "meter_id string, ts string, quantity string, value string, step string, received_at timestamp_ntz"
CLEAN_COLS = ("meter_id", "ts", "watts", "step_min", "kwh", "peak_va", "first_received_at")
CLEAN_SCHEMA = (
    "meter_id string, ts timestamp_ntz, watts bigint, step_min int, kwh double, peak_va bigint, "
    "first_received_at timestamp_ntz, raw_quantity string, raw_value string, raw_step string, "
    "batch int, month string"
)

RAW_TEXTS = ("quantity", "value", "step")
# Tells readings apart. A valid time has one written form only, so the parsed one serves as well.
KEY = ("meter_id", "ts", *[f"raw_{c}" for c in RAW_TEXTS])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def commit_batch(batch: DataFrame, out_dir: str, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a batch of ``table`` so that its folder appears at once."""
    spark = batch.sparkSession
    staged = f"{out_dir}/staging/{table}-{batch_id}-{uuid.uuid4().hex}"
    batch.write.partitionBy(*partition_by).parquet(staged)
    fs, target, jvm = _fs(spark, batch_path(f"{out_dir}/{table}", batch_id))
    fs.mkdirs(target.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise OSError(f"could not rename {staged} to {target}")


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root, _ = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch={batch_id}"


def new_readings(rows: DataFrame, total: int, stored: DataFrame | None = None) -> DataFrame:
    """Distinct readings among valid raw ``rows`` with their earliest arrival, raw key kept, without ``stored`` ones.

    Stored readings are dealt to the same tasks as the rows, so one shuffle and one aggregate find the copies
    of both. ``total`` is the number of ``rows`` at most.
    """
    # The rows are valid: their times need no second look at the form.
    key = [F.col("meter_id"), F.col("ts").try_cast("timestamp_ntz").alias("ts"), *[F.col(c).alias(f"raw_{c}") for c in RAW_TEXTS]]
    arrived = rows.select(*key, F.col("received_at").alias("first_received_at"), F.lit(False).alias("stored"))
    if stored is not None:
        total += stored.count()
        known = stored.select(*KEY, F.lit(None).cast("timestamp_ntz").alias("first_received_at"), F.lit(True).alias("stored"))
        arrived = arrived.unionByName(known)
    found = copies_together(arrived, total, KEY).groupBy(*KEY).agg(
        F.min("first_received_at").alias("first_received_at"), F.bool_or("stored").alias("stored")
    )
    watts = R.parse_watts("raw_value")
    step = R.parse_step_min("raw_step")
    return found.where(~F.col("stored")).select(
        "meter_id",
        "ts",
        watts.alias("watts"),
        step.alias("step_min"),
        R.kwh(watts, step).alias("kwh"),
        R.peak_va(watts).alias("peak_va"),
        "first_received_at",
        *[f"raw_{c}" for c in RAW_TEXTS],
        F.substring(F.col("ts").cast("date").cast("string"), 1, 7).alias("month"),
    )


def read_committed(
    spark: SparkSession, table_dir: str, below: int | None = None, months=None, schema: str | None = None
) -> DataFrame | None:
    """Committed batches of a batch-partitioned table (optionally before a batch, in some months).

    Give the ``schema`` of a table whose batches may be without files.
    """
    ids = [b for b in committed_batches(spark, table_dir) if below is None or b < below]
    if not ids:
        return None
    reader = spark.read.option("basePath", table_dir)
    df = (reader.schema(schema) if schema else reader).parquet(*[batch_path(table_dir, b) for b in ids])
    if months is not None:
        df = df.where(F.col("month").isin(*months))
    return df


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Process one micro-batch of raw rows (idempotent for a given ``batch_id``)."""
    q_path = batch_path(f"{out_dir}/quarantine", batch_id)
    if not is_committed(spark, q_path):
        commit_batch(reading_validation(batch), out_dir, "quarantine", batch_id)
    if is_committed(spark, batch_path(f"{out_dir}/clean", batch_id)):
        return
    # The months of all rows, valid or not: cheaper to find, and one too many only means to look at more readings.
    month = F.substring("ts", 1, 7).alias("month")
    counts = batch.groupBy(month).count().where(F.col("month").rlike(r"\A[0-9]{4}-[0-9]{2}\z")).collect()
    months, total = [r["month"] for r in counts], sum(r["count"] for r in counts)
    prior = read_committed(spark, f"{out_dir}/clean", below=batch_id, months=months, schema=CLEAN_SCHEMA)
    commit_batch(new_readings(valid_rows(batch), total, prior), out_dir, "clean", batch_id, ("month",))


def start_curve_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over parquet files of raw rows arriving in ``landing_dir``.

    With ``files_per_batch=None`` a batch takes all files that are new, which suits deliveries of many files.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(spark, df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean readings table: each distinct valid reading once, with its first arrival."""
    df = read_committed(spark, f"{out_dir}/clean", schema=CLEAN_SCHEMA)
    if df is None:
        return spark.createDataFrame([], CLEAN_SCHEMA).select(*CLEAN_COLS)
    return df.select(*CLEAN_COLS)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    df = read_committed(spark, f"{out_dir}/quarantine")
    return None if df is None else df.drop("batch")
