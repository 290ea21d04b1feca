"""Running aggregates kept up to date by streams: band totals and the newest notice per meter.

Both are stateful streaming aggregations in ``update`` mode. Each trigger emits the full,
current aggregate of every key the batch touched, and ``foreachBatch`` merges those rows into
a keyed table by replacing them. Replacing a key with its current aggregate is idempotent, so
a restart that replays a batch (state and output both restored from the checkpoint) cannot
double count. Readings that arrive late simply update their month: there is no watermark
and nothing is dropped for lateness; the state holds one row per key (meter x month x band,
or meter), bounded by the fleet, not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcost.functions import readings as R
from gridcost.operators.notices import NOTICE_COLS, feed, notice_files
from gridcost.operators.readings import enrich
from gridcost.sources.keyed import merge_by_key, read_latest
from gridcost.streaming.curve_ingest import CLEAN_SCHEMA

NOTICE_SCHEMA = (
    "source_file string, row_no int, prm string, date_bascule string, segment string, supplier_code string, "
    "old_tariff string, new_tariff string, new_power_kva int, reason string, comment string"
)
TOTALS_KEY = ["meter_id", "month", "band"]


def _start(agg: DataFrame, spark: SparkSession, target_dir: str, keys: list[str], finish, checkpoint_dir: str,
           available_now: bool) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(spark, finish(batch), target_dir, keys)

    writer = agg.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_band_totals(
    spark: SparkSession,
    clean_dir: str,
    contracts: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Energy, peak and reading count per meter, month and band over the clean readings stream.

    The clean table holds each distinct reading once, so summing its stream counts each once.
    """
    stream = spark.readStream.schema(CLEAN_SCHEMA).parquet(clean_dir)
    readings = stream.select("meter_id", "ts", "watts", "step_min", "kwh", "peak_va", "month")
    enriched = enrich(readings, contracts)
    agg = enriched.groupBy(*TOTALS_KEY).agg(
        F.sum(R.watt_minutes()).alias("wmin"),
        F.max("peak_va").alias("peak_va"),
        F.count(F.lit(1)).alias("readings"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            *TOTALS_KEY,
            (F.col("wmin") / F.lit(60000.0)).alias("kwh"),
            (F.col("peak_va") / F.lit(1000.0)).alias("peak_kva"),
            F.col("readings").cast("long"),
        )

    return _start(agg, spark, target_dir, TOTALS_KEY, finish, checkpoint_dir, available_now)


def start_latest_notice(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    feed_name: str = "M-6",
    available_now: bool = True,
) -> StreamingQuery:
    """Newest notice per meter (highest file stamp, then file name, switchover date - nulls
    last - and row number), whatever order the notices arrive in."""
    stream = spark.readStream.schema(NOTICE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_dir)
    rows = feed(notice_files(stream), feed_name)
    cols = [c for c in NOTICE_COLS if c not in ("feed", "meter_id")]
    first = ["source_stamp", "source_file", "switch_date", "row_no"]
    order = F.struct(*first, *[c for c in cols if c not in first])
    agg = rows.groupBy("meter_id").agg(F.max(order).alias("b"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("meter_id", *[F.col(f"b.{c}").alias(c) for c in cols])

    return _start(agg, spark, target_dir, ["meter_id"], finish, checkpoint_dir, available_now)


def read_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    return read_latest(spark, target_dir)
