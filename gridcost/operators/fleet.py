"""Fleet-wide views: hourly load, power quantiles and active meters per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.functions.timecols import hour_start, year_month

QUANTILES = (0.5, 0.95, 0.99)


def fleet_hourly_load(readings: DataFrame) -> DataFrame:
    """Per clock hour: meters reporting and the sum of their mean power (kW).

    Two partial aggregates (meter x hour, then hour); no step sees a whole meter or the fleet.
    """
    per_meter = readings.groupBy("meter_id", hour_start("ts").alias("hour_start")).agg(F.avg("watts").alias("mean_w"))
    agg = per_meter.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("meters"), (F.sum("mean_w") / F.lit(1000.0)).alias("fleet_kw")
    )
    return agg.select("hour_start", F.col("meters").cast("long"), "fleet_kw")


def approx_power_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median, 95th and 99th percentile of watts per meter from a mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` A has a rank error of at most ``n / A``: 1,000 keeps
    it ten times inside a 1% bound while each per-meter sketch stays small in the aggregation
    buffers. The sketch is built per task and merged, so a meter with a large share of the rows
    is not a hot spot.
    """
    agg = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("watts", list(QUANTILES), accuracy).alias("q"),
    )
    return agg.select(
        "meter_id",
        F.col("readings").cast("long"),
        F.col("q")[0].cast("long").alias("p50_w"),
        F.col("q")[1].cast("long").alias("p95_w"),
        F.col("q")[2].cast("long").alias("p99_w"),
    )


def active_meters_by_month(readings: DataFrame, notices: DataFrame) -> DataFrame:
    """Distinct meters reporting per month and distinct meters noticed per month.

    Counted by a two-level aggregate over distinct (month, meter) pairs: the pairs are few
    (meters x months) and are de-duplicated map-side, so the count is exact - well inside any
    approximate-count error bound, including small months where a sketch could be off.
    """
    rep = (
        readings.select(year_month("ts").alias("month"), "meter_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("reporting_meters"))
    )
    noticed = (
        notices.where(F.col("switch_date").isNotNull())
        .select(year_month("switch_date").alias("month"), "meter_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("noticed_meters"))
    )
    j = rep.join(noticed, "month", "full")
    return j.select(
        "month",
        F.coalesce(F.col("reporting_meters"), F.lit(0)).cast("long").alias("reporting_meters"),
        F.coalesce(F.col("noticed_meters"), F.lit(0)).cast("long").alias("noticed_meters"),
    )
