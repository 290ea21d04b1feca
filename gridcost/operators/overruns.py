"""Overruns at the current contract: monthly hours and cost, hourly means, invoice checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.constants import BANDS
from gridcost.functions import readings as R
from gridcost.functions.timecols import hour_start, month_first_day, year_month
from gridcost.session import bounded_broadcast


def monthly_bins(enriched: DataFrame, window=None) -> DataFrame:
    """Minutes per meter, month, band and whole kVA (rounded up); with ``window`` (start, end
    columns), also whether the readings lie in it. A partial aggregate bounded by the power range."""
    keys = ["meter_id", year_month("ts").alias("month"), "band", R.ceil_kilo("peak_va").alias("kva")]
    if window is not None:
        keys.append(F.col("ts").between(*window).alias("in_window"))
    return enriched.groupBy(*keys).agg(F.sum(F.col("step_min").cast("long")).alias("minutes"))


def monthly_overruns(bins: DataFrame, current: DataFrame, rates: DataFrame) -> DataFrame:
    """Overrun hours and cost per meter and month at the current band powers, from
    :func:`monthly_bins`; comparing the rounded-up kVA with the band power is exact for
    whole-kVA powers. The rate in force on the first day of each month comes from the broadcast
    rate table (a small dimension, size-checked)."""
    cur = current.select("meter_id", "tariff", *[F.col(f"p_{b.lower()}") for b in BANDS])
    j = bins.join(bounded_broadcast(cur), "meter_id")
    power = F.coalesce(*[F.when(F.col("band") == b, F.col(f"p_{b.lower()}")) for b in BANDS])
    agg = j.groupBy("meter_id", "month", "tariff").agg(
        F.sum(F.when(F.col("kva") > power, F.col("minutes")).otherwise(F.lit(0))).alias("over_min")
    )
    r = rates.select("tariff", "valid_from", "valid_to", "overrun_eur_h")
    day = month_first_day("month")
    priced = agg.join(
        bounded_broadcast(r, 10_000),
        (agg["tariff"] == r["tariff"]) & (r["valid_from"] <= day) & (r["valid_to"] > day),
        "left",
    )
    return priced.select(
        "meter_id",
        "month",
        agg["tariff"],
        (F.col("over_min") / F.lit(60.0)).alias("overrun_h"),
        (F.col("over_min") * F.col("overrun_eur_h") / F.lit(60)).cast("double").alias("overrun_eur"),
    )


def hourly_overruns(readings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Clock hours whose mean active power exceeded the subscribed power, per meter and month."""
    cur = contracts.where(F.col("power_kva").isNotNull()).select("meter_id", "power_kva")
    hours = readings.join(bounded_broadcast(cur), "meter_id").groupBy(
        "meter_id", hour_start("ts").alias("hour"), "power_kva"
    ).agg(F.avg("watts").alias("mean_w"))
    agg = hours.groupBy("meter_id", year_month("hour").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("mean_w") > F.col("power_kva") * 1000).alias("hours_over"),
    )
    return agg.select("meter_id", "month", F.col("hours").cast("long"), F.col("hours_over").cast("long"))


def invoice_reconciliation(invoices: DataFrame, monthly: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Billed against computed overrun cost per meter and month; ``match`` within ``tolerance``."""
    billed = invoices.groupBy("meter_id", "month").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("billed_overrun_eur").cast("double").alias("billed_eur")
    )
    computed = monthly.select("meter_id", "month", F.col("overrun_eur").alias("computed_eur"))
    j = billed.join(computed, ["meter_id", "month"], "left")
    diff = F.col("computed_eur") - F.col("billed_eur")
    status = (
        F.when(F.col("billed_eur").isNull(), "no_bill")
        .when(F.col("computed_eur").isNull(), "no_data")
        .when(F.abs(diff) <= F.abs(F.col("billed_eur")) * tolerance, "match")
        .otherwise("mismatch")
    )
    return j.select(
        "meter_id",
        "month",
        F.col("invoices").cast("long"),
        "billed_eur",
        "computed_eur",
        diff.alias("diff_eur"),
        status.alias("status"),
    )
