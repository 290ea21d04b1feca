"""Per-meter and per-band aggregates of readings.

Two compact aggregates carry all downstream work, so the readings are scanned and shuffled
once per job:

* :func:`band_levels` - one row per meter, band and distinct apparent-power level (VA).
* :func:`kva_histogram` - one row per meter, band and whole kVA rounded up. Subscribed powers
  are whole kVA, and ``peak_va > 1000 * P`` holds exactly when the rounded-up kVA exceeds
  ``P``, so overrun hours and seed powers computed from it are exact. :func:`meter_state` adds to
  each of its rows the time at or above it, so one binary search tells the time above any power.

Both are partial aggregations: each task pre-reduces its rows before the shuffle, so a meter
holding a large share of the readings sends only its distinct levels across the network.
A meter's histogram has at most one entry per kVA of its peak, whatever the curve length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcost.constants import BANDS, SEED_BUDGET_H
from gridcost.functions import readings as R
from gridcost.functions.timecols import elapsed_days
from gridcost.operators.readings import valid_rows

def band_levels(enriched: DataFrame) -> DataFrame:
    """``meter_id, band, peak_va, minutes, readings, wmin, first_ts, last_ts``."""
    return enriched.groupBy("meter_id", "band", "peak_va").agg(
        F.sum(F.col("step_min").cast("long")).alias("minutes"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(R.watt_minutes()).alias("wmin"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def kva_histogram(enriched: DataFrame) -> DataFrame:
    """``meter_id, band, kva, minutes, readings, wmin, first_ts, last_ts, min_peak_va, max_peak_va``."""
    return enriched.groupBy("meter_id", "band", R.ceil_kilo("peak_va").alias("kva")).agg(
        F.sum(F.col("step_min").cast("long")).alias("minutes"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(R.watt_minutes()).alias("wmin"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("peak_va").alias("min_peak_va"),
        F.max("peak_va").alias("max_peak_va"),
    )


def band_totals(hist: DataFrame) -> DataFrame:
    """Energy (exact, unrounded), peak, minutes and readings per meter and band."""
    return hist.groupBy("meter_id", "band").agg(
        (F.sum("wmin") / F.lit(60000.0)).alias("kwh"),
        (F.max("max_peak_va") / F.lit(1000.0)).alias("peak_kva"),
        F.sum("minutes").alias("minutes"),
        F.sum("readings").alias("readings"),
    )


def with_time_at_least(hist: DataFrame, *by: str) -> DataFrame:
    """``hist`` with ``at_least``: the minutes of its group ``by`` at or above each row's ``kva``."""
    above = Window.partitionBy(*by).orderBy(F.desc("kva")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("at_least", F.sum("minutes").over(above))


def search_steps(*hists: Column) -> Column:
    """The step widths (powers of two, falling) of a binary search in the longest of ``hists``."""
    longest = F.greatest(*[F.coalesce(F.size(h), F.lit(0)) for h in hists], F.lit(0))
    return F.filter(F.array(*[F.lit(1 << k) for k in reversed(range(30))]), lambda step: step <= longest)


def minutes_above(hist: Column, power: Column, steps: Column | None = None) -> Column:
    """Minutes strictly above a whole power (``kva > P``), by binary search.

    ``hist`` holds ``kva`` and ``at_least``, by rising ``kva``. ``steps``, from :func:`search_steps`,
    can be worked out once for many lookups.
    """
    below = F.aggregate(
        search_steps(hist) if steps is None else steps,
        F.lit(0),
        lambda n, step: F.when(F.get(hist, n + step - 1)["kva"] <= power, n + step).otherwise(n),
    )
    return F.coalesce(F.get(hist, below)["at_least"], F.lit(0).cast("long"))


def seed_from_hist(hist, budget_min: int):
    """``(seed_kva, used_fallback)`` from a band histogram.

    The seed is the highest whole kVA whose time at or above it reaches the budget; with
    too little time in the band, the highest kVA reached. Null for an empty band.
    """
    best = F.array_max(F.filter(hist, lambda h: h["at_least"] >= F.lit(budget_min)))["kva"]
    top = F.array_max(hist)["kva"]
    seed = F.coalesce(best, top)
    fallback = F.when(F.size(hist) > 0, best.isNull())
    return seed, fallback


def meter_state(hist: DataFrame, budget_h: float = SEED_BUDGET_H) -> DataFrame:
    """One row per meter with its profile, per-band histograms and seed powers.

    Columns: ``meter_id, first_ts, last_ts, days, peak_va, peak_kva`` and per band ``b``:
    ``wmin_b, kwh_b`` (floored), ``peak_va_b, peak_b`` (kVA), ``hist_b``, ``seed_b``,
    ``fallback_b``. A histogram is an array of ``kva, minutes, at_least`` by rising ``kva``, bounded by
    the meter's peak power, not by its curve. One shuffle by meter serves the running sums and the rows.
    """
    hist = with_time_at_least(hist.repartition("meter_id"), "meter_id", "band")
    aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("max_peak_va").alias("peak_va"),
    ]
    for b in BANDS:
        s = b.lower()
        in_b = F.col("band") == F.lit(b)
        aggs += [
            F.sum(F.when(in_b, F.col("wmin"))).alias(f"wmin_{s}"),
            F.max(F.when(in_b, F.col("max_peak_va"))).alias(f"peak_va_{s}"),
            F.sort_array(F.collect_list(F.when(in_b, F.struct("kva", "minutes", "at_least")))).alias(f"hist_{s}"),
        ]
    state = hist.groupBy("meter_id").agg(*aggs)
    budget_min = int(round(budget_h * 60))
    cols = [
        "meter_id",
        "first_ts",
        "last_ts",
        elapsed_days("first_ts", "last_ts").alias("days"),
        "peak_va",
        (F.col("peak_va") / F.lit(1000.0)).alias("peak_kva"),
    ]
    for b in BANDS:
        s = b.lower()
        seed, fallback = seed_from_hist(F.col(f"hist_{s}"), budget_min)
        cols += [
            F.coalesce(F.col(f"wmin_{s}"), F.lit(0).cast("long")).alias(f"wmin_{s}"),
            R.idiv(F.coalesce(F.col(f"wmin_{s}"), F.lit(0).cast("long")), 60000).alias(f"kwh_{s}"),
            F.col(f"peak_va_{s}"),
            (F.col(f"peak_va_{s}") / F.lit(1000.0)).alias(f"peak_{s}"),
            F.col(f"hist_{s}"),
            seed.alias(f"seed_{s}"),
            fallback.alias(f"fallback_{s}"),
        ]
    return state.select(*cols)


def meter_profile(state: DataFrame) -> DataFrame:
    """``meter_id, first_ts, last_ts, days, peak_kva, kwh_<band> x4, peak_<band> x4``."""
    bands = [b.lower() for b in BANDS]
    return state.select(
        "meter_id",
        "first_ts",
        "last_ts",
        "days",
        "peak_kva",
        *[f"kwh_{s}" for s in bands],
        *[f"peak_{s}" for s in bands],
    )


def meter_span(raw: DataFrame) -> DataFrame:
    """First and last valid reading, whole days between them and peak kVA, per meter.

    Minima and maxima ignore copies, so the valid rows are aggregated without de-duplication.
    """
    v = valid_rows(raw).select("meter_id", R.parse_ts("ts").alias("ts"), R.peak_va(R.parse_watts("value")).alias("pv"))
    agg = v.groupBy("meter_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("pv").alias("pv"))
    return agg.select(
        "meter_id",
        "first_ts",
        "last_ts",
        elapsed_days("first_ts", "last_ts").alias("days"),
        (F.col("pv") / F.lit(1000.0)).alias("peak_kva"),
    )


def coverage_flags(raw: DataFrame) -> DataFrame:
    """Span under a year, mixed steps and the first reading's step, per meter (copies ignored)."""
    v = valid_rows(raw).select(
        "meter_id", R.parse_ts("ts").alias("ts"), R.parse_step_min("step").alias("step_min")
    )
    agg = v.groupBy("meter_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("step_min").alias("steps"),
        F.min(F.struct("ts", "step_min")).alias("first"),
    )
    days = elapsed_days("first_ts", "last_ts")
    return agg.select(
        "meter_id",
        days.alias("days"),
        (days < 365).alias("short_span"),
        F.col("steps").cast("long").alias("steps"),
        (F.col("steps") > 1).alias("mixed_steps"),
        F.col("first.step_min").alias("first_step_min"),
    )


def curve_summary(readings: DataFrame) -> DataFrame:
    """Row count, time range and maximum kW per meter, plus a fleet row with a null meter."""
    per_meter = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.max("watts") / F.lit(1000.0)).alias("max_kw"),
    )
    fleet = per_meter.agg(
        F.lit(None).cast("string").alias("meter_id"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("max_kw").alias("max_kw"),
    )
    return per_meter.unionByName(fleet)


def meter_list(raw: DataFrame, work_dir: str) -> DataFrame:
    """Distinct meters of the valid readings, with their count on every row.

    The distinct meters are written once to ``work_dir`` so the count and the returned rows
    come from one scan of the curve.
    """
    from gridcost.sources.tables import write_and_read

    meters = write_and_read(valid_rows(raw).select("meter_id").distinct(), work_dir)
    n = meters.count()
    return meters.withColumn("meter_count", F.lit(n).cast("long"))


def fleet_summary(profile: DataFrame, window_start, window_end) -> DataFrame:
    """Meter count, floored energy sums and the analysis window over all meter profiles."""
    bands = [b.lower() for b in BANDS]
    sums = [F.coalesce(F.sum(f"kwh_{s}"), F.lit(0)).cast("long").alias(f"kwh_{s}") for s in bands]
    agg = profile.agg(F.count(F.lit(1)).alias("meters"), *sums, F.max("days").alias("max_days"))
    from gridcost.operators.readings import ntz_literal

    return agg.select(
        F.col("meters").cast("long"),
        sum((F.col(f"kwh_{s}") for s in bands), F.lit(0).cast("long")).alias("kwh_total"),
        *[f"kwh_{s}" for s in bands],
        (ntz_literal(window_start) if window_start else F.lit(None).cast("timestamp_ntz")).alias("window_start"),
        (ntz_literal(window_end) if window_end else F.lit(None).cast("timestamp_ntz")).alias("window_end"),
        F.col("max_days").cast("long"),
    )
