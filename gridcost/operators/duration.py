"""Load-duration curves and the analyses built on them.

The duration curve is a running sum over the distinct power levels of one meter and band,
ordered from the highest level down. Its window partition is bounded by the number of
distinct levels (the curve is already compressed by :func:`band_levels`), never by the
number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcost.constants import BANDS, SEED_BUDGET_H
from gridcost.functions import readings as R


def level_durations(levels: DataFrame) -> DataFrame:
    return levels.select("meter_id", "band", "peak_va", "minutes", "readings")


def duration_curve(levels: DataFrame) -> DataFrame:
    """``meter_id, band, peak_va, kva, minutes, cum_minutes, hours``; ``cum_minutes`` is the time at or above the level."""
    w = (
        Window.partitionBy("meter_id", "band")
        .orderBy(F.col("peak_va").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = F.sum("minutes").over(w)
    return levels.select(
        "meter_id",
        "band",
        "peak_va",
        (F.col("peak_va") / F.lit(1000.0)).alias("kva"),
        "minutes",
        cum.alias("cum_minutes"),
        (cum / F.lit(60.0)).alias("hours"),
    )


def duration_curve_head(curve: DataFrame, max_h: float = 50) -> DataFrame:
    """Levels reached for at most ``max_h`` hours (the top of each curve)."""
    if not 10 <= max_h <= 300:
        raise ValueError("max_h must lie between 10 and 300 hours")
    return curve.where(F.col("cum_minutes") <= F.lit(max_h * 60))


def power_histogram(head: DataFrame) -> DataFrame:
    """Hours per band and nearest whole kVA within the head of each curve."""
    kva_bin = R.idiv(F.col("peak_va") + 500, 1000)
    return head.groupBy("meter_id", "band", kva_bin.alias("kva_bin")).agg(
        (F.sum("minutes") / F.lit(60.0)).alias("hours")
    )


def threshold_bounds(hist: DataFrame) -> DataFrame:
    """Truncated lowest and highest kVA per meter and their midpoint (rounded down)."""
    agg = hist.groupBy("meter_id").agg(F.min("min_peak_va").alias("lo"), F.max("max_peak_va").alias("hi"))
    lo = R.floor_kilo("lo")
    hi = R.floor_kilo("hi")
    return agg.select("meter_id", lo.alias("min_kva"), hi.alias("max_kva"), R.idiv(lo + hi, 2).alias("mid_kva"))


def hours_at_or_above(levels: DataFrame, bounds: DataFrame, threshold_kva: int | None = None) -> DataFrame:
    """Hours per band with apparent power at or above a whole-kVA threshold, plus a ``TOTAL`` row.

    Without ``threshold_kva`` each meter uses its own midpoint from :func:`threshold_bounds`.
    Bands without such time are absent.
    """
    if threshold_kva is None:
        t = bounds.select("meter_id", F.col("mid_kva").alias("threshold_kva"))
        lv = levels.join(t, "meter_id")
    else:
        lv = levels.withColumn("threshold_kva", F.lit(int(threshold_kva)).cast("long"))
    per_band = (
        lv.where(F.col("peak_va") >= F.col("threshold_kva") * 1000)
        .groupBy("meter_id", "band", "threshold_kva")
        .agg(F.sum("minutes").alias("minutes"))
    )
    total = per_band.groupBy("meter_id", "threshold_kva").agg(F.sum("minutes").alias("minutes"))
    out = per_band.unionByName(total.withColumn("band", F.lit("TOTAL")))
    return out.select(
        "meter_id", "band", F.col("threshold_kva").cast("long"), (F.col("minutes") / F.lit(60.0)).alias("hours")
    )


def seed_powers(state: DataFrame) -> DataFrame:
    """Per meter and band present: ``seed_kva`` and whether the short-band fallback applied."""
    rows = [
        F.struct(
            F.lit(b).alias("band"),
            F.col(f"seed_{b.lower()}").cast("long").alias("seed_kva"),
            F.col(f"fallback_{b.lower()}").alias("used_fallback"),
        )
        for b in BANDS
    ]
    return (
        state.select("meter_id", F.explode(F.array(*rows)).alias("s"))
        .where(F.col("s.seed_kva").isNotNull())
        .select("meter_id", "s.band", "s.seed_kva", "s.used_fallback")
    )


def cascaded_seed_columns(floor_kva: int = 36) -> dict[str, F.Column]:
    """Band powers from the ``seed_<band>`` columns, forced into
    ``floor <= p_hph <= p_hch <= p_hpb <= p_hcb``; a band without a seed takes the previous
    value (``greatest`` skips nulls)."""
    p_hph = F.greatest(F.lit(floor_kva), F.col("seed_hph"))
    p_hch = F.greatest(p_hph, F.col("seed_hch"))
    p_hpb = F.greatest(p_hch, F.col("seed_hpb"))
    p_hcb = F.greatest(p_hpb, F.col("seed_hcb"))
    return {"p_hph": p_hph.cast("int"), "p_hch": p_hch.cast("int"), "p_hpb": p_hpb.cast("int"), "p_hcb": p_hcb.cast("int")}


def cascaded_seed_powers(state: DataFrame, floor_kva: int = 36) -> DataFrame:
    """Per meter: the cascaded band powers (see :func:`cascaded_seed_columns`)."""
    return state.select("meter_id", *[c.alias(name) for name, c in cascaded_seed_columns(floor_kva).items()])


DEFAULT_BUDGET_H = SEED_BUDGET_H
