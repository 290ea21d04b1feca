"""Checks of the reference data: current contracts and the rate table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.constants import KNOWN_TARIFFS, LARGE_FLOOR_KVA, LARGE_TARIFFS, SMALL_TARIFFS
from gridcost.functions.schedule import parse_offpeak
from gridcost.operators.scenarios import P_COLS, clean_tariff


def contract_validation(contracts: DataFrame, floor_kva: int = LARGE_FLOOR_KVA) -> DataFrame:
    """Contracts that cannot serve as a baseline or schedule, with sorted reason codes."""
    t = clean_tariff("tariff")
    large = t.isin(*LARGE_TARIFFS)
    small = t.isin(*SMALL_TARIFFS)
    p = [F.col(c) for c in P_COLS]
    all_present = p[0].isNotNull() & p[1].isNotNull() & p[2].isNotNull() & p[3].isNotNull()
    ordered = (p[0] <= p[1]) & (p[1] <= p[2]) & (p[2] <= p[3])
    schedule_ok = parse_offpeak("offpeak")["valid"]
    reasons = F.array(
        F.when(~F.coalesce(t.isin(*KNOWN_TARIFFS), F.lit(False)), F.lit("unknown_tariff")),
        F.when((small & F.col("power_kva").isNull()) | (large & ~all_present), F.lit("missing_power")),
        F.when(large & all_present & ~ordered, F.lit("powers_out_of_order")),
        F.when(large & p[0].isNotNull() & (p[0] < floor_kva), F.lit("below_floor")),
        F.when(~schedule_ok, F.lit("bad_schedule")),
    )
    out = contracts.select("meter_id", t.alias("tariff_clean"), F.array_sort(F.array_compact(reasons)).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def rate_coverage(rates: DataFrame, start="2024-08-01", end="2026-07-31") -> DataFrame:
    """Per tariff: rows, days of ``[start, end]`` with no rate in force or with several, and ``ok``.

    The rate table is a small dimension; the calendar is generated per tariff with ``sequence``.
    """
    d0, d1 = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    per_tariff = rates.groupBy("tariff").agg(
        F.count(F.lit(1)).alias("periods"),
        F.bool_and(F.col("valid_from") < F.col("valid_to")).alias("ranges_ok"),
        F.collect_list(F.struct("valid_from", "valid_to")).alias("rows"),
    )
    days = per_tariff.select(
        "tariff",
        "periods",
        "ranges_ok",
        "rows",
        F.explode(F.sequence(F.lit(d0), F.lit(d1), F.expr("interval 1 day"))).alias("d"),
    )
    in_force = F.size(F.filter("rows", lambda r: (r["valid_from"] <= F.col("d")) & (r["valid_to"] > F.col("d"))))
    per_day = days.select("tariff", "periods", "ranges_ok", in_force.alias("n"))
    agg = per_day.groupBy("tariff", "periods", "ranges_ok").agg(
        F.count_if(F.col("n") == 0).alias("gap_days"), F.count_if(F.col("n") >= 2).alias("overlap_days")
    )
    return agg.select(
        "tariff",
        F.col("periods").cast("long"),
        F.col("gap_days").cast("long"),
        F.col("overlap_days").cast("long"),
        ((F.col("gap_days") == 0) & (F.col("overlap_days") == 0) & F.col("ranges_ok")).alias("ok"),
    )
