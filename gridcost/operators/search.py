"""Band powers beyond the candidate list: a local search, and the exact optimum to judge it by.

The local search changes one band's power by one kVA at a time. How many moves it takes depends on the
data, so it runs in ``mapInPandas``: all meters of a batch move at once, and each finds the time above a
power by binary search in its own whole-kVA histogram.

The optimum needs no search. A band's cost depends on its own power only; the powers are merely ordered.
So running minima over rising powers, band by band, give the cheapest ordered powers of all.

Both compare costs as whole numbers, exactly.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcost.constants import BANDS, LARGE_FLOOR_KVA, LARGE_TARIFFS, PERIOD_DAYS, PERIOD_START
from gridcost.operators.pricing import RATE_COLS, energy_amount, fixed_amount, overrun_amount, rates_in_force
from gridcost.operators.profile import meter_state, minutes_above, search_steps
from gridcost.operators.scenarios import ENERGY_COLS, HIST_COLS, OVER_COLS, P_COLS, with_current, with_seeds

# The helpers below run in Python workers; ship this module's code with the job so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUT_SCHEMA = (
    "meter_id string, tariff string, p_hph int, p_hch int, p_hpb int, p_hcb int, "
    "total_eur double, start_total_eur double, rounds int"
)

# Rates are given in ten-thousandths, overruns in minutes and the fixed part in 365ths of a year:
# in units of 1 / (RATE * RATE * 365 * 60) euro every cost that depends on the powers is whole.
RATE = 10_000
WHOLE = RATE * RATE * 365 * 60


class _Hours:
    """Minutes strictly above any power, for the same band of many meters."""

    def __init__(self, hists):
        kva = [[h["kva"] for h in hist] for hist in hists]
        self.first = np.concatenate([[0], np.cumsum([len(k) for k in kva])])
        self.kva = np.array([k for row in kva for k in row], np.int64)
        self.at_least = np.array([h["at_least"] for hist in hists for h in hist] + [0], np.int64)

    def above(self, power: np.ndarray) -> np.ndarray:
        low, end = self.first[:-1].copy(), self.first[1:]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            up = open_ & (self.kva[np.minimum(middle, len(self.kva) - 1)] <= power)
            low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
        return np.where(low < end, self.at_least[np.minimum(low, len(self.at_least) - 1)], 0)


def _whole(column) -> np.ndarray:
    return np.array([int(Decimal(x) * RATE) for x in column], object)


def _climb(rows: pd.DataFrame, floor_kva: int, days: int) -> pd.DataFrame:
    """Move all meters of ``rows`` until no move of one kVA makes any of them cheaper."""
    rate = {c: _whole(rows[c]) for c in RATE_COLS}
    levy = (RATE + rate["levy"]) * days * 60
    power_rates = [rate[f"power_rate_{b.lower()}"] for b in BANDS]
    # Raising a band's power alone costs its own rate less the next band's, as only differences are paid.
    per_kva = np.array([a - b for a, b in zip(power_rates, [*power_rates[1:], 0 * levy])], object).T * levy[:, None]
    per_minute = rate["overrun_eur_h"] * RATE * 365
    hours = [_Hours(rows[h]) for h in HIST_COLS]
    power = rows[[f"c_{p}" for p in P_COLS]].to_numpy(np.int64)
    over = np.column_stack([h.above(power[:, i]) for i, h in enumerate(hours)])

    def total(power: np.ndarray, over: np.ndarray) -> list[float]:
        energy = sum(int(RATE) * rate[f"cents_{b.lower()}"] * rows[f"kwh_{b.lower()}"].to_numpy(object) for b in BANDS)
        fixed = (rate["mgmt_eur"] + rate["metering_eur"]) * levy + (per_kva * power).sum(axis=1)
        whole = 100 * (fixed + over.sum(axis=1).astype(object) * per_minute) + energy * 365 * 60
        return [x / (100 * WHOLE) for x in whole]

    start, rounds = total(power, over), np.zeros(len(rows), np.int32)
    while True:
        changes, results = [], []
        for band, h in enumerate(hours):
            for move in (-1, 1):
                to = power[:, band] + move
                least = power[:, band - 1] if band else floor_kva
                most = power[:, band + 1] if band < 3 else math.inf
                result = h.above(to)
                change = move * per_kva[:, band] + (result - over[:, band]).astype(object) * per_minute
                changes.append(np.where((to >= least) & (to <= most), change, 0))
                results.append(result)
        changes = np.array(changes, object)
        best = changes.argmin(axis=0)
        moved = np.flatnonzero(changes[best, np.arange(len(rows))] < 0)
        if not len(moved):
            break
        band = best[moved] // 2
        power[moved, band] += 2 * (best[moved] % 2) - 1
        over[moved, band] = np.array(results)[best[moved], moved]
        rounds[moved] += 1
    out = rows[["meter_id", "tariff"]].assign(**{p: power[:, i].astype(np.int32) for i, p in enumerate(P_COLS)})
    return out.assign(total_eur=total(power, over), start_total_eur=start, rounds=rounds)


def _large_rates(rates: DataFrame, period_start) -> DataFrame:
    return rates_in_force(rates, period_start, LARGE_TARIFFS).where(F.col("tariff").isin(*LARGE_TARIFFS))


def local_search_powers(
    state: DataFrame,
    contracts: DataFrame,
    rates: DataFrame,
    floor_kva: int = LARGE_FLOOR_KVA,
    period_start=PERIOD_START,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Final band powers of a steepest-descent search from the cascaded seeds, per meter and
    large tariff, with its cost, the starting cost and the number of moves."""
    rf = _large_rates(rates, period_start).select("tariff", *[F.col(c).cast("string").alias(c) for c in RATE_COLS])
    base = with_current(state, contracts, floor_kva).select(
        "meter_id",
        *[f"c_{p}" for p in P_COLS],
        *ENERGY_COLS,
        *HIST_COLS,
        F.explode(F.array(*[F.lit(t) for t in LARGE_TARIFFS])).alias("tariff"),
    )

    def run(batches):
        for rows in batches:
            if len(rows):
                yield _climb(rows, floor_kva, days)

    return base.join(rf, "tariff").mapInPandas(run, OUT_SCHEMA)


def cheapest_powers(
    state: DataFrame,
    rates: DataFrame,
    floor_kva: int = LARGE_FLOOR_KVA,
    period_start=PERIOD_START,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """``meter_id, tariff, p_* x4, total_eur``: the cheapest powers there are with
    ``floor_kva <= p_hph <= p_hch <= p_hpb <= p_hcb``, per meter and large tariff; of equally cheap ones
    those with the lowest ``p_hph``, then ``p_hch`` and so on.

    Between two whole kVA that a meter reaches in any band, only the price of power changes, so no powers but
    these and the floor can be the lowest optimum. They are the rows here; each band then takes one running
    minimum over them, all in one partitioning and order.
    """
    reached = F.transform(F.flatten(F.array(*HIST_COLS)), lambda h: h["kva"].cast("int"))
    powers = F.array_union(F.array(F.lit(floor_kva)), F.filter(reached, lambda k: k > floor_kva))
    steps = search_steps(*[F.col(h) for h in HIST_COLS])

    def minutes_of(p: Column) -> Column:
        over = [minutes_above(F.col(h), p, F.col("steps")).alias(o) for h, o in zip(HIST_COLS, OVER_COLS, strict=True)]
        return F.struct(p.alias("power"), *over)

    levels = state.withColumn("steps", steps).select("meter_id", *ENERGY_COLS, F.explode(F.transform(powers, minutes_of)).alias("l"))
    tariffs = F.explode(F.array(*[F.lit(t) for t in LARGE_TARIFFS]))
    rated = levels.select("meter_id", *ENERGY_COLS, "l.*", tariffs.alias("tariff"))
    rated = rated.join(_large_rates(rates, period_start).select("tariff", *RATE_COLS), "tariff")

    def whole(c: str) -> Column:
        return (F.col(c) * RATE).cast("decimal(18,0)")

    upwards = Window.partitionBy("meter_id", "tariff").orderBy(F.desc("power"))
    upwards = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = None
    for i in reversed(range(4)):
        p, over = P_COLS[i], OVER_COLS[i]
        following = whole(f"power_rate_{BANDS[i + 1].lower()}") if i < 3 else F.lit(0)
        per_kva = (whole(f"power_rate_{BANDS[i].lower()}") - following) * (RATE + whole("levy")).cast("decimal(12,0)")
        cost = (per_kva * F.lit(days * 60) * F.col("power")).cast("decimal(38,0)")
        cost = cost + (whole("overrun_eur_h") * F.lit(RATE * 365) * F.col(over)).cast("decimal(38,0)")
        chosen = [F.col("power").alias(p), F.col(over).alias(over)]
        if best is not None:
            cost = cost + best["cost"]
            chosen = [F.col("power").alias(p), *[best[c].alias(c) for c in P_COLS[i + 1 :]]]
            chosen += [F.col(over).alias(over), *[best[c].alias(c) for c in OVER_COLS[i + 1 :]]]
        rated = rated.withColumn("best", F.min(F.struct(cost.cast("decimal(38,0)").alias("cost"), *chosen)).over(upwards))
        best = F.col("best")
    # The row of the lowest power has seen all others.
    lowest = rated.where(F.col("power") == floor_kva).drop(*OVER_COLS).select("*", *[best[c].alias(c) for c in (*P_COLS, *OVER_COLS)])
    total = fixed_amount(days) + energy_amount() + overrun_amount()
    return lowest.select("meter_id", "tariff", *P_COLS, total.cast("double").alias("total_eur"))


def check_search(spark: SparkSession) -> None:
    """Run the local search on a case worked out by hand; raises when it ends elsewhere.

    Every band has 4 hours at each whole kVA from 41 to 50. Power costs 40, 30, 20 and 10 a kVA and an hour of
    overrun 5. From 48 in each band, at 2080, eight moves lead to 50 in each, at 2000.
    """
    levels = spark.range(41, 51).select(
        F.lit("worked case").alias("meter_id"),
        F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("band"),
        F.col("id").alias("kva"),
        F.lit(240).cast("long").alias("minutes"),
        F.lit(0).cast("long").alias("wmin"),
        (F.col("id") * 1000).alias("max_peak_va"),
        *[F.lit("2025-01-01").cast("timestamp_ntz").alias(c) for c in ("first_ts", "last_ts")],
    )
    price = dict(zip((f"power_rate_{b.lower()}" for b in BANDS), (40, 30, 20, 10), strict=True)) | {"overrun_eur_h": 5}
    rates = spark.createDataFrame([(t,) for t in LARGE_TARIFFS], "tariff string").select(
        "tariff",
        F.to_date(F.lit(PERIOD_START)).alias("valid_from"),
        F.date_add(F.to_date(F.lit(PERIOD_START)), 365).alias("valid_to"),
        *[F.lit(price.get(c, 0)).cast("decimal(10,4)").alias(c) for c in RATE_COLS],
    )
    contracts = spark.createDataFrame([], "meter_id string, tariff string, power_kva int, " + ", ".join(f"{p} int" for p in P_COLS))
    for r in local_search_powers(meter_state(levels), contracts, rates).collect():
        found = (*[r[p] for p in P_COLS], r.total_eur, r.start_total_eur, r.rounds)
        if found != (50, 50, 50, 50, 2000.0, 2080.0, 8):
            raise AssertionError(f"the local search ends elsewhere on the worked case: {found}")
