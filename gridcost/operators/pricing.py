"""Network-charge pricing of scenarios.

Money is computed in decimal arithmetic (rates are ``decimal(10,4)``, energies whole kWh,
overruns whole minutes), so equal costs are equal exactly and ties go to the rank order;
amounts are converted to double only on output.

Annual cost of a scenario with band powers ``P`` under one tariff::

    power_charge = r_hph*P_hph + r_hch*(P_hch-P_hph) + r_hpb*(P_hpb-P_hch) + r_hcb*(P_hcb-P_hpb)
    fixed        = (mgmt + metering + power_charge) * (1 + levy) * days / 365
    energy       = sum over bands of kwh_band * cents_band / 100
    overrun      = overrun_hours * overrun_eur_h
    total        = fixed + energy + overrun

With four equal powers the fixed part is the single-power formula ``(mgmt + metering +
rate * P) * (1 + levy)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcost.constants import BANDS, PERIOD_DAYS, PERIOD_END, PERIOD_START
from gridcost.operators.scenarios import ENERGY_COLS, OVER_COLS, P_COLS, SCENARIO_COLS

RATE_COLS = (
    "mgmt_eur",
    "metering_eur",
    "levy",
    "overrun_eur_h",
    *[f"power_rate_{b.lower()}" for b in BANDS],
    *[f"cents_{b.lower()}" for b in BANDS],
)

# The rate table holds one row per tariff and validity period; a tariff's in-force rows are
# checked to be unique before they are broadcast.
MAX_RATE_ROWS = 10_000


class MissingRateError(ValueError):
    """A tariff has no (or more than one) rate row in force at the pricing date."""


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def rates_in_force(rates: DataFrame, as_of, tariffs=None) -> DataFrame:
    """Rate rows in force on ``as_of`` (``valid_from <= as_of < valid_to``), one per tariff,
    marked for broadcast while there are at most ``MAX_RATE_ROWS``.

    Raises :class:`MissingRateError` when a tariff of ``tariffs`` has none, or when any tariff
    has several. The check aggregates the small rate table only, never the scenarios; it also
    proves the result's size (one row per tariff), so it is broadcast without a further count.
    """
    day = _date(as_of)
    in_force = rates.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") > F.lit(day)))
    counts = {r["tariff"]: r["n"] for r in in_force.groupBy("tariff").agg(F.count(F.lit(1)).alias("n")).collect()}
    doubled = sorted(t for t, n in counts.items() if n > 1)
    if doubled:
        raise MissingRateError(f"several rate rows in force on {day} for: {', '.join(doubled)}")
    if tariffs is not None:
        missing = sorted(t for t in tariffs if t not in counts)
        if missing:
            raise MissingRateError(f"no rate row in force on {day} for: {', '.join(missing)}")
    return F.broadcast(in_force) if len(counts) <= MAX_RATE_ROWS else in_force


def with_rates(scenarios: DataFrame, rates: DataFrame, period_start) -> DataFrame:
    """``scenarios`` with their tariff's rate columns in force on ``period_start``.

    The job fails on the first scenario whose tariff has none; tariffs that no scenario uses need
    no rate.
    """
    rf = rates_in_force(rates, period_start).select(F.col("tariff").alias("rated"), *RATE_COLS)
    joined = scenarios.join(rf, F.col("tariff") == F.col("rated"), "left")
    missing = F.raise_error(F.concat(F.lit(f"no rate row in force on {_date(period_start)} for: "), "tariff"))
    # Costs and tariff both carry the check, as a job may read only one of them.
    return joined.withColumns(
        {c: F.when(F.col("rated").isNull(), missing).otherwise(F.col(c)) for c in ("tariff", "mgmt_eur", "cents_hph")}
    ).drop("rated")


def scenario_rates(scenarios: DataFrame, rates: DataFrame, period_start=PERIOD_START) -> DataFrame:
    """Each scenario (``meter_id, rank, tariff``) with its in-force rate row, rates as double."""
    joined = with_rates(scenarios.select("meter_id", "rank", "tariff"), rates, period_start)
    return joined.select("meter_id", "rank", "tariff", *[F.col(c).cast("double").alias(c) for c in RATE_COLS])


def fixed_amount(days: Column | int = PERIOD_DAYS) -> Column:
    """Decimal fixed charge from band powers ``p_*`` and rate columns."""
    p = [F.col(c) for c in P_COLS]
    r = [F.col(f"power_rate_{b.lower()}") for b in BANDS]
    charge = r[0] * p[0] + r[1] * (p[1] - p[0]) + r[2] * (p[2] - p[1]) + r[3] * (p[3] - p[2])
    d = days if isinstance(days, Column) else F.lit(days)
    return (F.col("mgmt_eur") + F.col("metering_eur") + charge) * (F.lit(1) + F.col("levy")) * d / F.lit(365)


def energy_amount(energy_cols=ENERGY_COLS) -> Column:
    """Decimal energy charge: sum of band kWh times band cents / 100."""
    parts = [F.col(e) * F.col(f"cents_{b.lower()}") for e, b in zip(energy_cols, BANDS)]
    return (parts[0] + parts[1] + parts[2] + parts[3]) / F.lit(100)


def overrun_minutes() -> Column:
    return sum((F.col(c) for c in OVER_COLS), F.lit(0).cast("long"))


def overrun_amount() -> Column:
    return overrun_minutes() * F.col("overrun_eur_h") / F.lit(60)


def with_total(
    usage: DataFrame, rates: DataFrame, period_start, name: str, days: int = PERIOD_DAYS
) -> DataFrame:
    """``usage`` with its annual cost under the rates in force on ``period_start`` as column ``name``.

    Calls can follow each other, one for each date: the scenarios are worked out once and carried along.
    """
    total = fixed_amount(days) + energy_amount() + overrun_amount()
    priced = with_rates(usage, rates, period_start)
    return priced.select(*[F.col(c) for c in usage.columns], total.cast("double").alias(name))


def price(
    usage: DataFrame,
    rates: DataFrame,
    period_start=PERIOD_START,
    period_end=PERIOD_END,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Priced scenarios: scenario columns, ``rank``, period, energy roll-ups, overrun hours and
    the fixed, energy, overrun, variable and total amounts (double)."""
    j = with_rates(usage, rates, period_start)
    fixed = fixed_amount(days)
    energy = energy_amount()
    over = overrun_amount()
    k = {b.lower(): F.col(f"kwh_{b.lower()}") for b in BANDS}
    return j.select(
        *SCENARIO_COLS,
        "rank",
        F.lit(_date(period_start)).alias("period_start"),
        F.lit(_date(period_end)).alias("period_end"),
        F.lit(days).cast("int").alias("days"),
        (k["hph"] + k["hpb"]).cast("long").alias("kwh_hp"),
        (k["hch"] + k["hcb"]).cast("long").alias("kwh_hc"),
        (k["hph"] + k["hch"] + k["hpb"] + k["hcb"]).cast("long").alias("kwh_base"),
        (overrun_minutes() / F.lit(60.0)).alias("overrun_h"),
        fixed.cast("double").alias("fixed_eur"),
        energy.cast("double").alias("energy_eur"),
        over.cast("double").alias("overrun_eur"),
        (energy + over).cast("double").alias("variable_eur"),
        (fixed + energy + over).cast("double").alias("total_eur"),
    )
