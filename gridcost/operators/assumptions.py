"""The same fleet under other assumptions: which months are winter, how far real peaks exceed readings.

Neither assumption changes a reading; they only decide which band and which apparent power it counts for.
So readings are reduced once, by meter, calendar month, period of the day and power, and every case is
derived from these rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcost.constants import PEAK_FACTOR, WINTER_MONTHS
from gridcost.functions import readings as R
from gridcost.functions.schedule import season_of_month
from gridcost.operators.scenarios import P_COLS


@dataclass(frozen=True)
class Case:
    """``peak_factor``: apparent power in VA for each watt read, as decimal text."""

    name: str
    winter_months: tuple[int, ...] = WINTER_MONTHS
    peak_factor: str = PEAK_FACTOR


# The first case is the one that the others are compared with.
CASES = (
    Case("base"),
    Case("no_margin", peak_factor="1.00"),
    Case("high_margin", peak_factor="1.25"),
    Case("long_winter", winter_months=(10, 11, 12, 1, 2, 3, 4)),
)


def month_levels(enriched: DataFrame) -> DataFrame:
    """Minutes per meter, calendar month, period (``HP``, ``HC``) and watts, with first and last time."""
    return enriched.groupBy("meter_id", F.month("ts").alias("month"), "period", "watts").agg(
        F.sum(F.col("step_min").cast("long")).alias("minutes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def _meter_case(name) -> F.Column:
    return F.struct("meter_id", name.alias("case_name")).alias("meter_id")


def case_histograms(levels: DataFrame, cases: tuple[Case, ...]) -> DataFrame:
    """Whole-kVA histograms (see ``profile.kva_histogram``) of every meter in every case.

    Their ``meter_id`` is the pair ``meter_id, case_name``: later steps treat each pair as a meter of its own.
    """
    if len({c.name for c in cases}) < len(cases):
        raise ValueError("every case needs a name of its own")
    readings = [
        F.struct(
            F.lit(c.name).alias("case_name"),
            F.concat("period", season_of_month(F.col("month"), c.winter_months)).alias("band"),
            R.peak_va("watts", c.peak_factor).alias("peak_va"),
        )
        for c in cases
    ]
    rows = levels.select("*", F.explode(F.array(*readings)).alias("as")).select(
        _meter_case(F.col("as.case_name")), "as.band", "as.peak_va", "watts", "minutes", "first_ts", "last_ts"
    )
    return rows.groupBy("meter_id", "band", R.ceil_kilo("peak_va").alias("kva")).agg(
        F.sum("minutes").alias("minutes"),
        F.sum(F.col("watts") * F.col("minutes")).alias("wmin"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("peak_va").alias("max_peak_va"),
    )


def case_contracts(contracts: DataFrame, cases: tuple[Case, ...]) -> DataFrame:
    """Each contract once for every case, under the same pairs as :func:`case_histograms`."""
    names = F.explode(F.array(*[F.lit(c.name) for c in cases])).alias("case_name")
    rows = contracts.select("*", names)
    return rows.select(_meter_case(F.col("case_name")), *[c for c in contracts.columns if c != "meter_id"])


def compare_cases(best: DataFrame, cases: tuple[Case, ...]) -> DataFrame:
    """Per meter and case: the best contract, and whether it is that of the first case."""
    chosen = F.struct("tariff", *P_COLS)
    rows = best.select("meter_id.*", "tariff", "power_kva", *P_COLS, "total_eur")
    base = F.max(F.when(F.col("case_name") == cases[0].name, chosen)).over(Window.partitionBy("meter_id"))
    return rows.select(
        "meter_id",
        "case_name",
        "tariff",
        "power_kva",
        *P_COLS,
        "total_eur",
        F.col("tariff").startswith("BTINF").alias("small_supply"),
        (chosen == base).alias("same_as_base"),
    )
